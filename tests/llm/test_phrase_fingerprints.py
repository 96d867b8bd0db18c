"""Phrase fingerprints against plain sets of phrases. All texts are made up for the tests."""

import random

from rollcall.llm import phrase_fingerprints
from rollcall.llm.phrase_fingerprints import fingerprint, likeness


def plain_phrases(text):
    seen, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def test_phrases_equal_a_plain_parse():
    rng = random.Random(1)
    for letters in (b"a", b"ab", bytes(range(256))):
        for n in (0, 1, 2, 9, 500, 3000):
            text = bytes(rng.choice(letters) for _ in range(n))
            ends = phrase_fingerprints.phrase_ends(text)
            assert {text[a:b] for a, b in zip([0, *ends], ends)} == plain_phrases(text)
            assert not text or ends[-1] == n


def test_a_full_dictionary_starts_again():
    text = bytes(random.Random(2).choice(b"abc") for _ in range(5000))
    ends = phrase_fingerprints.phrase_ends(text, most=50)
    assert ends[-1] == 5000 and len(ends) > len(phrase_fingerprints.phrase_ends(text))
    assert {text[a:b] for a, b in zip([0, *ends[:50]], ends[:50])} <= plain_phrases(text)


def test_likeness_is_near_the_true_share(spark):
    rng = random.Random(3)
    said = lambda n, first: " ".join(f"{first}{rng.randrange(3000)}" for _ in range(n))
    base = [said(600, "w") for _ in range(12)]
    pairs = [(a, a[:len(a) // 2] + said(300, "é")) for a in base] + [(a, b) for a, b in zip(base, base[1:])]
    pairs += [("kurz", "kurz"), ("a", "b"), (None, ""), ("", "text"), (None, None)]
    frame = spark.createDataFrame([(i, a, b, "extra") for i, (a, b) in enumerate(pairs)], "i int, a string, b string, fingerprint string")
    rows = frame.select("i", fingerprint("a").alias("x"), fingerprint("b").alias("y")).select("i", "x", "y", likeness("x", "y").alias("near")).collect()
    for row in rows:
        a, b = (plain_phrases((t or "").encode()) for t in pairs[row["i"]])
        assert abs(row["near"] - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.17
        assert (row["x"] == row["y"]) == (a == b) and len(row["x"]) == 1024
    assert sum(r["near"] for r in rows[:12]) > 12 * 0.3


def test_long_text_and_empty_table(spark):
    long = " ".join(str(i * i) for i in range(400_000))
    frame = spark.createDataFrame([(long,), (long[: len(long) // 2],)], "text string").select(fingerprint("text").alias("f"))
    a, b = [r["f"] for r in frame.collect()]
    assert a != b and "f" * 8 not in [a[k:k + 8] for k in range(0, 1024, 8)]
    assert frame.limit(0).count() == 0
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).count() == 0
