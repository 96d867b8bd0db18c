"""Phrase mining against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from rollcall.llm import collocations

SCHEMA = "lang string, text string, phrase int, n string"


def plain(rows, least, top, covered=80):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in often.items():
            score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= covered * a for b in around):
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    names = ["ab", "Ba", "été", "x", "yy", "Q q", "z-z", "w", " "]
    joins = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n"]
    rows = []
    for i in range(120):
        said = "".join(rng.choice(names) + rng.choice(joins) + ("ab yy x w " if rng.random() < 0.1 else "") for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "fr", None]), said))
    return rows + [("en", None), ("de", ""), ("de", " ,. "), ("fr", "x"), rows[0], rows[0]]


@pytest.mark.parametrize("seed, block", [(1, 2 << 20), (2, 40)])
def test_phrases_equal_a_plain_count(spark, seed, block):
    rows = texts(seed)
    frame = spark.createDataFrame([(lang, text, 1, "extra") for lang, text in rows], SCHEMA)
    got = collocations.collocations(frame, least=8, top=15, block_bytes=block).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 8, 15)


def test_one_long_text_and_a_useless_sample(spark):
    rng = random.Random(3)
    long = " ".join(rng.choice(["one", "two", "three", "four", "five five"]) for _ in range(20000))
    frame = spark.createDataFrame([("en", long, 1, "extra")], SCHEMA)
    got = collocations.collocations(frame, least=30, top=50, sample=0.0, block_bytes=5000).collect()
    assert sorted(tuple(r) for r in got) == plain([("en", long)], 30, 50)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
