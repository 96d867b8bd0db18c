"""The cleaning stages on small tables. All texts are made up for the tests."""

import random

import corpus_pipeline


def test_repeated_rows_keep_one_copy_with_its_text(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(90)) for _ in range(6)]
    rows = [(0, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (3, texts[2]), (3, texts[2]), (4, None), (4, texts[3]), (None, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in docs.collect())
    assert got == sorted([(-1, texts[4]), (-1, texts[5]), (0, texts[0]), (1, texts[1]), (2, texts[2]), (4, texts[3])])
