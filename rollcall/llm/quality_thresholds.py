"""Quality rules whose cutoffs are chosen so that few good texts are lost.

Each text is measured (words, symbols, repeated lines and word runs). A rule rejects texts whose ratio
exceeds its cutoff. In each stratum, one half of the texts labelled good proposes the cutoffs of all rules
for each of LEVELS, from mild to strict. The other half tests them: a stricter level is taken as long as an
exact binomial test shows that all rules together reject at most `risk` of the good texts. The error level
is divided by the number of strata; the fixed order of the levels needs no further correction. Strata with
too few labels reject nothing.

Null texts have no words. Texts of fewer than 50 words, or with more than half of their words in
repeated three-word runs, fail whatever the labels say. A null stratum is a stratum of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import buffer_of, mix, prefix_hashes, slices, span_hashes, word_bounds

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
LEVELS = [0.0, 0.0005, 0.001, 0.0015, 0.002, 0.003, 0.004]  # share of good texts beyond each rule's cutoff


def repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: is it equal to an earlier one of its owner; does any other equal it?"""
    keys = mix(values + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.r_[False, keys[order][1:] == keys[order][:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    shared[order] = same | np.r_[same[1:], False][:len(same)]
    return later, shared


def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The measures of each text."""
    done: list[pa.Array] = []
    for piece, last in slices(batches):
        raw, offsets = buffer_of(piece)
        texts = np.arange(len(piece))
        starts, ends, words = word_bounds(raw, offsets)
        sums = prefix_hashes(raw)
        inside = np.zeros(len(raw) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, ends, -1)
        per_text = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][offsets])
        chars = per_text((np.cumsum(inside)[:-1] > 0) & ((raw & 0xC0) != 0x80))
        symbols = per_text(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)))

        breaks = np.flatnonzero(raw == 10)
        low = np.unique(np.r_[offsets[:-1], breaks + 1])
        low = low[low < len(raw)]
        high = np.r_[low[1:], len(raw)][:len(low)]
        high = high - (raw[high - 1] == 10) if len(low) else high
        worded = np.searchsorted(starts, high) > np.searchsorted(starts, low)
        low, high = low[worded], high[worded]
        line_of = np.searchsorted(offsets, low, "right") - 1
        again, _ = repeats(span_hashes(sums, low, high), line_of)

        owner = np.repeat(texts, words)
        hashed = span_hashes(sums, starts, ends)
        full = np.flatnonzero(owner[2:] == owner[:-2])
        runs = mix(mix(mix(hashed[full]) + hashed[full + 1]) + hashed[full + 2])
        _, shared = repeats(runs, owner[full])
        covered = np.zeros(len(owner), bool)
        for k in range(3):
            covered[full[shared] + k] = True
        columns = [words, chars, symbols, np.bincount(line_of[again], minlength=len(texts)), np.bincount(owner[covered], minlength=len(texts))]
        done.append(pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], MEASURES))
        if last:
            yield pa.concat_arrays(done)
            done = []


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures and `base_failed`."""
    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"
    out = docs.withColumn("_measures", F.arrow_udf(measured, kind)(text))
    out = out.withColumns({m: F.col(f"_measures.{m}") for m in MEASURES}).drop("_measures")
    return out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def ratios() -> dict[str, Column]:
    """What each rule compares with its cutoff."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / words * 10,
        "repeated_runs": F.col("n_repeat_words") / words,
        "long_words": F.col("word_chars") / words / 40,
    }


def shown_safe(rejected: int, good: int, risk: float, error: float) -> bool:
    """Exact test: would so few rejections be rarer than `error` if the true rate were `risk`?"""
    log = lambda k: (math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                     + k * math.log(risk) + (good - k) * math.log1p(-risk))
    return rejected <= risk * good and sum(math.exp(log(k)) for k in range(rejected + 1)) <= error


def choose_cutoffs(good: DataFrame, stratum: str, key: str, risk: float = 0.01, error: float = 0.05) -> dict[str | None, dict[str, float]]:
    """The strictest safe cutoffs of each stratum, from measured texts labelled good; `key` deals them into halves."""
    half = F.pmod(F.xxhash64(key), F.lit(2))
    good = good.where(~F.col("base_failed")).select(F.col(stratum).alias("stratum"), half.alias("half"), *[r.alias(name) for name, r in ratios().items()])
    levels = F.array(*[F.lit(1 - level) for level in LEVELS])
    proposed = good.where("half = 0").groupBy("stratum").agg(*[F.percentile_approx(name, levels, 100_000).alias(name) for name in ratios()]).collect()
    chosen: dict[str | None, dict[str, float]] = {}
    if not proposed:
        return chosen
    beyond = []
    for i in range(len(LEVELS)):
        lost = F.lit(False)
        for row in proposed:
            over = F.lit(False)
            for name in ratios():
                over = over | (F.col(name) > row[name][i])
            lost = lost | (F.col("stratum").eqNullSafe(F.lit(row["stratum"])) & over)
        beyond.append(F.count_if(lost).alias(str(i)))
    tested = {row["stratum"]: row for row in good.where("half = 1").groupBy("stratum").agg(F.count("*").alias("good"), *beyond).collect()}
    for row in proposed:
        test = tested.get(row["stratum"])
        for i in range(len(LEVELS)):
            if test is None or not shown_safe(test[str(i)], test["good"], risk, error / len(proposed)):
                break
            chosen[row["stratum"]] = {name: row[name][i] for name in ratios()}
    return chosen


def judge(measured_docs: DataFrame, cutoffs: dict[str | None, dict[str, float]], stratum: str) -> DataFrame:
    """Add `kept`: the text passes the base rules and its stratum's cutoffs."""
    rejected = F.lit(False)
    for value, rules in cutoffs.items():
        over = F.lit(False)
        for name, cutoff in rules.items():
            over = over | (ratios()[name] > cutoff)
        rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(value)) & over)
    return measured_docs.withColumn("kept", ~F.col("base_failed") & ~rejected)
