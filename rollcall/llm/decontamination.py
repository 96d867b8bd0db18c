"""Find and remove benchmark passages in training texts.

Texts are reduced to lower-case words (A-Z folded; runs of digits, a-z and non-ASCII characters).
Every window of 10 consecutive words of a benchmark item is hashed; an item of fewer words is one
window. The hashes are broadcast in blocks of bounded size. A training text is probed with half
windows at such steps that every window holds one probe; the windows around a probe that some item
holds are looked up, and a hit counts only if its words are equal too.

Null texts and texts without words have no windows, and an item without words matches nothing.
Repeated items share their windows; an item whose id is null marks words but isn't counted. Rows
with one id and different texts are judged apart; equal rows get equal results.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.plan import fence

WINDOW_WORDS = 10
BLOCK_WINDOWS = 500_000  # windows broadcast at once, about 100 bytes each; more windows take more blocks


def words_of(text: Column) -> Column:
    """The lower-case words of a text; null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def run_at(words: str, start: Column, length: int) -> list[Column]:
    """The `length` words from position `start` (0-based), each read in constant time."""
    return [F.get(words, start + k) for k in range(length)]


def run_hash(words: str, length: int) -> Callable[[Column], Column]:
    """The hash of the run of words that starts at a position."""
    return lambda start: F.xxhash64(*run_at(words, start, length))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows (words and length) with the ids of the items that hold them."""
    words = fence(benchmark.select(F.col(item).alias("item"), words_of(F.col(text)).alias("w"))).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    return (
        words.select("item", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
        .groupBy("window", "length")
        .agg(F.collect_set("item").alias("items"))
    )


def find_windows(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each benchmark window in a text: (doc, text_hash, start word, length, items)."""
    windows = benchmark_windows(benchmark).persist()
    lengths = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    source = fence(docs.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("text_hash"), words_of(F.col(text)).alias("w")))
    found = None
    for length, count in sorted(lengths.items()):
        gram = (length + 1) // 2
        stride = length - gram + 1  # any `length` words hold exactly one run of `gram` words that starts at a multiple of this
        probes = F.transform(F.sequence(F.lit(0), F.size("w") - gram, F.lit(stride)), run_hash("w", gram))
        probed = fence(source.where(F.size("w") >= length).withColumn("probes", probes))
        probed = probed.select("doc", "text_hash", "w", F.posexplode("probes").alias("step", "probe"))
        at = F.col("step") * stride
        starts = F.sequence(F.greatest(at - (length - gram), F.lit(0)), F.least(at, F.size("w") - length))
        known = windows.where(F.col("length") == length).withColumn("hash", run_hash("window", length)(F.lit(0)))
        blocks = -(-count // BLOCK_WINDOWS)
        for block in range(blocks):
            part = known.where(F.pmod("hash", F.lit(blocks)) == block)
            runs = F.array(*[run_hash("window", gram)(F.lit(k)) for k in range(stride)])
            hit = (
                probed.join(F.broadcast(part.select(F.explode(runs).alias("probe")).distinct()), "probe", "left_semi")
                .select("doc", "text_hash", "w", F.explode(starts).alias("start"))
                .withColumn("hash", run_hash("w", length)(F.col("start")))
                .join(F.broadcast(part), "hash")
                .where(F.array(*run_at("w", F.col("start"), length)) == F.col("window"))
                .select("doc", "text_hash", "start", "length", "items")
            )
            found = hit if found is None else found.unionByName(hit)
    if found is None:
        return source.select("doc", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"),
                             F.array().cast("array<bigint>").alias("items")).where(F.lit(False))
    return found


def measure(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of docs: doc, text_hash, n_words, n_hit (words inside any window found) and the sorted items."""
    key = ["doc", "text_hash"]
    hits = find_windows(docs, benchmark, doc, text).distinct()
    end = F.col("start") + F.col("length")
    before = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = hits.withColumn("covered", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))))
    found = fresh.groupBy(*key).agg(
        F.sum("covered").alias("n_hit"),
        F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string"))).alias("items"),
    )
    sizes = docs.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("text_hash"), F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    joined = sizes.alias("a").join(found.alias("b"), F.col("a.doc").eqNullSafe(F.col("b.doc")) & (F.col("a.text_hash") == F.col("b.text_hash")), "left")
    return joined.select(
        "a.doc", "a.text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark window; the rest keep all columns."""
    found = find_windows(docs, benchmark, doc, text).select(F.col("doc").alias("_found"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, F.col(doc).eqNullSafe(F.col("_found")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
