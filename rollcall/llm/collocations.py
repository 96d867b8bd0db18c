"""Phrases whose words stand together more often than apart, found by sampling and exact recounts.

A phrase holds two to four words of one piece of text (punctuation and line ends part pieces). A sample
of the rows proposes frequent phrases. One pass over all rows then counts these and their negative border:
phrases that were not proposed although all their shorter parts were. If a phrase of the border turns out
frequent, longer ones around it may have been missed. A further pass then counts every phrase whose parts are
frequent or are counted in that pass themselves, after which none can be missing. The sample thus decides
how much is counted, never what is found.

These passes count 64-bit hashes. A last one counts the texts of the frequent phrases, so that phrases
whose hashes are equal are told apart. Tasks know frequent phrases by a bit map of bounded size; a bit set
by chance only adds phrases to the count.

Null texts have no words; a null group is the group `und`. Rows may repeat and count each time. Texts are
taken whole, long ones in overlapping blocks. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.bit_maps import marked, share
from rollcall.llm.text_arrays import buffer_of, folded, mix, prefix_hashes, ragged, span_hashes
from rollcall.session import cut_lineage

LONGEST = 4
BLOCK_BYTES = 2 << 20
SAMPLE = 1 / 8
BREAKS, GAPS = np.zeros(256, bool), np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
GAPS[[*b".,;:!?\t ", *range(10, 14)]] = True


class Words:
    """The words of one block of texts, and the hashes of all phrases that start at each of them."""

    def __init__(self, raw: np.ndarray, ends: np.ndarray, salts: np.ndarray, known: int):
        """`ends` are the ends of the texts in raw, `salts` tell their groups apart; an earlier block has counted the first `known` words."""
        self.raw, inside = raw, ~GAPS[raw]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = ends[ends < len(raw)]
        first[cuts] = inside[cuts]
        last[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(ends, self.starts, "right")
        piece = np.cumsum(BREAKS[raw])[self.starts] + self.text if len(raw) else self.text
        words = mix(span_hashes(prefix_hashes(raw), self.starts, self.ends) + salts[self.text])
        self.hashes, self.whole = [words], [np.ones(len(words), bool)]
        for n in range(2, LONGEST + 1):
            self.hashes.append(mix(mix(self.hashes[-1][:-1]) + words[n - 1:]))
            self.whole.append(piece[:len(self.hashes[-1])] == piece[n - 1:])
        self.fresh = [np.arange(len(h)) + n > known for n, h in enumerate(self.hashes, 1)]

    def within(self, bits: np.ndarray) -> list[np.ndarray]:
        """Which phrases of each length are in a bit map."""
        return [marked(bits, h) for h in self.hashes]

    def wanted(self, maps: list[np.ndarray]) -> list[np.ndarray]:
        """Phrases to count in the pass that knows these bit maps: none yet, those proposed, or also those found frequent."""
        if not maps:
            return self.whole
        proposed = self.within(maps[0])
        border = [self.whole[0], *[whole & part[:-1] & part[1:] for whole, part in zip(self.whole[1:], proposed)]]
        if len(maps) == 1:
            return border
        frequent = self.within(maps[1])
        out, hopeful = [np.zeros(len(self.whole[0]), bool)], frequent[0]
        for whole, counted, often in zip(self.whole[1:], border[1:], frequent[1:]):
            out.append(whole & hopeful[:-1] & hopeful[1:] & ~counted)
            hopeful = out[-1] | (counted & often)
        return out

    def spelled(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases of n words that start at the given words, joined by single spaces."""
        pieces = (at[:, None] + np.arange(n)).ravel()
        lengths = self.ends[pieces] - self.starts[pieces] + 1
        out = np.full(int(lengths.sum()), 32, np.uint8)
        spaces = np.cumsum(lengths) - 1
        letters = np.ones(len(out), bool)
        letters[spaces] = False
        out[letters] = self.raw[ragged(self.starts[pieces], lengths - 1)]
        letters[spaces[np.arange(len(spaces)) % n < n - 1]] = True  # the space after a phrase goes
        offsets = np.r_[0, np.cumsum(lengths.reshape(-1, n).sum(1) - 1)]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[letters])])


def blocks(texts: pa.Array, salts: np.ndarray, size: int) -> Iterator[tuple[Words, int]]:
    """All words of the texts, in blocks of about `size` bytes, each with the number of its first text."""
    raw, offsets = buffer_of(texts)
    start = stop = known = 0
    while stop < len(raw):
        aim = stop + size
        ended = int(offsets[np.searchsorted(offsets, aim, "right") - 1])
        inner = ended <= stop and aim < len(raw)
        if inner:  # inside a long text: cut after a word, and repeat the last words in the next block
            end = int(offsets[np.searchsorted(offsets, aim, "right")])
            while aim < end and not GAPS[raw[aim]]:
                aim += 1
            stop = aim
            inner = stop < end
        else:
            stop = ended if aim < len(raw) else len(raw)
        row = int(np.searchsorted(offsets, start, "right")) - 1
        ends = offsets[row + 1:int(np.searchsorted(offsets, stop, "left")) + 1] - start
        words = Words(folded(raw[start:stop]), ends, salts[row:], known)
        known = min(LONGEST - 1, int((words.text == len(ends) - 1).sum())) if inner else 0
        start = start + int(words.starts[-known]) if known else stop
        yield words, row
        del words  # before the next block takes its room
    pa.default_memory_pool().release_unused()


def salts_of(groups: pa.Array) -> np.ndarray:
    raw, offsets = buffer_of(groups)
    return mix(span_hashes(prefix_hashes(raw), offsets[:-1], offsets[1:]) + np.uint64(1))


def hashed_counts(docs: DataFrame, maps: list[Broadcast], size: int) -> DataFrame:
    """(phrase, words, n) by hash for the phrases that these bit maps leave to count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [one.value for one in maps]
        for batch in batches:
            for words, _ in blocks(batch["text"], salts_of(batch["grp"]), size):
                found = [hashes[want & fresh] for hashes, want, fresh in zip(words.hashes, words.wanted(known), words.fresh)]
                del words
                for n, hashes in enumerate(found, 1):
                    value, times = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(value.view(np.int64)), pa.array(np.full(len(value), n, np.int32)), pa.array(times)], ["phrase", "words", "n"])

    return docs.mapInArrow(count, "phrase long, words int, n long").groupBy("phrase", "words").agg(F.sum("n").alias("n"))


def spelled_counts(docs: DataFrame, frequent: Broadcast, size: int) -> DataFrame:
    """(grp, phrase, words, n) by text for phrases in the bit map; words 0 gives each group's number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for batch in batches:
            groups = batch["grp"]
            for words, row in blocks(batch["text"], salts_of(groups), size):
                for n, (hashes, here) in enumerate(zip(words.hashes, words.within(bits)), 1):
                    _, at, times = np.unique(hashes[chosen := np.flatnonzero(here & words.whole[n - 1] & words.fresh[n - 1])], return_index=True, return_counts=True)
                    at = chosen[at]
                    yield pa.RecordBatch.from_arrays(
                        [groups.take(pa.array(row + words.text[at])), words.spelled(at, n).cast(pa.string()), pa.array(np.full(len(at), n, np.int32)), pa.array(times)],
                        ["grp", "phrase", "words", "n"])
                own, times = np.unique(words.text[words.fresh[0]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [groups.take(pa.array(row + own)), pa.array([""] * len(own), pa.string()), pa.array(np.zeros(len(own), np.int32)), pa.array(times)],
                    ["grp", "phrase", "words", "n"])

    out = docs.mapInArrow(count, "grp string, phrase string, words int, n long")
    return out.groupBy("grp", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, group: str, text: str, least: int, sample: float = SAMPLE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(grp, phrase, words, n) for all phrases of one to four words found `least` times, and words 0 for the number of words."""
    docs = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"), F.coalesce(text, F.lit("")).alias("text"))
    proposed = hashed_counts(docs.sample(sample, seed=1), [], block_bytes).where(F.col("n") >= max(2, int(least * sample / 2)))
    proposed = cut_lineage(proposed, "proposed-phrases")
    first = share(proposed, "phrase")
    frequent = cut_lineage(hashed_counts(docs, [first], block_bytes).where(F.col("n") >= least), "frequent-phrases")
    second = share(frequent, "phrase")
    if not frequent.where(F.col("words") < LONGEST).join(proposed, ["phrase", "words"], "left_anti").isEmpty():
        missed = cut_lineage(hashed_counts(docs, [first, second], block_bytes).where(F.col("n") >= least), "missed-phrases")
        second.destroy()
        second = share(frequent.unionByName(missed), "phrase")
    out = cut_lineage(spelled_counts(docs, second, block_bytes).where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")
    first.destroy()
    second.destroy()
    return out


def first_words(k: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), 1, k), " ")


def last_words(k: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), -k, k), " ")


def collocations(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 30, top: int = 2000, covered: int = 80,
                 sample: float = SAMPLE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each group's best phrases: (grp, rank, phrase, a, l, r, n, score).

    A phrase found `a` times is cut where its two parts, found l and r times, score lowest: twice a million
    times a, divided by l + r. Phrases that lie within a longer one in `covered` percent of their places or
    more are left out. Ranks go by score, then a, then the phrase.
    """
    found = frequent_phrases(docs, group, text, least, sample, block_bytes)
    several = found.where("words > 1").withColumnRenamed("n", "a")
    part = found.where("words > 0").select(F.col("grp").alias("_grp"), F.col("phrase").alias("_part"), F.col("n").alias("_n"))

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"head": first_words(F.col("k")), "tail": last_words(F.col("words") - F.col("k"))})
    for name, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(part, (F.col("grp") == F.col("_grp")) & (F.col(name) == F.col("_part"))).withColumnRenamed("_n", count).drop("_grp", "_part")
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    cuts = cuts.withColumn("top", F.lit(2_000_000).cast("decimal(7,0)") * wide("a")).withColumn("bottom", wide("l") + wide("r"))
    scored = cuts.withColumn("score", F.expr("top div bottom")).groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = several.where("words > 2").select("grp", "a", F.explode(F.array_distinct(F.when(
        F.col("words") == 3, F.array(first_words(2), last_words(2))).otherwise(F.array(
            first_words(2), F.array_join(F.slice(F.split("phrase", " "), 2, 2), " "), last_words(2), first_words(3), last_words(3))))).alias("phrase"))
    longer = longer.groupBy("grp", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(longer, ["grp", "phrase"], "left").where(F.col("around").isNull() | (100 * wide("around") < covered * wide("a")))
    kept = kept.select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("grp", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)  # first among parts of a group, then among their best
    best = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    total = found.where("words = 0").select("grp", "n")
    return best.join(total, "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")
