"""Groups of near-duplicate texts by min-max hashing, banding and checks on full shingle sets.

A text's set holds its distinct runs of five lower-case words (fewer words: all of them as one run).
Each hash function keeps both the smallest and the largest value over the set, so half the functions
fill a signature. Texts with equal sets form one class. Classes that agree on a band of the signature
are candidates, and two are linked only if their full sets are similar enough.

A band's classes aren't compared all with all. First each is compared with one hub of its band. Links
join classes into components, and pairs inside a component need no further look. Only pairs in
different components that still share a band are then compared, so no link is lost, yet a large group
of copies costs comparisons in proportion to its size.

Null texts and texts without words have empty sets and no links. Rows that share an id count as one
document. Rows without an id take part in no link; equal rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.bit_maps import is_marked, only_marked, share
from rollcall.llm.components import components
from rollcall.llm.text_arrays import buffer_of, folded, mix, prefix_hashes, ragged, slices, span_hashes, word_bounds
from rollcall.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 8  # a pair of similarity 0.85 agrees on no band 4 times in 100,000, one of 0.9 once in 70 million
HUB_ROUNDS = 4
PAIR_BYTES, SET_VALUES = 1 << 22, 1 << 16  # texts and set values of pairs compared at once inside a task
PARITIES = 8  # 64-bit words of parity bits for each set
SKETCH = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>,bits:array<bigint>>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row (ascending in each text) and each text's count."""
    raw, offsets = buffer_of(texts)
    raw = folded(raw)
    starts, ends, counts = word_bounds(raw, offsets)
    words = np.concatenate([span_hashes(prefix_hashes(raw), starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)])
    length = np.minimum(counts, SHINGLE_WORDS)
    runs = np.where(counts > 0, counts - length + 1, 0)
    at = ragged(np.cumsum(counts) - counts, runs)
    length = np.repeat(length, runs)
    value = length.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        value = mix(value) + np.where(k < length, words[at + k], np.uint64(0))
    value = mix(value)
    ends = np.cumsum(runs)
    sets = [np.unique(value[a:b]) for a, b in zip((ends - runs).tolist(), ends.tolist())]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def parities(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bits that tell how many values of a set fall on them, odd or even: one row per set.

    A value found in only one of two sets changes one bit, so sets differ in at least as many values as bits.
    """
    bit, word = np.uint64(1) << (values & np.uint64(63)), (values >> np.uint64(6)) % np.uint64(PARITIES)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), starts) for k in range(PARITIES)], 1).view(np.int64)


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Band hashes of each non-empty set: one row per set."""
    half = BANDS * ROWS // 2
    seeds = mix(np.arange(1, half + 1, dtype=np.uint64))
    flips, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    short = (values >> np.uint64(32)).astype(np.uint32)[:, None]
    kept = np.empty((len(counts), 2 * half), np.uint32)
    start = 0
    for i, end in enumerate(np.cumsum(counts).tolist()):
        least, most = np.full(half, 2**32 - 1, np.uint32), np.zeros(half, np.uint32)
        for at in range(start, end, 512):  # a block stays in the processor's cache
            hashed = (short[at:min(at + 512, end)] ^ flips) * factors
            np.minimum(least, hashed.min(0), out=least)
            np.maximum(most, hashed.max(0), out=most)
        kept[i, :half], kept[i, half:] = least, most
        start = end
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(counts), 1))  # so that no two bands share a value
    for row in range(ROWS):
        bands = mix(bands + kept[:, row::ROWS])
    return bands


def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, two digests and band hashes of each text's shingle set."""
    done: list[pa.Array] = []
    kind = pa.struct([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])
    for piece, last in slices(batches):
        values, counts = shingle_sets(piece)
        some = counts > 0
        digests, bands, bits = np.zeros((2, len(counts)), np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if some.any():
            at = (np.cumsum(counts) - counts)[some]
            digests[0, some], digests[1, some] = np.add.reduceat(values, at), np.add.reduceat(mix(values), at)
            bands, bits = signatures(values, counts[some]), parities(values, at)
        parts = [pa.array(x) for x in (counts, digests[0].view(np.int64), digests[1].view(np.int64))]
        for width, flat in ((BANDS, bands.ravel().view(np.int64)), (PARITIES, bits.ravel())):
            parts.append(pa.ListArray.from_arrays(np.r_[0, np.cumsum(some * width)].astype(np.int32), flat))
        done.append(pa.StructArray.from_arrays(parts, ["n_shingles", "set_a", "set_b", "bands", "bits"]).cast(kind))
        if last:
            yield pa.concat_arrays(done)
            done = []


def sets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`shingle_sets` of many texts, worked out slice by slice."""
    found = [shingle_sets(piece) for piece, _ in slices(iter([texts]))]
    return np.concatenate([values for values, _ in found]), np.concatenate([counts for _, counts in found])


def shared_counts(values: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values the sets left[i] and right[i] share, for each pair i."""
    starts, shared = np.cumsum(counts) - counts, np.zeros(len(left), np.int64)
    ends, at = np.cumsum(counts[left] + counts[right]), 0
    while at < len(left):  # about SET_VALUES at once, or one pair
        start, before = at, ends[at - 1] if at else 0
        at = max(start + 1, int(np.searchsorted(ends, before + SET_VALUES, "right")))
        pair = mix(np.arange(1, at - start + 1, dtype=np.uint64))  # a value counts as shared only inside its own pair
        both = []
        for side in (left[start:at], right[start:at]):
            both.append(mix(values[ragged(starts[side], counts[side])] + np.repeat(pair, counts[side])))
        found = np.isin(both[0], both[1], assume_unique=True)
        shared[start:at] = np.bincount(np.repeat(np.arange(at - start), counts[left[start:at]])[found], minlength=at - start)
    return shared


def similar(percent: int):
    """A function that tells whether the full sets of two texts reach a similarity, in percent."""

    def linked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sides in batches:
            out = [np.zeros(0, bool)]
            sizes = sum(pc.fill_null(pc.binary_length(side), 0).to_numpy(zero_copy_only=False).astype(np.int64) for side in sides)
            ends, at = np.cumsum(sizes), 0
            while at < len(sizes):  # about PAIR_BYTES of text at once, or one pair; a text of many pairs is read once
                start, before = at, ends[at - 1] if at else 0
                at = max(start + 1, int(np.searchsorted(ends, before + PAIR_BYTES, "right")))
                texts = pa.concat_arrays([side[start:at].fill_null("") for side in sides]).dictionary_encode()
                values, counts = sets_of(texts.dictionary)
                left, right = np.split(texts.indices.to_numpy(), 2)
                both = shared_counts(values, counts, left, right)
                out.append(100 * both >= percent * (counts[left] + counts[right] - both))
            yield pa.array(np.concatenate(out))
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(linked, "boolean")


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether sizes and parity bits leave room for a link; true for every link."""
    size = a["n_shingles"] + b["n_shingles"]
    fits = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
    differ = [F.bit_count(a["bits"][k].bitwiseXOR(b["bits"][k])) for k in range(PARITIES)]
    return fits & ((100 + percent) * sum(differ[1:], differ[0]) <= (100 - percent) * size)


def each_set(texts: Column) -> Column:
    """The shingle hashes of each text."""

    @F.arrow_udf("array<bigint>")
    def hashes(column: pa.Array) -> pa.Array:
        values, counts = sets_of(column.fill_null(""))
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), values.view(np.int64))

    return hashes(texts)


def prefix_pairs(labels: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes (node, label, of) with different labels that may be similar enough; no link is left out.

    All sets list their values in one order, rare ones first. The first value that two similar sets share
    then stands near the front of both, so only the front of each list is compared. Copies with many
    words of their own, which are alike but not enough, share no value there.
    """
    sets = labels.join(texts, "node").select("node", "label", "of", each_set(F.col("body")).alias("values"))
    sets = sets.withColumns({"set": F.xxhash64("values"), "n": F.size("values").cast("long")}).dropDuplicates(["node", "of", "set"])
    values = cut_lineage(sets.select("node", "label", "of", "set", "n", F.explode("values").alias("value")), "open-sets")
    found = values.groupBy("value").agg(F.count("*").alias("found"))
    place = F.row_number().over(Window.partitionBy("node", "of", "set").orderBy("found", "value"))
    front = values.join(found, "value").withColumn("left", F.col("n") - place + 1)  # values from here on
    front = front.where((F.col("found") > 1) & (100 * F.col("left") >= percent * F.col("n"))).select("node", "label", "of", "n", "value", "left")
    front = cut_lineage(front, "fronts")
    x = front.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).alias("x")  # the smaller set of a pair
    y = front.alias("y")
    met = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.label") != F.col("y.label"))
                 & (F.struct("x.n", "x.node") < F.struct("y.n", "y.node")) & may_be_similar(F.col("x.of"), F.col("y.of"), percent)
                 & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))))
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts (node, body) are similar enough. Texts of no pair aren't shuffled."""
    nodes = pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("node"))
    texts = texts.where(is_marked(share(nodes, "node"), F.xxhash64("node")))
    of_a = texts.select(F.col("node").alias("a"), F.col("body").alias("text_a"))
    of_b = texts.select(F.col("node").alias("b"), F.col("body").alias("text_b"))
    return pairs.join(of_a, "a").join(of_b, "b").where(similar(percent)("text_a", "text_b")).select("a", "b")


def merged(groups: DataFrame | None, new: DataFrame) -> DataFrame:
    """(node, component) after new links (a, b) between nodes; only components that these touch are worked on."""
    if groups is None:
        return cut_lineage(components(new), "components")
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), "component")
        new = new.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    step = cut_lineage(components(new), "components")
    moved = groups.join(step.select(F.col("node").alias("component"), F.col("component").alias("to")), "component", "left")
    moved = moved.select("node", F.coalesce("to", "component").alias("component"))
    return cut_lineage(moved.unionByName(step.join(groups, "node", "left_anti")), "components")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Per row of docs: (doc, n_shingles, component), the component named by its smallest id."""
    sketched = docs.select(F.col(doc).alias("doc"), F.arrow_udf(sketch, SKETCH)(text).alias("s")).select("doc", "s.*")
    sketched = cut_lineage(sketched, "sketches")
    set_key = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(
        sketched.where("n_shingles > 0 and doc is not null").groupBy(*set_key)
        .agg(F.min("doc").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.count("*").alias("copies")), "classes")
    shared = classes.select(F.explode("bands").alias("value")).groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    shared = cut_lineage(shared, "shared-bands")
    member = classes.select("node", F.explode(only_marked(share(shared, "value"), F.col("bands"))).alias("value"))
    member = cut_lineage(member.join(shared, "value", "left_semi"), "bands")  # the bit map lets some others pass
    nodes = share(member.select(F.xxhash64("node").alias("node")).distinct(), "node")
    signed = classes.where(is_marked(nodes, F.xxhash64("node"))).select("node", F.struct("n_shingles", "bits").alias("of"))
    of_a, of_b = (signed.select(F.col("node").alias(c), F.col("of").alias(f"of_{c}")) for c in ("a", "b"))
    texts = docs.select(F.col(doc).alias("node"), F.col(text).alias("body")).where("node is not null")
    texts = cut_lineage(texts.where(is_marked(nodes, F.xxhash64("node"))), "candidates")

    tested = joined = None
    before = 0  # pairs open before the last round
    labelled = member.withColumn("label", F.col("node"))
    for turn in range(HUB_ROUNDS + 1):
        hub = F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "label")).alias("hub")
        bucket = labelled.groupBy("value", "label").agg(F.count("*").alias("n"), hub)
        bucket = bucket.groupBy("value").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count("*").alias("labels"), F.min("hub").alias("hub"))
        bucket = cut_lineage(bucket.where("labels > 1"), "hubs")
        size = bucket.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
        if not size[0]:
            break
        # The pairs left over are compared one by one once they are few or a round with hubs no longer halves them.
        rest = turn == HUB_ROUNDS or (turn and (size[1] <= 4 * size[0] or 2 * size[1] > before))
        before = size[1]
        labelled = cut_lineage(labelled.join(bucket.select("value", "hub"), "value"), "open")
        member = labelled.select("value", "node")
        if rest:
            pairs = prefix_pairs(labelled.select("node", "label").distinct().join(signed, "node"), texts, percent)
        else:
            pairs = labelled.where(F.col("hub.label") != F.col("label")).select(
                F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
            pairs = pairs.join(of_a, "a").join(of_b, "b").where(may_be_similar(F.col("of_a"), F.col("of_b"), percent)).select("a", "b")
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = cut_lineage(pairs, "pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        joined = merged(joined, cut_lineage(links(pairs, texts, percent), "similar"))
        labelled = member.join(joined, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
        if rest:
            break
    groups = classes.select("n_shingles", "set_a", "set_b", "node", "copies")
    if joined is not None:
        groups = groups.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    else:
        groups = groups.withColumn("component", F.col("node"))
    groups = cut_lineage(groups.where("copies > 1 or component <> node").select(*set_key, "component"), "groups")
    return sketched.drop("bands", "bits").join(groups, set_key, "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
