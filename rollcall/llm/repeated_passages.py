"""Find and cut every passage of 200 bytes or more that occurs more than once in a corpus.

Each 200-byte window is represented by an anchor, the smallest hashed 16-byte run in its front part.
Equal windows have equal anchors at equal places, so only windows whose anchors agree on the bytes
that all their windows share (the core) can be equal. Neighbouring windows with one anchor form a
segment. A segment that occurs twice as a whole is repeated. Where one core has different segments,
one of each kind is cut into blocks of STEP windows by their distance from the anchor, and the blocks
are compared in the same way by the longer run that their windows share. Only blocks that agree on it
and still differ have their windows compared one by one. All equality is by 64-bit hashes of whole runs.

Texts are their UTF-8 bytes; null and short texts have no windows and stay whole. Matches never
cross documents, overlaps count, and every occurrence goes. Ids are unique but for repeated rows,
which are copies of each other. Texts without an id stay whole; their segments count as another
occurrence of equal segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import buffer_of, prefix_hashes, ragged, slices, span_hashes
from rollcall.session import cut_lineage

LENGTH = 200
ANCHOR, FRONT = 16, 150  # an anchor's bytes, and the places of a window where it may start
CORE = LENGTH - FRONT + 1
STEP = 15  # windows of a block


def anchors(sums: np.ndarray, size: int) -> np.ndarray:
    """For each window start the leftmost place with the smallest hashed run among the next FRONT places."""
    at = np.arange(size - ANCHOR + 1)
    least = (span_hashes(sums, at, at + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= FRONT:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < FRONT:
        least = np.minimum(least[:width - FRONT], least[FRONT - width:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


COLUMNS = ["core", "whole", "doc", "first", "windows", "back"]


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, np.ndarray, list[dict]]]:
    """Each document's id, bytes and listed runs of windows."""
    for batch in batches:
        for doc, text, runs in zip(*(batch.column(c) for c in ("doc", "text", "runs"))):
            yield doc, np.frombuffer(text.as_py().encode(), np.uint8), runs.as_py()


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(core, whole, doc, first, windows, back) for each run of windows with one anchor, `back` bytes after the first start."""
    for batch in batches:
        done = 0
        for piece, _ in slices([batch.column("text")]):
            docs = batch.column("doc").slice(done, len(piece))
            done += len(piece)
            raw, offsets = buffer_of(piece)
            if len(raw) < LENGTH:
                continue
            sums = prefix_hashes(raw)
            counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
            starts = ragged(offsets[:-1], counts)
            if not len(starts):
                continue
            anchor = anchors(sums, len(raw))[starts]
            owner = np.repeat(np.arange(len(counts)), counts)
            first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
            windows = np.diff(np.r_[first, len(starts)])
            low, anchor, owner = starts[first], anchor[first], owner[first]
            whole = span_hashes(sums, low, low + windows + LENGTH - 1) ^ (anchor - low).astype(np.uint64)
            core = span_hashes(sums, anchor, anchor + CORE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), docs.take(pa.array(owner)),
                 pa.array(low - offsets[owner]), pa.array(windows.astype(np.int16)), pa.array((anchor - low).astype(np.int16))], COLUMNS)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same columns for each block of the listed segments; a block's core is the run that all its windows hold."""
    for doc, raw, runs in listed(batches):
        sums = prefix_hashes(raw)
        first, windows, back = (np.array([r[c] for r in runs]) for c in ("first", "windows", "back"))
        starts, run = ragged(first, windows), np.repeat(np.arange(len(runs)), windows)
        anchor = (first + back)[run]
        block = (anchor - starts) // STEP
        head = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (run[1:] != run[:-1])])
        count = np.diff(np.r_[head, len(starts)])
        low, anchor, last = starts[head], anchor[head], (anchor - block * STEP)[head]
        core, whole = span_hashes(sums, last, last - STEP + 1 + LENGTH), span_hashes(sums, low, low + count + LENGTH - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array([doc.as_py()] * len(low), doc.type), pa.array(low),
             pa.array(count.astype(np.int16)), pa.array((anchor - low).astype(np.int16))], COLUMNS)


def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, doc, start) of every window in the listed blocks of each text."""
    for doc, raw, runs in listed(batches):
        at = ragged(np.array([r["first"] for r in runs]), np.array([r["windows"] for r in runs]))
        found = span_hashes(prefix_hashes(raw), at, at + LENGTH)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([doc.as_py()] * len(at), doc.type), pa.array(at)], ["hash", "doc", "start"])


def compare(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that occur twice as a whole, and by document one run of each kind whose core has several kinds."""
    kinds = found.groupBy("core", "whole").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in COLUMNS[2:]])
    cores = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1")
    kinds = cut_lineage(kinds.join(cores.select("core", "kinds"), "core"), "kinds")
    spans = found.join(kinds.where("copies > 1").select("core", "whole"), ["core", "whole"]).select(
        "doc", F.col("first").alias("start"), (F.col("first") + F.col("windows") + LENGTH - 1).alias("end"))
    differing = kinds.where("kinds > 1 and doc is not null").groupBy(F.col("doc").alias("of")).agg(
        F.collect_list(F.struct("first", "windows", "back")).alias("runs"))
    return spans, differing


def repeated_spans(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, start, end) in bytes; together these spans cover exactly the repeated windows."""
    source = docs.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    runs = f"core bigint, whole bigint, doc {kind}, first bigint, windows smallint, back smallint"

    def texts_of(differing: DataFrame) -> DataFrame:
        return source.join(differing, F.col("doc") == F.col("of")).select("doc", "text", "runs")

    spans, differing = compare(cut_lineage(source.mapInArrow(segments, runs), "segments"))
    finer, differing = compare(cut_lineage(texts_of(differing).mapInArrow(blocks, runs), "blocks"))
    windows = cut_lineage(texts_of(differing).mapInArrow(window_hashes, f"hash bigint, doc {kind}, start bigint"), "windows")
    twice = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    single = windows.join(twice, "hash").select("doc", "start", (F.col("start") + LENGTH).alias("end"))
    return spans.unionByName(finer).unionByName(single)


def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """What is left of each text without its spans."""
    for texts, spans in batches:
        kept, removed, runs = [], [], []
        for text, listed in zip(texts, spans):
            raw = (text.as_py() or "").encode()
            edges = np.zeros(len(raw) + 1, np.int32)
            flat = listed.values
            if flat is not None and len(flat):
                np.add.at(edges, flat.field("start").to_numpy(), 1)
                np.add.at(edges, flat.field("end").to_numpy(), -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
        yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                         ["kept_bytes", "n_removed", "n_spans"])


def remove_repeated(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `kept_bytes`, `n_removed` and `n_spans` to every row; the input's text stays as it is."""
    spans = repeated_spans(docs, doc, text).groupBy(F.col("doc").alias("_of")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(cut_lineage(spans, "spans"), F.col(doc) == F.col("_of"), "left")
    out = joined.withColumn("_cut", F.arrow_udf(cut, "struct<kept_bytes:binary,n_removed:bigint,n_spans:bigint>")(text, "_spans"))
    return out.withColumns({c: F.col(f"_cut.{c}") for c in ("kept_bytes", "n_removed", "n_spans")}).drop("_cut", "_of", "_spans")


def readable(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Bytes as text, without the remains of characters that a cut went through."""
    for batch in batches:
        yield pa.array([(x.as_py() or b"").decode("utf-8", "ignore") for x in batch], pa.string())
