"""Surrogate keys: dense, increasing ids in a chosen order, without a single-task window.

A global row_number() runs in one task. Instead the rows are range-partitioned and
sorted by the order columns, and each row's partition and place within it are
materialized once in the checkpoint folder (so they are fixed even if a task is
retried); its id is its partition's offset plus its place within the partition. The offsets table has one
row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import cut_lineage

_PART, _MID, _OFF = "_key_part", "_key_mid", "_key_offset"


def assign_keys(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add id_col numbering the rows start, start+1, ... in order_by order (ties arbitrary)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ranged = ranged.withColumns({_PART: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
    ranged = cut_lineage(ranged, "keys")
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.col(_PART).cast("long") * F.lit(1 << 33)
    base = start if isinstance(start, Column) else F.lit(start)
    out = ranged.join(F.broadcast(offsets), _PART, "left")
    out = out.withColumn(id_col, (base.cast("long") + F.coalesce(F.col(_OFF), F.lit(0)) + local).cast("long"))
    return out.drop(_PART, _MID, _OFF)


def max_key(df: DataFrame, id_col: str) -> int:
    """Largest id in df, 0 when empty (one scalar aggregate)."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0
