"""Place rows into weighted shards by descending a hash tree of regions, racks and shards.

At each level every child draws `-ln(u) / weight` with u hashed from the row's key and the child's
name, and the smallest draw wins, so a child takes rows in proportion to its weight. A draw depends
on no other child: when weights change, rows move only into or out of the subtrees whose weights
changed. `layout` hangs each shard beyond the base tree into a region of its own; growing by one
shard then moves rows only into the new shard.

Null keys are hashed as one key. Null texts have no bytes. Equal rows get different slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]
ROWS_PER_BUCKET = 200_000  # rows that one task numbers; the number of tasks grows with the table


def layout(shards: int, regions: int = 2, racks: int = 3, per_rack: int = 4) -> Tree:
    """Equal shards 0 to n - 1: the base tree is filled rack by rack, later shards get own regions."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = f"region{rack // racks}" if rack < regions * racks else f"added{shard}"
        tree.setdefault(region, {}).setdefault(f"{region}/rack{rack % racks}", {})[shard] = 1.0
    return tree


def winner(key: Column, weights: dict) -> Column:
    """The child with the smallest weighted draw for this key."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    top = float(2**53)
    draws = []
    for child, weight in weights.items():
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(child))), 11).cast("double") + 0.5) / top
        draws.append(F.struct((-F.ln(u) / float(weight)).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def pick(chosen: Column, options: dict) -> Column:
    """The expression of the child that `chosen` names."""
    out = None
    for name, value in options.items():
        out = F.when(chosen == name, value) if out is None else out.when(chosen == name, value)
    return out


def place(df: DataFrame, key: str, tree: Tree, to: str = "shard") -> DataFrame:
    """Add the shard of each row: one weighted draw per level. Shards of weight 0 take no rows."""
    live = {r: {k: {s: w for s, w in shards.items() if w > 0} for k, shards in racks.items()} for r, racks in tree.items()}
    live = {r: {k: s for k, s in racks.items() if s} for r, racks in live.items()}
    live = {r: racks for r, racks in live.items() if racks}
    if not live:
        raise ValueError("the tree has no shard of positive weight")
    k = F.col(key)
    rack_weights = {r: {name: sum(s.values()) for name, s in racks.items()} for r, racks in live.items()}
    region = winner(k, {r: sum(racks.values()) for r, racks in rack_weights.items()})
    df = df.withColumn("_region", region)
    df = df.withColumn("_rack", pick(F.col("_region"), {r: winner(k, racks) for r, racks in rack_weights.items()}))
    shards = {name: winner(k, s) for racks in live.values() for name, s in racks.items()}
    return df.withColumn(to, pick(F.col("_rack"), shards).cast("int")).drop("_region", "_rack")


def number_slots(df: DataFrame, key: str, shard: str = "shard", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `slot`, which counts each shard's rows from 0 without gaps.

    A shard's rows are numbered in buckets of the hashed key, so that no task holds a whole shard;
    each bucket starts where the ones before it end.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)))
    sizes = df.groupBy(F.col(shard).alias("_shard"), F.col("_bucket").alias("_b")).count()
    earlier = Window.partitionBy("_shard").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_b", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_bucket").orderBy(key)
    return (
        df.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_bucket", "_shard", "_b", "_start", "_place")
    )


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder per shard below a new path."""
    df.write.partitionBy(shard).parquet(path)
