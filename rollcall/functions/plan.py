"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Keep the optimizer from inlining computed columns into later expressions.

    Exploding a one-element array is a Generate node, which projections and filters
    are not collapsed across. Values computed above it are evaluated once per row,
    instead of once per use inside later array lambdas or pushed-down filters, which
    matters when the value is an expensive parse of a whole file.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of df.

    The one row is broadcast and matched on a constant key, so this is a broadcast hash
    join against a single row: no pairs are formed beyond one per row of df.
    """
    key = "_attach_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
