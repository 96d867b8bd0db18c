"""Next-month absent hours per department from the monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.plan import attach_row
from rollcall.functions.text import match_key
from rollcall.session import cut_lineage


def absence_forecast(star: DataFrame) -> DataFrame:
    """Least-squares linear trend over the whole history of each department, one month ahead.

    The history runs from the first to the last month with activity in any department.

    Monthly absent hours per department group (missing months count 0) are reduced to
    the five sums of a simple regression, so the fit is one aggregation; the forecast is
    floored at 0 and rounded to two decimals.
    """
    monthly = star.groupBy(
        match_key("department").alias("_k"), "department", (F.col("year") * 12 + F.col("month") - 1).alias("_m")
    ).agg(F.sum(F.col("absent_hours").cast("decimal(18,2)")).alias("_h"))
    monthly = cut_lineage(monthly, "department-months")  # read three times below
    last = monthly.agg(F.min("_m").alias("_first"), F.max("_m").alias("_last"))
    depts = monthly.groupBy("_k").agg(F.min("department").alias("department"))
    sums = monthly.groupBy("_k", "_m").agg(F.sum("_h").cast("double").alias("_y"))
    grid = attach_row(depts, last).select(
        "_k", "department", "_last", F.explode(F.sequence("_first", "_last")).alias("_m")
    )
    cells = grid.join(sums, ["_k", "_m"], "left").select(
        "_k", "department", "_last", (F.col("_m") - F.col("_last")).cast("double").alias("_x"),
        F.coalesce("_y", F.lit(0.0)).alias("_y"),
    )
    fit = cells.groupBy("_k", "department", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_x").alias("sx"), F.sum("_y").alias("sy"),
        F.sum(F.col("_x") * F.col("_y")).alias("sxy"), F.sum(F.col("_x") * F.col("_x")).alias("sxx"),
        F.max(F.when(F.col("_x") == 0, F.col("_y"))).alias("last_actual_hours"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    target = F.col("_last") + 1
    return fit.select(
        "department",
        (target / 12).cast("int").alias("year"),
        (target % 12 + 1).cast("int").alias("month"),
        F.round(F.greatest(intercept + slope, F.lit(0.0)), 2).alias("forecast_absent_hours"),
        F.col("n").cast("int").alias("months_used"),
        F.round("last_actual_hours", 2).alias("last_actual_hours"),
    )
