"""Date expressions of the warehouse's date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import col_of

# Open-ended validity of a dimension version.
END_OF_TIME = dt.date(9999, 12, 31)


def week_number(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday and 1 January always in week 1.

    This is the database's default (US English) week numbering, not ISO weeks:
    2025-01-04 is week 1, 2025-01-05 week 2, 2000-12-31 week 54.
    """
    d = col_of(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an integer, computed arithmetically."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column | str) -> Column:
    """English full month name ('June')."""
    return F.date_format(col_of(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """English full weekday name ('Sunday')."""
    return F.date_format(col_of(d), "EEEE")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The nine attributes of a dim_date row for the date column d."""
    d = col_of(d)
    return {
        "date_id": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "day": F.dayofmonth(d).cast("int"),
        "weekday_name": weekday_name(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
        "week_number": week_number(d),
    }


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from start to end inclusive, one row each, generated in parallel."""
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(f"date range ends before it starts: {start} .. {end}")
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
