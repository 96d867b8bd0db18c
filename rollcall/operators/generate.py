"""Seeded course facts for trying reports at any size.

Rows come from spark.range, so generation is spread over the cluster; each row's
picks are a hash of (seed, row number, purpose), so the same seed always gives the
same table regardless of partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import date_key

# Course names of the seed catalogue, in catalogue order (ids 1-7).
SEED_COURSES = (
    "SQL Basics",
    "Data Warehousing",
    "ETL Development",
    "Power BI Fundamentals",
    "Data Modeling",
    "Azure Data Factory",
    "Python for Data Engineering",
)

SEED_START = dt.date(2025, 1, 1)
SEED_END = dt.date(2025, 6, 30)


def seed_courses(spark: SparkSession) -> DataFrame:
    """The seven-course catalogue as a course dimension."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(SEED_COURSES)], "course_id bigint, course_name string"
    )


def _unit(seed: int, purpose: str) -> Column:
    """A repeatable number in [0, 1) per row and purpose."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(purpose))
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def seed_facts(
    spark: SparkSession, employee_count: int, n: int, seed: int = 0,
    start: dt.date = SEED_START, end: dt.date = SEED_END,
) -> DataFrame:
    """n course facts over employees 1..employee_count, the seven courses and start..end.

    Absent hours are uniform in [0, 2), present hours in [0, 8), both truncated to two
    decimals; about 30% of rows are validated. Type 'Course', source 'LMS'.
    """
    if employee_count < 1:
        raise ValueError("seed facts need at least one employee")
    days = (end - start).days + 1
    rows = spark.range(n).select(
        (F.col("id") + 1).alias("activity_id"),
        (F.floor(_unit(seed, "employee") * employee_count) + 1).cast("long").alias("employee_id"),
        F.date_add(F.lit(start), F.floor(_unit(seed, "date") * days).cast("int")).alias("_day"),
        (F.floor(_unit(seed, "course") * len(SEED_COURSES)) + 1).cast("long").alias("course_id"),
        (F.floor(_unit(seed, "absent") * 200) / 100).alias("absent_hours"),
        (F.floor(_unit(seed, "present") * 800) / 100).alias("present_hours"),
        (_unit(seed, "validated") > 0.7).alias("validated"),
    )
    return rows.select(
        "activity_id",
        "employee_id",
        date_key("_day").alias("date_id"),
        "course_id",
        F.lit("Course").alias("activity_type"),
        "absent_hours",
        "present_hours",
        F.lit("LMS").alias("source_system"),
        "validated",
        F.lit(None).cast("timestamp_ntz").alias("last_update"),
    )


def seed_employees(spark: SparkSession, n: int) -> DataFrame:
    """Employees 1 to n with made-up names and addresses; a larger n adds rows and changes none."""
    i = F.col("id")
    pick = lambda *names: F.get(F.array(*[F.lit(v) for v in names]), (i % len(names)).cast("int"))
    return spark.range(1, n + 1).select(
        i.alias("employee_id"),
        F.concat(F.lit("Employee "), F.when(i < 1000, F.lpad(i.cast("string"), 3, "0")).otherwise(i.cast("string"))).alias("full_name"),
        F.concat(F.lit("employee"), i.cast("string"), F.lit("@example.com")).alias("email"),
        pick("IT", "HR", "Finance", "Marketing", "Operations").alias("department"),
        pick("Junior", "Mid", "Senior", "Lead").alias("grade"),
        F.concat(F.lit("Manager "), (i % 10 + 1).cast("string")).alias("manager"),
        pick("Engineering", "Data", "QA", "Design", "Support", "Product").alias("discipline"),
    )
