"""Explicit schemas and readers of the landed source tables and stored tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    """Nullable fields from (name, type) or (name, type, default); a default is SQL and may use `loaded_at`."""
    return StructType([StructField(n, t, True, {"default": d[0]} if d else None) for n, t, *d in fields])


S, L, I, D, T, B, F64 = StringType(), LongType(), IntegerType(), DateType(), TimestampNTZType(), BooleanType(), DoubleType()

# Landed inputs, one table each.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "staff": _schema(
        ("source_employee_id", L), ("full_name", S), ("email", S), ("department", S), ("grade", S), ("manager_id", L)
    ),
    "staff_changes": _schema(
        ("change_id", L), ("as_of", D), ("full_name", S), ("email", S), ("department", S), ("grade", S),
        ("manager", S), ("discipline", S),
    ),
    "meeting_exports": _schema(("file_name", S), ("landed_at", T), ("text", S)),
    "calendar_feeds": _schema(("feed_name", S), ("fetched_at", T), ("text", S)),
    "timesheets": _schema(
        ("timesheet_id", L), ("source_employee_id", L), ("date_day", D), ("duration_hours", I),
        ("location_work", S, "'remote'"),
    ),
    "absences": _schema(("absence_id", L), ("source_employee_id", L), ("date_day", D), ("reason", S)),
    "course_changes": _schema(("change_id", L), ("as_of", D), ("source_course_id", L), ("course_name", S)),
}

# Tables the jobs produce.
ATTENDANCE = _schema(
    ("full_name", S), ("email", S), ("date_day", D), ("start_time", T), ("end_time", T), ("duration_minutes", I),
    ("source_dataset", S), ("course", S), ("load_timestamp", T, "loaded_at"),
)
ACTIVITY = _schema(
    ("employee_name", S), ("activity_date", D), ("activity_type", S), ("course", S), ("absent_hours", F64),
    ("present_hours", F64), ("source", S), ("validated", B, "false"), ("discipline", S), ("manager", S),
    ("last_update", T, "loaded_at"),
)
DIM_EMPLOYEE = _schema(
    ("employee_id", L), ("full_name", S), ("email", S), ("department", S), ("grade", S), ("manager", S),
    ("discipline", S), ("start_date", D), ("end_date", D), ("is_current", B),
)
DIM_DATE = _schema(
    ("date_id", I), ("full_date", D), ("year", I), ("month", I), ("month_name", S), ("day", I),
    ("weekday_name", S), ("is_weekend", B), ("week_number", I),
)
DIM_COURSE = _schema(("course_id", L), ("course_name", S))
FACT_ACTIVITY = _schema(
    ("activity_id", L), ("employee_id", L), ("date_id", I), ("course_id", L), ("activity_type", S),
    ("absent_hours", F64), ("present_hours", F64), ("source_system", S), ("validated", B), ("last_update", T),
)
ABSENCE_LIST = _schema(("attendees", S), ("date", D), ("absent_hours", F64))


def source_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]


def apply_defaults(df: DataFrame, schema: StructType, loaded_at: dt.datetime) -> DataFrame:
    """df with the columns of schema, in order and of its types.

    A column that df lacks is filled with the schema's default, or NULL without one; a NULL that df has stays.
    """
    now = df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz")) if "loaded_at" not in df.columns else df
    given = set(df.columns)
    value = {f.name: F.col(f.name) if f.name in given else F.expr(f.metadata.get("default", "NULL")) for f in schema}
    return now.select(*[value[f.name].cast(f.dataType).alias(f.name) for f in schema])
