"""Star schema loads: date and course dimensions, the activity fact and the star join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date, calendar_columns, date_key, date_spine
from rollcall.functions.hours import sum_hours
from rollcall.functions.plan import fence
from rollcall.functions.text import match_key, strip
from rollcall.operators.keys import assign_keys, max_key
from rollcall.session import cut_lineage

# Span the date dimension is first loaded with.
DATE_DIM_START = dt.date(2024, 1, 1)
DATE_DIM_END = dt.date(2026, 12, 31)

# Employee ids stay below 2**40 (a trillion versions), leaving room for day distances in a long.
_ID_SPAN = 1 << 40

# Later than any date, in days since 1970.
_LAST_DAY = 1 << 30

# Up to so many periods (about 20 MB) are sent to every executor; more are spread by name.
_BROADCAST_PERIODS = 200_000

FACT_COLUMNS = (
    "activity_id", "employee_id", "date_id", "course_id", "activity_type", "absent_hours", "present_hours",
    "source_system", "validated", "last_update",
)


def load_dim_date(
    spark: SparkSession,
    existing: DataFrame | None = None,
    start: dt.date | str = DATE_DIM_START,
    end: dt.date | str = DATE_DIM_END,
    extra_dates: DataFrame | None = None,
) -> DataFrame:
    """The date dimension over [start, end] plus every date in extra_dates (column full_date).

    Days already in `existing` are kept as they are; only missing days are added, so
    loading twice changes nothing.
    """
    days = date_spine(spark, as_date(start), as_date(end))
    if extra_dates is not None:
        days = days.unionByName(extra_dates.select("full_date").where(F.col("full_date").isNotNull()))
    days = days.distinct()
    if existing is not None:
        days = days.join(existing.select("full_date"), "full_date", "left_anti")
    added = days.select(*[c.alias(n) for n, c in calendar_columns(F.col("full_date")).items()])
    return added if existing is None else existing.unionByName(added)


def load_dim_course(activity: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per case-insensitive course name seen in activity.

    The key is the name lower-cased without trailing spaces; the stored name is its
    smallest spelling. Existing keys keep their row; new keys get ids above the current
    maximum in key order.
    """
    seen = (
        activity.where(F.col("course").isNotNull())
        .groupBy(match_key("course").alias("_key"))
        .agg(F.min("course").alias("course_name"))
    )
    start = 1
    if existing is not None:
        seen = seen.join(existing.select(match_key("course_name").alias("_key")), "_key", "left_anti")
        start = max_key(existing, "course_id") + 1
    added = assign_keys(seen, ["_key"], "course_id", start=start).select("course_id", "course_name")
    return added if existing is None else existing.unionByName(added)


def versions_by_person(dim_employee: DataFrame) -> DataFrame:
    """One row per name and email key with the employee versions under that name, numbered from 0 per name as _copy.

    An email has at most one version a day, so the calendar bounds each array.
    """
    found = dim_employee.select(
        F.lower(strip("full_name")).alias("_nk"), match_key("email").alias("_ek"),
        F.struct("employee_id", "start_date", "end_date").alias("_version"),
    ).where("_nk is not null").groupBy("_nk", "_ek").agg(F.collect_list("_version").alias("_versions"))
    return found.withColumn("_copy", F.row_number().over(Window.partitionBy("_nk").orderBy("_ek")) - 1)


def version_on(versions: Column, day: Column) -> Column:
    """Id of the version valid on a day, else of the nearest in time; the lowest id on ties."""

    def packed(v: Column) -> Column:
        """(distance, id) in one long."""
        distance = F.greatest(F.datediff(v["start_date"], day), F.datediff(day, v["end_date"]) + 1, F.lit(0))
        return distance.cast("long") * F.lit(_ID_SPAN) + v["employee_id"]

    return F.array_min(F.transform(versions, packed)) % F.lit(_ID_SPAN)


def version_periods(dim_employee: DataFrame) -> DataFrame:
    """The periods in which a name links to one version: (_nk, _copy, employee_id, _from, _until), days since 1970.

    Together the periods of a name and email key cover all time. The version to choose (see `version_on`) changes
    only where a version starts or ends, or halfway between such days, so it is worked out for these days alone.
    """
    found = versions_by_person(dim_employee)
    ends = F.array_union(F.col("_versions.start_date"), F.col("_versions.end_date"))
    found = fence(found.withColumn("_ends", F.array_sort(F.transform(F.array_compact(ends), F.unix_date))))

    def near(day: Column, i: Column) -> Column:
        """A bound, the day before it, and the two days halfway to the next bound."""
        half = F.floor((day + F.coalesce(F.get("_ends", i + 1), day) - 1) / 2).cast("int")
        return F.array(day - 1, day, half, half + 1)

    days = F.array_distinct(F.flatten(F.transform("_ends", near)))
    days = F.when(F.size("_ends") > 0, days).otherwise(F.array(F.lit(0)))
    chosen = F.transform(days, lambda d: F.struct(d.alias("_from"), version_on(F.col("_versions"), F.date_from_unix_date(d)).alias("employee_id")))
    in_time = Window.partitionBy("_nk", "_copy").orderBy("_from")
    found = found.select("_nk", "_copy", F.inline(chosen)).withColumn("_before", F.lag("employee_id").over(in_time))
    found = found.where("_before is null or _before <> employee_id")
    return found.select(
        "_nk", "_copy", "employee_id", F.when(F.col("_before").isNotNull(), F.col("_from")).otherwise(-_LAST_DAY).alias("_from"),
        F.coalesce(F.lead("_from").over(in_time) - 1, F.lit(_LAST_DAY)).alias("_until"))


def link_versions(activity: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Activity rows times the employee versions they link to, as employee_id; rows without a version drop out.

    _copy tells the copies of one activity row apart.

    Candidates are versions whose stripped, lower-cased full_name equals the activity's name. Per email
    key one of them is chosen (see `version_on`), so namesakes with different emails each get a copy.

    Names are compared once per name and versions once per period, not for every row. The periods are the
    side that Spark holds in memory: activity has many rows in small files, so Spark would take it for small.
    """
    names = activity.select("employee_name").distinct().withColumn("_nk", F.lower(strip("employee_name")))
    periods = cut_lineage(names.join(version_periods(dim_employee), "_nk").drop("_nk"), "version-periods")
    periods = periods.hint("broadcast" if periods.count() <= _BROADCAST_PERIODS else "shuffle_hash")
    day = F.unix_date("activity_date")
    return activity.join(periods, "employee_name").where(day.between(F.col("_from"), F.col("_until"))).drop("_from", "_until")


def load_fact(activity: DataFrame, dim_employee: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Fact rows: each activity row times its chosen employee versions, with course and date keys.

    Rows whose name matches no version drop out; namesakes with different emails each
    get a copy. activity_id comes from the activity row's id and the number of its copy, so the
    facts need not be sorted to be numbered.
    """
    f = link_versions(activity, dim_employee)
    copies = max_key(versions_by_person(dim_employee), "_copy") + 1
    courses = dim_course.select(match_key("course_name").alias("_ck"), "course_id")
    f = f.withColumn("_ck", match_key("course")).join(courses, "_ck", "left")
    return f.select(
        (F.col("id") * F.lit(copies).cast("long") + F.col("_copy")).alias("activity_id"),
        "employee_id",
        date_key("activity_date").alias("date_id"),
        "course_id",
        "activity_type",
        "absent_hours",
        "present_hours",
        F.col("source").alias("source_system"),
        "validated",
        "last_update",
    )


def star(fact: DataFrame, dim_employee: DataFrame, dim_date: DataFrame, dim_course: DataFrame | None = None) -> DataFrame:
    """Facts inner-joined to their employee version and date (and course when given).

    The dimensions are stored tables; Spark broadcasts them when their measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    s = fact.join(dim_employee, "employee_id").join(dim_date, "date_id")
    if dim_course is not None:
        s = s.join(dim_course, "course_id")
    return s


def period_totals(fact: DataFrame, dim_employee: DataFrame, dim_date: DataFrame, period: list[str]) -> DataFrame:
    """The star with one row per employee version and period instead of one per fact.

    `period` names columns of the date dimension. Hours are the sums of the period's facts; `facts` counts
    them, and `absent_facts` those with absent hours above 0. A version's facts lie together in the stored
    fact, so they are added up where they are read, and only totals are shuffled to meet their version.
    """
    totals = fact.join(dim_date, "date_id").groupBy("employee_id", *period).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col("absent_hours") > 0, 1)).alias("absent_facts"),
        sum_hours("present_hours").alias("present_hours"),
        sum_hours("absent_hours").alias("absent_hours"),
    )
    return totals.join(dim_employee, "employee_id")


def foreign_key_violations(
    fact: DataFrame, dim_employee: DataFrame, dim_date: DataFrame, dim_course: DataFrame
) -> DataFrame:
    """Fact rows whose non-NULL employee, date or course key has no dimension row."""

    def orphans(col: str, dim: DataFrame, name: str) -> DataFrame:
        return (
            fact.where(F.col(col).isNotNull())
            .join(dim.select(col), col, "left_anti")
            .select("activity_id", F.lit(name).alias("dimension"), F.col(col).cast("long").alias("key"))
        )

    return (
        orphans("employee_id", dim_employee, "dim_employee")
        .unionByName(orphans("date_id", dim_date, "dim_date"))
        .unionByName(orphans("course_id", dim_course, "dim_course"))
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; NULLs compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
