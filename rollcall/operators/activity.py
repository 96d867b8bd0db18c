"""Employee activity: the absence list enriched with the day's course and the employee's org data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.hours import from_cents
from rollcall.functions.plan import attach_row
from rollcall.functions.text import name_key
from rollcall.operators.absence import person_maps
from rollcall.operators.keys import assign_keys, max_key
from rollcall.session import cut_lineage

# Working hours in a day; present hours are what is left after absences.
WORKDAY_HOURS = 8

ACTIVITY_COLUMNS = (
    "employee_name", "activity_date", "activity_type", "course", "absent_hours", "present_hours", "source",
    "validated", "discipline", "manager", "last_update",
)


def employee_activity(
    cells: DataFrame,
    attendance: DataFrame,
    staff: DataFrame,
    loaded_at: dt.datetime,
    days: DataFrame | None = None,
    workday_hours: int = WORKDAY_HOURS,
) -> DataFrame:
    """One row per absence-list row, per same-day course attended, per same-named staff row.

    The absence list comes as its charged cells (attendees, date, cents); each person in them has a row
    for every charged date, or only for those in `days` (column date). Names join stripped and upper-cased;
    a person with no course that day gets one row with a NULL course, and one with no staff row gets NULL
    discipline and manager. Present hours are the workday minus absent hours, floored at 0. Both are exact
    two-decimal values.

    Staff and attendance are joined to persons, not to their dates, so the list is neither shuffled nor
    sorted: days without a course are spread from the person's row, days with one come from attendance.
    Each row gets an `id`: the persons are numbered, and each has the same range of ids for its rows.
    """
    dates = cells.select("date").distinct()
    dates = cut_lineage(dates if days is None else dates.join(days, "date", "left_semi"), "activity-dates")
    org = staff.select(
        name_key("full_name").alias("employee_name"),
        F.col("department").alias("discipline"),
        F.col("manager_id").cast("string").alias("manager"),
    ).where(F.col("employee_name").isNotNull())
    persons = person_maps(cells).withColumn("employee_name", name_key("attendees")).join(org, "employee_name", "left")
    persons = assign_keys(persons, ["attendees", "discipline", "manager"], "_person")

    in_order = Window.partitionBy("employee_name").orderBy("activity_date", "course")
    attended = (
        attendance.select(name_key("full_name").alias("employee_name"), F.col("date_day").alias("activity_date"), "course")
        .where(F.col("employee_name").isNotNull())
        .join(F.broadcast(dates.withColumnRenamed("date", "activity_date")), "activity_date", "left_semi")
        .withColumn("_place", F.row_number().over(in_order))
    )
    attended = cut_lineage(attended, "activity-attended")
    n_dates = dates.count()
    span = n_dates + max_key(attended, "_place") + 1

    busy = attended.groupBy("employee_name").agg(F.collect_set("activity_date").alias("_busy"))  # bounded by the calendar
    free = persons.join(busy, "employee_name", "left").repartition(_partitions(cells), "_person")
    free = attach_row(free, dates.agg(F.sort_array(F.collect_list("date")).alias("_dates")))
    open_days = F.when(F.col("_busy").isNull(), F.col("_dates")).otherwise(F.array_except("_dates", "_busy"))
    free = free.select("*", F.posexplode(open_days).alias("_place", "activity_date")).withColumn("course", F.lit(None).cast("string"))
    met = persons.join(attended, "employee_name").withColumn("_place", F.col("_place") + n_dates)

    def rows(found: DataFrame) -> DataFrame:
        absent = F.coalesce(F.element_at("by_date", F.col("activity_date")), F.lit(0))
        present = F.greatest(F.lit(workday_hours * 100).cast("long") - absent, F.lit(0).cast("long"))
        return found.select(
            "employee_name",
            "activity_date",
            F.lit("absence").alias("activity_type"),
            "course",
            from_cents(absent).alias("absent_hours"),
            from_cents(present).alias("present_hours"),
            F.lit("confluence").alias("source"),
            F.lit(False).alias("validated"),
            "discipline",
            "manager",
            F.lit(loaded_at).cast("timestamp_ntz").alias("last_update"),
            (F.col("_person") * F.lit(span).cast("long") + F.col("_place")).alias("id"),
        )

    return rows(free).unionByName(rows(met))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def reconcile(activity: DataFrame, absence_list: DataFrame) -> DataFrame:
    """Loaded versus source absent hours per person and day, with a status.

    Source key: the list's name stripped and upper-cased, and date; loaded key: the
    activity's name and date (source 'confluence' only). Each side keeps its largest
    hours per key. status: match, differs, missing_in_load or extra_in_load.
    """
    src = absence_list.groupBy(
        name_key("attendees").alias("employee_name"), F.col("date").alias("activity_date")
    ).agg(F.max("absent_hours").alias("source_hours"))
    loaded = activity.where(F.col("source") == "confluence").groupBy("employee_name", "activity_date").agg(
        F.max("absent_hours").alias("loaded_hours")
    )
    status = (
        F.when(F.col("_src") & F.col("_ld") & (F.col("source_hours") == F.col("loaded_hours")), F.lit("match"))
        .when(F.col("_src") & F.col("_ld"), F.lit("differs"))
        .when(F.col("_src"), F.lit("missing_in_load"))
        .otherwise(F.lit("extra_in_load"))
    )
    j = src.withColumn("_src", F.lit(True)).join(
        loaded.withColumn("_ld", F.lit(True)), ["employee_name", "activity_date"], "full"
    )
    return j.select(
        "employee_name",
        "activity_date",
        "source_hours",
        "loaded_hours",
        status.alias("status"),
    )


def mark_validated(activity: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Set validated where reconciliation matched the row's person and day; other rows unchanged."""
    ok = reconciled.where(F.col("status") == "match").select(
        "employee_name", "activity_date", F.lit(True).alias("_ok")
    )
    out = activity.join(ok, ["employee_name", "activity_date"], "left")
    return out.select(
        *[
            (F.col("validated") | F.coalesce(F.col("_ok"), F.lit(False))).alias("validated") if c == "validated"
            else F.col(c)
            for c in activity.columns
        ]
    )


def replace_batch(
    existing: DataFrame, batch: DataFrame, source_col: str = "source", date_col: str = "activity_date"
) -> DataFrame:
    """Stored rows with the batch's (source, date) pairs replaced by the batch's rows.

    Rows of other sources, or of the batch's source on other dates, are kept, so loading
    the same batch twice leaves the table unchanged and a later batch never duplicates
    an earlier one. The pairs are distinct (source, date) values, bounded by the
    calendar, and are broadcast for the anti join.
    """
    pairs = batch.select(source_col, date_col).distinct()
    kept = existing.join(F.broadcast(pairs), [source_col, date_col], "left_anti").select(*existing.columns)
    return kept.unionByName(batch.select(*existing.columns))


def keep_ids(existing: DataFrame, batch: DataFrame, id_col: str = "id") -> DataFrame:
    """The batch's rows with the ids of equal stored rows; NULL where there is no equal row left.

    Equal rows are told apart by a running number, so a batch that is loaded again
    keeps each of its ids.
    """
    columns = [c for c in existing.columns if c != id_col]
    alike = Window.partitionBy(*columns)
    stored = existing.withColumn("_copy", F.row_number().over(alike.orderBy(id_col))).select(
        F.struct(*columns, "_copy").alias("_stored"), id_col
    )
    rows = batch.select(*columns).withColumn("_copy", F.row_number().over(alike.orderBy(F.lit(0))))
    return rows.join(stored, F.struct(*columns, "_copy").eqNullSafe(F.col("_stored")), "left").select(id_col, *columns)
