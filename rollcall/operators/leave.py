"""Leave in the team calendar, day by day, beside absence records, timesheets and meetings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date, week_number
from rollcall.functions.hours import from_cents
from rollcall.functions.text import name_key, strip
from rollcall.operators.absence import event_date

WEEKLY = r"^FREQ=WEEKLY;COUNT=([0-9]+)$"


def leave_calendar(events: DataFrame) -> DataFrame:
    """(employee_name, leave_date, events): who is on leave on which day, and by how many events.

    Leave covers every day from its first to its last; an end at midnight or without a time is the day
    after the last. Weekly leave with a count repeats so many times; other rules are ignored. An event
    counts once a person and day. Its organizer stands in where nobody attends.
    """
    names = F.filter(F.transform("attendee_list", lambda p: p["name"]), lambda n: n.isNotNull())
    names = F.when(F.size(names) > 0, names).otherwise(F.array(F.col("organizer_person.name")))
    names = F.array_distinct(F.filter(F.transform(names, name_key), lambda n: n != ""))
    before = F.when(F.col("end").rlike("^[0-9]{8}($|T000000)"), 1).otherwise(0)
    leave = events.where(F.lower(strip("categories")) == "leaves").select(
        names.alias("names"), event_date(F.col("start")).alias("first"), F.date_sub(event_date(F.col("end")), before).alias("last"),
        F.regexp_extract("recurrence", WEEKLY, 1).try_cast("int").alias("times"),
    ).where("first is not null")
    days = F.sequence("first", F.greatest("first", "last"))  # without a last day, greatest gives the first
    weeks = F.sequence(F.lit(0), F.greatest(F.coalesce("times", F.lit(1)), F.lit(1)) - 1)
    days = F.array_distinct(F.flatten(F.transform(weeks, lambda w: F.transform(days, lambda d: F.date_add(d, w * 7)))))
    spread = leave.select("names", F.explode(days).alias("leave_date"))
    return spread.select(F.explode("names").alias("employee_name"), "leave_date").groupBy("employee_name", "leave_date").agg(F.count("*").alias("events"))


def absence_cross_check(leave: DataFrame, absences: DataFrame, timesheets: DataFrame, staff: DataFrame) -> DataFrame:
    """Per employee and day, absence records beside calendar leave, and the hours booked on that day.

    Each source is summed alone before they meet, so none multiplies another. Namesakes share their name's leave.
    """
    people = staff.select("source_employee_id", name_key("full_name").alias("employee_name"))
    recorded = absences.where("date_day is not null").join(people, "source_employee_id", "left_semi").select(
        "source_employee_id", "date_day", F.lit(1).alias("records"), F.lit(0).alias("events"))
    planned = leave.join(people, "employee_name").select(
        "source_employee_id", F.col("leave_date").alias("date_day"), F.lit(0).alias("records"), "events")
    days = recorded.unionByName(planned).groupBy("source_employee_id", "date_day").agg(
        F.sum("records").alias("absence_records"), F.sum("events").alias("calendar_events"))
    booked = timesheets.groupBy("source_employee_id", "date_day").agg(F.coalesce(F.sum("duration_hours"), F.lit(0)).alias("_booked"))
    status = F.when(F.col("calendar_events") == 0, "record_only").when(F.col("absence_records") == 0, "calendar_only").otherwise("both")
    return days.join(booked, ["source_employee_id", "date_day"], "left").select(
        "source_employee_id", "date_day", "absence_records", "calendar_events",
        F.coalesce("_booked", F.lit(0)).cast("long").alias("booked_hours"), status.alias("status"))


def timesheet_attendance_gaps(timesheets: DataFrame, staff: DataFrame, attendance: DataFrame, charges: DataFrame) -> DataFrame:
    """Per employee and week with timesheets: hours booked, minutes attended, hours absent, and whether booked work left no trace."""
    week = lambda d: [F.year(d).alias("year"), week_number(d).alias("week_number")]
    filled = lambda c: F.when(c != "", c)
    people = staff.select(
        "source_employee_id", filled(F.lower(strip("email"))).alias("email"), filled(name_key("full_name")).alias("name"))
    keys = ["source_employee_id", "year", "week_number"]
    booked = timesheets.where("date_day is not null").groupBy("source_employee_id", *week("date_day")).agg(
        F.coalesce(F.sum("duration_hours"), F.lit(0)).alias("booked_hours")).join(people, "source_employee_id", "left_semi")
    attended = attendance.groupBy(F.lower(strip("email")).alias("email"), *week("date_day")).agg(F.sum("duration_minutes").alias("minutes"))
    absent = charges.groupBy(name_key("attendees").alias("name"), *week("date")).agg(F.sum("cents").alias("cents"))
    out = booked.join(attended.join(people, "email").select(*keys, "minutes"), keys, "left")
    out = out.join(absent.join(people, "name").select(*keys, "cents"), keys, "left")
    minutes, cents = F.coalesce("minutes", F.lit(0)), F.coalesce("cents", F.lit(0))
    return out.select(
        *keys, "booked_hours", minutes.alias("attended_minutes"), from_cents(cents).alias("absent_hours"),
        ((F.col("booked_hours") > 0) & (minutes == 0) & (cents <= 0)).alias("unexplained"))


def unaccounted_days(staff: DataFrame, timesheets: DataFrame, absences: DataFrame, leave: DataFrame, attendance: DataFrame,
                     start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Runs of working days on which an employee neither booked time, was absent or on leave, nor attended a meeting."""
    start, end = F.lit(as_date(start)), F.lit(as_date(end))
    filled = lambda c: F.when(c != "", c)
    people = staff.select("source_employee_id", filled(F.lower(strip("email"))).alias("email"), filled(name_key("full_name")).alias("employee_name"))
    seen = timesheets.where("duration_hours > 0").select("source_employee_id", F.col("date_day").alias("day"))
    seen = seen.unionByName(absences.select("source_employee_id", F.col("date_day").alias("day")))
    by_name = leave.select("employee_name", F.col("leave_date").alias("day")).join(people, "employee_name")
    by_email = attendance.select(F.lower(strip("email")).alias("email"), F.col("date_day").alias("day")).distinct().join(people, "email")
    for more in (by_name, by_email):
        seen = seen.unionByName(more.select("source_employee_id", "day"))
    seen = seen.where(F.col("day").between(start, end)).groupBy("source_employee_id").agg(F.collect_set("day").alias("seen"))  # at most the range

    working = F.filter(F.sequence(start, end), lambda d: ~F.dayofweek(d).isin(1, 7))
    days = people.join(seen, "source_employee_id", "left").select("source_employee_id", "seen", F.posexplode(working).alias("at", "day"))
    free = days.where(F.col("seen").isNull() | ~F.array_contains("seen", F.col("day")))
    run = F.col("at") - F.row_number().over(Window.partitionBy("source_employee_id").orderBy("at"))
    return free.withColumn("run", run).groupBy("source_employee_id", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").cast("int").alias("days")).drop("run")
