"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler calls. Every job reads the landed Parquet
tables under `root` (one file per table, named after the table) and returns its
result as a DataFrame; jobs that store tables write them below the session's
checkpoint folder or a path the caller passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date
from rollcall.operators import absence, activity, courses, identity, leave, organisation, overlaps, quality, scd2, warehouse
from rollcall.plans import chain, landing, reports, source_reports
from rollcall.session import scratch_path
from rollcall.sources import meetings, storage
from rollcall.sources.tables import read_source

DEFAULT_DAY = dt.date(2025, 6, 2)


# Meeting exports ---------------------------------------------------------------------------

def attendance_ingest(spark: SparkSession, root: str, loaded_at: dt.datetime = chain.DEFAULT_LOADED_AT) -> DataFrame:
    """Attendance rows of every landed meeting file (rejects left out)."""
    return chain.store(spark, root, loaded_at).attendance()


def meeting_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Files without a participant header and participant lines with an unreadable duration."""
    return chain.store(spark, root).attendance_rejects()


def meeting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per loadable meeting file with its schedule and row counts."""
    return meetings.sessions(read_source(spark, root, "meeting_exports"))


def attendance_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.attendance_duplicate_keys(chain.store(spark, root).attendance())


def employee_monthly_attendance(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.employee_monthly_attendance(chain.store(spark, root).attendance())


def course_daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.course_daily_attendance(chain.store(spark, root).attendance())


def approx_course_reach(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.approx_course_reach(chain.store(spark, root).attendance())


def latest_attendance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.latest_attendance(chain.store(spark, root).attendance(), k)


# Calendar feeds ----------------------------------------------------------------------------

def calendar_events_export(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar event with people reduced to names."""
    return chain.store(spark, root).events_export()


def event_issues(spark: SparkSession, root: str) -> DataFrame:
    return chain.store(spark, root).event_issues()


def attendee_hours(spark: SparkSession, root: str) -> DataFrame:
    return absence.attendee_hours(chain.store(spark, root).charges())


def calendar_absence_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The dense absence list: every charged person on every charged date."""
    return chain.store(spark, root).absence_list()


def absence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return absence.absence_matrix(chain.store(spark, root).charges())


def leave_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Who is on leave on which day, by the team calendars."""
    return leave.leave_calendar(chain.store(spark, root).events())


# Enrichment and reconciliation -------------------------------------------------------------

def employee_activity_build(
    spark: SparkSession, root: str, loaded_at: dt.datetime = chain.DEFAULT_LOADED_AT
) -> DataFrame:
    return chain.store(spark, root, loaded_at).activity().drop("id")


def reconcile_absences(spark: SparkSession, root: str) -> DataFrame:
    return activity.reconcile(chain.store(spark, root).activity().drop("id"), chain.store(spark, root).absence_list())


def mark_validated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Employee activity with validated set where it agrees with the calendar list.

    The updated table is written to a new location (out_dir, or a fresh folder under
    the checkpoint folder), never over the activity it was computed from.
    """
    act = chain.store(spark, root).activity().drop("id")
    marked = activity.mark_validated(act, activity.reconcile(act, chain.store(spark, root).absence_list()))
    return storage.publish(marked, out_dir or scratch_path(spark, "employee-activity-validated"))


def activity_on_day(spark: SparkSession, root: str, name: str | None = None, day: dt.date | str = DEFAULT_DAY
                    ) -> DataFrame:
    """All activity of one person on one date; name compares case-insensitively.

    Without a name, the person is the staff row with the smallest employee id.
    """
    if name is None:
        first = read_source(spark, root, "staff").orderBy("source_employee_id").select("full_name").first()
        name = first[0] if first else ""
    act = chain.store(spark, root).activity().drop("id")
    return act.where(
        (F.lower(F.rtrim("employee_name")) == F.lit(name.rstrip(" ").lower()))
        & (F.col("activity_date") == F.lit(as_date(day)))
    )


def course_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_monthly_activity(chain.store(spark, root).activity().drop("id"))


def all_sources_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity from calendars, timesheets and absence records in one stored table."""
    found = chain.store(spark, root)
    return landing.load_all_sources(found, f"{found.folder}/all-sources")


def identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every name and email seen in meetings and calendars, linked to one employee where that is certain."""
    found = chain.store(spark, root)
    return identity.resolve_identities(found.attendance(), found.events(), found.source("staff"))


def absence_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Absence records, calendar leave and booked hours per employee and day."""
    s = chain.store(spark, root).source
    return leave.absence_cross_check(leave_calendar(spark, root), s("absences"), s("timesheets"), s("staff"))


def timesheet_attendance_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Booked weeks beside meeting minutes and calendar absence."""
    found = chain.store(spark, root)
    return leave.timesheet_attendance_gaps(found.source("timesheets"), found.source("staff"), found.attendance(), found.charges())


def unaccounted_days(
    spark: SparkSession, root: str, start: dt.date | str = "2025-01-01", end: dt.date | str = "2025-06-30"
) -> DataFrame:
    """Stretches of working days on which an employee left no trace in any source."""
    found = chain.store(spark, root)
    return leave.unaccounted_days(
        found.source("staff"), found.source("timesheets"), found.source("absences"), leave_calendar(spark, root), found.attendance(), start, end)


# Employee dimension ------------------------------------------------------------------------

def dim_employee_load(spark: SparkSession, root: str, as_of: dt.date | str = scd2.DEFAULT_LOAD_DATE) -> DataFrame:
    """First load of the employee dimension; dimension and rejected staff rows are stored side by side."""
    folder = scratch_path(spark, "dim-employee-load")
    dim, rejects = scd2.load_dim_employee(read_source(spark, root, "staff"), as_of)
    storage.publish(rejects, f"{folder}/rejects")
    return storage.publish(dim, f"{folder}/dim_employee")


def dim_employee_reload(spark: SparkSession, root: str, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """The employee history with the staff table loaded onto it again, stored beside its rejects."""
    folder = scratch_path(spark, "dim-employee-reload")
    history = chain.store(spark, root).dim_employee()
    dim, rejects = scd2.reload_staff(history, read_source(spark, root, "staff"), as_of)
    storage.publish(rejects, f"{folder}/rejects")
    return storage.publish(dim, f"{folder}/dim_employee")


def dim_employee_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows and staff changes that the employee dimension could not take, with the reason."""
    return chain.store(spark, root).dim_employee_rejects()


def dim_employee_history(spark: SparkSession, root: str) -> DataFrame:
    return chain.store(spark, root).dim_employee()


def employee_as_of(spark: SparkSession, root: str, as_of: dt.date | str = "2025-06-30") -> DataFrame:
    return scd2.as_of_view(chain.store(spark, root).dim_employee(), as_of)


def department_headcount_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_headcount_monthly(chain.store(spark, root).dim_employee())


def organisation_absences(spark: SparkSession, root: str) -> DataFrame:
    """Absence days per month in each manager's whole organisation."""
    return organisation.organisation_absences(read_source(spark, root, "staff"), read_source(spark, root, "absences"))


def meeting_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Time each participant spent in meetings per day, overlaps counted once."""
    return overlaps.meeting_overlaps(chain.store(spark, root).attendance())


# Courses over time -------------------------------------------------------------------------

def course_retention(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_retention(chain.store(spark, root).attendance())


def course_completion(spark: SparkSession, root: str) -> DataFrame:
    return courses.course_completion(chain.store(spark, root).attendance())


def dim_course_history(spark: SparkSession, root: str) -> DataFrame:
    """Course names as versions with validity dates, stored beside the rejected changes."""
    folder = scratch_path(spark, "dim-course-history")
    versions, rejects = courses.course_history(read_source(spark, root, "course_changes"))
    storage.publish(rejects, f"{folder}/rejects")
    return storage.publish(versions, f"{folder}/dim_course_history")


def renamed_course_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attendance of each course under all its names."""
    return courses.renamed_course_attendance(chain.store(spark, root).attendance(), dim_course_history(spark, root))


# Star schema -------------------------------------------------------------------------------

def dim_course_load(spark: SparkSession, root: str) -> DataFrame:
    return chain.store(spark, root).dim_course()


def dim_date_load(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension's base span extended by every activity date."""
    return chain.store(spark, root).dim_date()


def fact_activity_load(spark: SparkSession, root: str) -> DataFrame:
    return chain.store(spark, root).fact().select(*warehouse.FACT_COLUMNS)


def course_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: present and absent hours per course, year and week."""
    return reports.course_weekly_hours(chain.store(spark, root).star(with_course=True))


def employee_monthly_avg_absence(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_monthly_avg_absence(chain.store(spark, root).totals("year", "month"))


def top_absent_months(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_absent_months(chain.store(spark, root).totals("year", "month"), k)


def absent_in_week(spark: SparkSession, root: str, year: int = 2025, week: int = 27) -> DataFrame:
    return reports.absent_in_week(chain.store(spark, root).star(), year, week)


def department_monthly_hours(
    spark: SparkSession, root: str, start: dt.date | str = "2025-01-01", end: dt.date | str = "2025-06-30"
) -> DataFrame:
    w = chain.store(spark, root)
    totals = w.totals("year", "month", within=(as_date(start), as_date(end)))
    return reports.department_monthly_hours(totals, w.dim_date(), w.dim_employee(), start, end)


def running_present_hours(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return reports.running_present_hours(chain.store(spark, root).star(), start, end)


def daily_median_present_hours(spark: SparkSession, root: str) -> DataFrame:
    w = chain.store(spark, root)
    return reports.daily_median_present_hours(w.fact().join(w.dim_date(), "date_id"))


def approx_daily_median_present(spark: SparkSession, root: str) -> DataFrame:
    w = chain.store(spark, root)
    return reports.approx_daily_median_present(w.fact().join(w.dim_date(), "date_id"))


def employee_day_detail(spark: SparkSession, root: str, employee_id: int = 1, day: dt.date | str = DEFAULT_DAY
                        ) -> DataFrame:
    return reports.employee_day_detail(chain.store(spark, root).star(), employee_id, day)


def missing_dates(
    spark: SparkSession, root: str, start: dt.date | str = "2025-01-01", end: dt.date | str = "2025-06-30"
) -> DataFrame:
    w = chain.store(spark, root)
    return reports.missing_dates(w.dim_employee(), w.dim_date(), w.fact(), start, end)


def employee_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_weekly_hours(chain.store(spark, root).totals("year", "week_number"))


def manager_monthly_absence(spark: SparkSession, root: str) -> DataFrame:
    return reports.manager_monthly_absence(chain.store(spark, root).totals("year", "month"))


# Course-type facts -------------------------------------------------------------------------

def course_facts_build(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.course_facts(chain.store(spark, root).attendance(), chain.store(spark, root).dim_employee())


def course_weekly_summary(spark: SparkSession, root: str, activity_type: str = "Course") -> DataFrame:
    return reports.course_weekly_summary(course_facts_build(spark, root), activity_type)


def course_monthly_summary(spark: SparkSession, root: str, activity_type: str = "Course") -> DataFrame:
    return reports.course_monthly_summary(course_facts_build(spark, root), activity_type)


def department_course_counts(spark: SparkSession, root: str, activity_type: str = "Course") -> DataFrame:
    return reports.department_course_counts(course_facts_build(spark, root), activity_type)


# Source tables -----------------------------------------------------------------------------

def leave_days(spark: SparkSession, root: str, year: int = 2025, month: int = 6, reason: str = "Leave") -> DataFrame:
    return source_reports.leave_days(
        read_source(spark, root, "absences"), read_source(spark, root, "staff"), year, month, reason
    )


def absence_reason_monthly(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.absence_reason_monthly(read_source(spark, root, "absences"))


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.absence_streaks(read_source(spark, root, "absences"))


def timesheet_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    return source_reports.timesheet_weekly_hours(read_source(spark, root, "timesheets"))


def source_row_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_row_violations(
        read_source(spark, root, "staff"), read_source(spark, root, "timesheets"), read_source(spark, root, "absences")
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(
        read_source(spark, root, "timesheets"), read_source(spark, root, "absences"), read_source(spark, root, "staff")
    )


def staff_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.staff_key_duplicates(read_source(spark, root, "staff"))


def namesakes(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesakes(read_source(spark, root, "staff"))


def manager_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return quality.manager_hierarchy(read_source(spark, root, "staff"))


# Stored warehouse, incremental loads and streams ------------------------------------------

def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole chain into a stored star, check it, and answer the weekly course report."""
    from rollcall.plans import refresh

    return refresh.warehouse_refresh(spark, root)


def warehouse_refresh_restart(spark: SparkSession, root: str, stop_after: str = "employee_activity") -> DataFrame:
    """Compare the tables of a refresh that was stopped and started again with those of an undisturbed one."""
    from rollcall.plans import refresh

    return refresh.compare_restart(spark, root, stop_after)


def late_meetings_load(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1), loaded_at: dt.datetime = dt.datetime(2026, 4, 1)
) -> DataFrame:
    """Store the star of the meeting files landed by the cutoff, then add the later ones to it."""
    folder = scratch_path(spark, "late-meetings")
    first = landing.CutoffStore(spark, root, f"{folder}/steps", cutoff)
    landing.store_star(first, folder)
    late = read_source(spark, root, "meeting_exports").where(F.col("landed_at") > F.lit(cutoff))
    return landing.add_late_meetings(first, late, folder, loaded_at)


def attendance_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.plans import refresh

    return refresh.attendance_incremental_load(spark, root)


def attendance_stream(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.streaming import streams

    return streams.attendance_stream_job(spark, root)


def course_daily_attendance_stream(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.streaming import streams

    return streams.course_daily_attendance_stream_job(spark, root)


def calendar_stream(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.streaming import streams

    return streams.calendar_stream_job(spark, root)


def staff_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.streaming import streams

    return streams.staff_changes_stream_job(spark, root)


# Generated facts and forecasts -----------------------------------------------------------

def seed_facts(spark: SparkSession, root: str, facts_per_employee: int = 50, seed: int = 0) -> DataFrame:
    """Seeded course facts over the employees first loaded from staff (row count grows with staff)."""
    from rollcall.operators import generate

    dim, _ = scd2.load_dim_employee(read_source(spark, root, "staff"))
    employees = dim.count()
    return generate.seed_facts(spark, employees, employees * facts_per_employee, seed)


def seed_employees(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Numbered employees for a test warehouse, by default as many as staff has."""
    from rollcall.operators import generate

    return generate.seed_employees(spark, read_source(spark, root, "staff").count() if n is None else n)


def absence_forecast(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.operators import forecast

    return forecast.absence_forecast(chain.store(spark, root).totals("year", "month"))
