"""Reports over the star schema and the source tables.

Every report is one declarative plan: filters sit next to the scans so they reach the
Parquet reader, aggregates are partial before their shuffle, and the only broadcasts
are the date dimension and other inputs whose size is bounded by the calendar.

Text groups follow the source database's comparison rules: names compare lower-cased
without trailing spaces and show their smallest spelling; NULL is a group of its own.
Hours are summed exactly in hundredths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date, month_name, week_number
from rollcall.functions.hours import from_cents, hundredths, mean_hours, sum_hours
from rollcall.functions.plan import attach_row
from rollcall.functions.text import match_key


def text_grouped(df: DataFrame, text_cols: list[str], other_cols: list[str], aggs: list[Column]) -> DataFrame:
    """groupBy on the comparison keys of text_cols plus other_cols, showing the smallest spelling."""
    keys = [match_key(c).alias(f"_k_{c}") for c in text_cols]
    g = df.groupBy(*keys, *other_cols).agg(*[F.min(c).alias(c) for c in text_cols], *aggs)
    return g.drop(*[f"_k_{c}" for c in text_cols])


def course_weekly_hours(star_with_course: DataFrame) -> DataFrame:
    """Present and absent hours per course (dimension row), year and week number."""
    g = star_with_course.groupBy("course_id", "course_name", "year", "week_number").agg(
        sum_hours("present_hours").alias("total_present_hours"),
        sum_hours("absent_hours").alias("total_absent_hours"),
    )
    return g.select("course_name", "year", "week_number", "total_present_hours", "total_absent_hours").orderBy(
        "course_name", "year", "week_number"
    )


def employee_monthly_avg_absence(months: DataFrame) -> DataFrame:
    """Mean absent hours per fact row for each employee name group, year and month, from monthly totals."""
    mean = mean_hours(F.sum(hundredths("absent_hours")), F.sum("facts"))
    g = text_grouped(months, ["full_name"], ["year", "month"], [mean.alias("avg_absent_hours")])
    return g.select("full_name", "year", "month", "avg_absent_hours")


def top_absent_months(months: DataFrame, k: int = 5) -> DataFrame:
    """The k employee-months with the largest absent hours overall (ties by name key, year, month), from monthly totals."""
    g = months.groupBy(match_key("full_name").alias("_k"), "year", "month").agg(
        F.min("full_name").alias("full_name"),
        F.sum(hundredths("absent_hours")).alias("_total"),
    )
    top = g.orderBy(F.desc("_total"), F.asc_nulls_first("_k"), "year", "month").limit(k)
    return top.select("full_name", "year", "month", from_cents("_total").alias("total_absent_hours"))


def on_dates(star: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The star from first to last day; the filter reaches the stored months of the fact."""
    lo, hi = (d.year * 10000 + d.month * 100 + d.day for d in (first, last))
    found = star.where(F.col("date_id").between(lo, hi))
    return found.where(F.col("month_id").between(lo // 100, hi // 100)) if "month_id" in star.columns else found


def absent_in_week(star: DataFrame, year: int = 2025, week: int = 27) -> DataFrame:
    """Names with any absent hours in the given year and week."""
    start = dt.date(year, 1, 1)
    near = on_dates(star, start + dt.timedelta(7 * week - 14), start + dt.timedelta(7 * week))
    s = near.where((F.col("year") == year) & (F.col("week_number") == week) & (F.col("absent_hours") > 0))
    g = s.groupBy(match_key("full_name").alias("_k")).agg(F.min("full_name").alias("full_name"))
    return g.select("full_name", F.lit(year).cast("int").alias("year"), F.lit(week).cast("int").alias("week_number"))


def department_monthly_hours(
    totals: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    start: dt.date | str = "2025-01-01",
    end: dt.date | str = "2025-06-30",
) -> DataFrame:
    """Both hour totals for every month in the range times every department, 0 where empty.

    `totals` are the monthly totals of the facts in the range.

    Months come from the date dimension and departments from every employee version;
    both lists are small (bounded by the calendar and the org chart) and the fact side
    is aggregated before it meets the grid.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    months = dim_date.where(F.col("full_date").between(lo, hi)).select("year", "month", "month_name").distinct()
    depts = dim_employee.groupBy(match_key("department").alias("_k")).agg(F.min("department").alias("department"))
    agg = totals.groupBy("year", "month", match_key("department").alias("_k")).agg(
        F.sum(hundredths("present_hours")).alias("_p"),
        F.sum(hundredths("absent_hours")).alias("_a"),
    )
    month_list = months.agg(F.collect_list(F.struct("year", "month", "month_name")).alias("_months"))
    grid = attach_row(depts, month_list).select("_k", "department", F.inline("_months"))
    cond = (grid["year"] == agg["year"]) & (grid["month"] == agg["month"]) & grid["_k"].eqNullSafe(agg["_k"])
    j = grid.join(agg, cond, "left")
    return j.select(
        grid["year"],
        grid["month"],
        "month_name",
        "department",
        from_cents(F.coalesce("_p", F.lit(0))).alias("total_present_hours"),
        from_cents(F.coalesce("_a", F.lit(0))).alias("total_absent_hours"),
    ).orderBy("year", "month", "department")


def course_monthly_activity(activity: DataFrame) -> DataFrame:
    """Present and absent hours per course group and month number, years merged.

    Hours are added up per course as written first, so that only these few sums are sorted to find the
    smallest spelling.
    """
    written = activity.groupBy("course", F.month("activity_date").cast("int").alias("month")).agg(
        sum_hours("present_hours").alias("present_hours"), sum_hours("absent_hours").alias("absent_hours"))
    g = text_grouped(
        written,
        ["course"],
        ["month"],
        [sum_hours("present_hours").alias("total_present"), sum_hours("absent_hours").alias("total_absent")],
    )
    return g.select("course", "month", "total_present", "total_absent")


def _course_facts_of_type(course_facts: DataFrame, activity_type: str) -> DataFrame:
    return course_facts.where(F.col("activity_type") == activity_type)


def course_weekly_summary(course_facts: DataFrame, activity_type: str = "Course") -> DataFrame:
    """Weekly present and absent hours per course for one activity type."""
    f = _course_facts_of_type(course_facts, activity_type).withColumns(
        {"year": F.year("full_date").cast("int"), "week_number": week_number("full_date")}
    )
    g = text_grouped(
        f,
        ["course_name"],
        ["year", "week_number"],
        [sum_hours("present_hours").alias("total_present_hours"), sum_hours("absent_hours").alias("total_absent_hours")],
    )
    return g.select("year", "week_number", "course_name", "total_present_hours", "total_absent_hours")


def course_monthly_summary(course_facts: DataFrame, activity_type: str = "Course") -> DataFrame:
    """Monthly present and absent hours per course for one activity type."""
    f = _course_facts_of_type(course_facts, activity_type).withColumns(
        {"year": F.year("full_date").cast("int"), "month": F.month("full_date").cast("int")}
    )
    g = text_grouped(
        f,
        ["course_name"],
        ["year", "month"],
        [sum_hours("present_hours").alias("total_present_hours"), sum_hours("absent_hours").alias("total_absent_hours")],
    )
    return g.select(
        "year", "month", month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"), "course_name",
        "total_present_hours", "total_absent_hours",
    )


def department_course_counts(course_facts: DataFrame, activity_type: str = "Course") -> DataFrame:
    """Per department group: enrolment rows, distinct course groups and distinct employees."""
    f = _course_facts_of_type(course_facts, activity_type)
    g = text_grouped(
        f,
        ["department"],
        [],
        [
            F.count(F.lit(1)).alias("total_course_enrollments"),
            F.count_distinct(match_key("course_name")).alias("_courses"),
            F.count_distinct("employee_id").alias("employees_participated"),
        ],
    )
    return g.select(
        "department",
        "total_course_enrollments",
        F.col("_courses").alias("distinct_courses_offered"),
        "employees_participated",
    )


def running_present_hours(
    star: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Cumulative present hours per employee version in (date, activity_id) order.

    The window is partitioned by employee_id, so it runs in parallel across versions;
    the optional date range is applied before the window.
    """
    s = star
    if start is not None:
        s = s.where(F.col("full_date") >= F.lit(as_date(start)))
    if end is not None:
        s = s.where(F.col("full_date") <= F.lit(as_date(end)))
    w = Window.partitionBy("employee_id").orderBy("full_date", "activity_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return s.select(
        "activity_id",
        "employee_id",
        "full_name",
        "full_date",
        "present_hours",
        from_cents(F.sum(hundredths("present_hours")).over(w)).alias("running_present_hours"),
    )


def _hours_of_days(fact_dates: DataFrame) -> DataFrame:
    """How many facts of each day have which present hours. Hours have two decimals, so a day has few rows here."""
    return fact_dates.groupBy("full_date", "present_hours").agg(F.count(F.lit(1)).alias("facts"))


def daily_median_present_hours(fact_dates: DataFrame) -> DataFrame:
    """Interpolated median of present hours per day (repeats included)."""
    return _hours_of_days(fact_dates).groupBy("full_date").agg(
        F.percentile(F.col("present_hours"), F.lit(0.5), F.col("facts")).cast("double").alias("median_present_hours")
    )


def approx_daily_median_present(fact_dates: DataFrame) -> DataFrame:
    """A median per day that is one of the day's values: the smallest that at least half of its facts don't exceed.

    Facts are counted per day and value, not sorted, so any number of them fits.
    """
    of_day = Window.partitionBy("full_date")
    known = F.when(F.col("present_hours").isNotNull(), F.col("facts")).otherwise(0)
    ranked = _hours_of_days(fact_dates).withColumns(
        {"_upto": F.sum(known).over(of_day.orderBy("present_hours")), "_all": F.sum(known).over(of_day)})
    middle = F.when(2 * F.col("_upto") >= F.col("_all"), F.col("present_hours"))
    return ranked.groupBy("full_date").agg(F.min(middle).cast("double").alias("median_present_hours"))


def employee_day_detail(star: DataFrame, employee_id: int, day: dt.date | str) -> DataFrame:
    """One employee version's facts on one date, most present hours first."""
    s = on_dates(star, as_date(day), as_date(day)).where(F.col("employee_id") == employee_id)
    return s.select("activity_id", "employee_id", "full_name", "full_date", "present_hours", "absent_hours").orderBy(
        F.desc("present_hours")
    )


def missing_dates(
    dim_employee: DataFrame,
    dim_date: DataFrame,
    fact: DataFrame,
    start: dt.date | str = "2025-01-01",
    end: dt.date | str = "2025-06-30",
) -> DataFrame:
    """Every employee version and day of the range with no fact on that day.

    A month's days with facts are one number per employee version, with a bit for each day. Versions meet
    these numbers month by month, and only the missing days are spread into rows.
    """
    lo, hi = as_date(start), as_date(end)
    if hi < lo:
        raise ValueError(f"date range ends before it starts: {lo} .. {hi}")
    month = F.floor(F.col("date_id") / 100).cast("int").alias("_month")
    days = dim_date.where(F.col("full_date").between(F.lit(lo), F.lit(hi)))
    days = days.groupBy(month).agg(F.collect_list("full_date").alias("_days"))
    have = on_dates(fact, lo, hi).groupBy("employee_id", month).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("date_id") % 100)).alias("_have"))
    months = days.agg(F.collect_list("_month").alias("_months"))  # bounded by the calendar, as the days are
    grid = attach_row(dim_employee.select("employee_id", "full_name"), months).select(
        "employee_id", "full_name", F.explode("_months").alias("_month"))
    found = grid.join(have, ["employee_id", "_month"], "left").join(F.broadcast(days), "_month")
    free = F.filter("_days", lambda d: F.coalesce(F.call_function("getbit", F.col("_have"), F.dayofmonth(d)), F.lit(0)) == 0)
    return found.select("employee_id", "full_name", F.explode(free).alias("missing_date"))


def employee_weekly_hours(weeks: DataFrame) -> DataFrame:
    """Facts and hours per email key, year and week, across all versions of the employee, from weekly totals."""
    g = text_grouped(
        weeks,
        ["email"],
        ["year", "week_number"],
        [
            F.sum("facts").alias("facts"),
            sum_hours("present_hours").alias("total_present_hours"),
            sum_hours("absent_hours").alias("total_absent_hours"),
        ],
    )
    return g.select("email", "year", "week_number", "facts", "total_present_hours", "total_absent_hours")


def manager_monthly_absence(months: DataFrame) -> DataFrame:
    """Absent hours and distinct absent employees per manager group and month, from monthly totals."""
    s = months.withColumn("_ek", F.when(F.col("absent_facts") > 0, match_key("email")))
    g = text_grouped(
        s,
        ["manager"],
        ["year", "month"],
        [sum_hours("absent_hours").alias("total_absent_hours"), F.count_distinct("_ek").alias("absent_employees")],
    )
    return g.select("manager", "year", "month", "total_absent_hours", "absent_employees")


def department_headcount_monthly(
    dim_employee: DataFrame, start: dt.date | str = "2024-09-01", end: dt.date | str = "2025-12-31"
) -> DataFrame:
    """Versions valid on the last day of each month in the range, per department group.

    A version is valid on the last day of month m exactly when m lies between the month
    of its start_date and the month before its end_date's month, so each version row is
    exploded over those months (clipped to the range) and no join is needed.
    """
    lo, hi = as_date(start), as_date(end)
    lo_m, hi_m = lo.year * 12 + lo.month - 1, hi.year * 12 + hi.month - 1

    def month_index(c: str) -> Column:
        return F.year(c) * 12 + F.month(c) - 1

    first = F.greatest(month_index("start_date"), F.lit(lo_m))
    last = F.least(month_index("end_date") - 1, F.lit(hi_m))
    months = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    spread = dim_employee.select("department", F.explode(months).alias("_m"))
    spread = spread.withColumns(
        {"year": (F.col("_m") / 12).cast("int"), "month": (F.col("_m") % 12 + 1).cast("int")}
    )
    g = text_grouped(spread, ["department"], ["year", "month"], [F.count(F.lit(1)).alias("headcount")])
    return g.select("year", "month", "department", "headcount")


def latest_attendance(attendance: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently loaded attendance rows, ties broken by every other column."""
    order = [F.desc_nulls_last("load_timestamp")] + [
        F.asc_nulls_first(c)
        for c in ("full_name", "email", "date_day", "start_time", "end_time", "duration_minutes", "source_dataset",
                  "course")
    ]
    return attendance.orderBy(*order).limit(k)
