"""Reports add facts up where they are read; only sums are sorted, joined to employee versions or sent on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.operators import warehouse
from rollcall.plans import reports


def first_step(df) -> str:
    """How the plan handles the rows it reads: its lowest aggregation or sort."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    steps = [line.split("(")[0].strip(" :+-*") for line in plan.splitlines() if "Aggregate" in line or "Sort " in line]
    return steps[-1]


@pytest.fixture(scope="module")
def day_hours(spark):
    hours = {1: [8.0, 0.0, 7.5, 8.0], 2: [0.33, 8.0, 5.5], 3: [None], 4: [4.0, None, 2.0]}
    rows = [(dt.date(2025, 6, day), h) for day, values in hours.items() for h in values]
    return spark.createDataFrame(rows, "full_date date, present_hours double")


def test_course_months_show_the_smallest_spelling_without_sorting_activity(spark):
    june, other_june = dt.date(2025, 6, 2), dt.date(2024, 6, 9)
    rows = [("SQL ", june, 8.0, 0.1), ("sql", other_june, 7.9, 0.2), ("SQL", june, 0.0, 8.0), (None, june, 1.0, 7.0), (None, None, 2.0, 6.0)]
    found = reports.course_monthly_activity(spark.createDataFrame(
        rows, "course string, activity_date date, present_hours double, absent_hours double"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("SQL", 6, 15.9, 8.3), (None, 6, 1.0, 7.0), (None, None, 2.0, 6.0)], key=str)
    assert first_step(found) == "HashAggregate"


def test_medians_count_facts_instead_of_sorting_them(day_hours):
    exact, approx = reports.daily_median_present_hours(day_hours), reports.approx_daily_median_present(day_hours)
    assert {r.full_date.day: r[1] for r in exact.collect()} == {1: 7.75, 2: 5.5, 3: None, 4: 3.0}
    assert {r.full_date.day: r[1] for r in approx.collect()} == {1: 7.5, 2: 5.5, 3: None, 4: 2.0}
    assert first_step(exact) == first_step(approx) == "HashAggregate"


def test_missing_dates_compare_months_instead_of_days(spark):
    dim_employee = spark.createDataFrame([(1, "Ana"), (2, "Dan"), (3, "Mara")], "employee_id long, full_name string")
    dim_date = warehouse.load_dim_date(spark, start="2025-01-01", end="2025-12-31")
    have = {(1, 20250630), (1, 20250701), (2, 20250731), (2, 20250629), (2, 20250801)}
    fact = spark.createDataFrame([*have, *have], "employee_id long, date_id int")
    found = reports.missing_dates(dim_employee, dim_date, fact, "2025-06-30", "2025-07-31")
    days = [dt.date(2025, 6, 30) + dt.timedelta(n) for n in range(32)]
    expected = {(e, d) for e in (1, 2, 3) for d in days if (e, int(d.strftime("%Y%m%d"))) not in have}
    assert sorted((r.employee_id, r.missing_date) for r in found.collect()) == sorted(expected)
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_facts_are_added_up_before_they_meet_employee_versions(spark):
    versions = [(1, "Ana", "a@x", "Boss"), (2, "ana ", "A@x", "boss"), (3, "Dan", "d@x", "Boss")]
    dim_employee = spark.createDataFrame(versions, "employee_id long, full_name string, email string, manager string")
    dim_date = warehouse.load_dim_date(spark, start="2025-06-01", end="2025-07-31")
    # A negative charge hides absent hours in the sum of the month; Dan was absent all the same.
    rows = [(1, 20250602, 0.1), (1, 20250603, 0.2), (2, 20250630, 0.0), (3, 20250602, 2.0), (3, 20250604, -3.0), (3, 20250701, 0.0)]
    fact = spark.createDataFrame(rows, "employee_id long, date_id int, absent_hours double").withColumn("present_hours", F.lit(8.0))
    months = warehouse.period_totals(fact, dim_employee, dim_date, ["year", "month"])
    assert {tuple(r) for r in reports.employee_monthly_avg_absence(months).collect()} == {
        ("Ana", 2025, 6, 0.1), ("Dan", 2025, 6, -0.5), ("Dan", 2025, 7, 0.0)}
    assert {tuple(r) for r in reports.manager_monthly_absence(months).collect()} == {("Boss", 2025, 6, -0.7, 2), ("Boss", 2025, 7, 0.0, 0)}
    assert [tuple(r) for r in reports.top_absent_months(months, 2).collect()] == [("Ana", 2025, 6, 0.3), ("Dan", 2025, 7, 0.0)]
    plan = months._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
