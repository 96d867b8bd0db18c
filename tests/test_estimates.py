"""Approximate, generated and forecast queries checked against exact computations."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators import forecast, generate


@pytest.fixture(scope="module")
def root(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.exists(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_course_reach_within_ten_percent(spark, root):
    exact = {
        (r.course, r.year, r.month): r.n
        for r in jobs.attendance_ingest(spark, root)
        .where(F.col("date_day").isNotNull())
        .groupBy(F.lower(F.rtrim("course")).alias("course"), F.year("date_day").alias("year"),
                 F.month("date_day").alias("month"))
        .agg(F.count_distinct("email").alias("n"))
        .collect()
    }
    got = jobs.approx_course_reach(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (None if r.course is None else r.course.rstrip(" ").lower(), r.year, r.month)
        n = exact[key]
        assert abs(r.participants_estimate - n) <= max(1, 0.1 * n)


def test_approx_median_within_rank_error(spark, root):
    w = jobs.chain.store(spark, root)
    values = defaultdict(list)
    for r in w.fact().join(w.dim_date(), "date_id").select("full_date", "present_hours").collect():
        values[r.full_date].append(r.present_hours)
    got = {r.full_date: r.median_present_hours for r in jobs.approx_daily_median_present(spark, root).collect()}
    assert set(got) == set(values)
    for day, v in got.items():
        xs = values[day]
        n = len(xs)
        assert v in xs
        assert sum(x < v for x in xs) <= 0.51 * n and sum(x > v for x in xs) <= 0.51 * n


def test_seed_facts_repeatable_and_in_range(spark, root):
    a = jobs.seed_facts(spark, root).orderBy("activity_id").collect()
    b = jobs.seed_facts(spark, root).orderBy("activity_id").collect()
    assert a == b and len(a) > 0
    employees = jobs.dim_employee_load(spark, root).count()
    assert len(a) == employees * 50
    for r in a:
        assert 1 <= r.employee_id <= employees
        assert 1 <= r.course_id <= len(generate.SEED_COURSES)
        assert 20250101 <= r.date_id <= 20250630
        assert 0 <= r.absent_hours < 2 and 0 <= r.present_hours < 8
        assert r.activity_type == "Course" and r.source_system == "LMS"
    share = sum(r.validated for r in a) / len(a)
    assert 0.2 < share < 0.4


def test_forecast_one_row_per_department(spark, root):
    rows = jobs.absence_forecast(spark, root).collect()
    depts = {r.department for r in rows}
    assert len(depts) == len(rows)
    months = {(r.year, r.month) for r in rows}
    assert len(months) == 1
    assert all(r.forecast_absent_hours >= 0 and r.months_used > 0 for r in rows)


def test_forecast_fits_every_month(spark):
    """A rising department, and one whose only absences lie in the first of eight months."""
    hours = {"rising": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0], "early": [30.0] + [0.0] * 7, "falling": [9.0, 9.5, 6.0, 7.0, 5.0, 5.5, 4.0, 4.0]}
    months = [(2024, 9), (2024, 10), (2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 3), (2025, 4)]
    star = spark.createDataFrame(
        [(d, y, m, h) for d, values in hours.items() for (y, m), h in zip(months, values) if h],
        "department string, year int, month int, absent_hours double")
    got = {r.department: r for r in forecast.absence_forecast(star).collect()}
    for department, values in hours.items():
        slope, start = np.polyfit(range(8), values, 1)
        assert (got[department].year, got[department].month, got[department].months_used) == (2025, 5, 8)
        assert got[department].forecast_absent_hours == pytest.approx(max(start + 8 * slope, 0.0), abs=0.006)
