"""Round trips and properties of the stored-warehouse jobs on the small landing."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from rollcall import jobs
from rollcall.operators import absence
from rollcall.plans import chain


@pytest.fixture(scope="module")
def root(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.exists(path):
        pytest.skip("no sf0.001 tables")
    return path


def test_replaced_file_gives_a_new_store(spark):
    root = tempfile.mkdtemp(prefix="rollcall-landing-")
    nested = os.path.join(root, "staff.parquet", "day=1")
    os.makedirs(nested)
    file = os.path.join(nested, "part.parquet")
    for time in (1_000_000, 2_000_000):
        with open(file, "w") as f:
            f.write("same size")
        os.utime(file, (time, time))
        os.utime(os.path.join(root, "staff.parquet"), (1, 1))
        if time == 1_000_000:
            before = chain.store(spark, root).folder
    assert chain.store(spark, root).folder != before


def _week(d):
    """Sunday-start week of the year, counted day by day from 1 January."""
    week, day = 1, dt.date(d.year, 1, 1)
    while day < d:
        day += dt.timedelta(days=1)
        if day.weekday() == 6:
            week += 1
    return week


def test_date_dimension(spark, root):
    rows = jobs.dim_date_load(spark, root).collect()
    assert len({r.date_id for r in rows}) == len(rows)
    for r in rows:
        d = r.full_date
        assert r.date_id == int(d.strftime("%Y%m%d"))
        assert (r.year, r.month, r.day) == (d.year, d.month, d.day)
        assert r.month_name == d.strftime("%B") and r.weekday_name == d.strftime("%A")
        assert r.is_weekend == (d.weekday() >= 5)
        assert r.week_number == _week(d)
    days = {r.full_date for r in rows}
    assert dt.date(2024, 1, 1) in days and dt.date(2026, 12, 31) in days
    assert {r.activity_date for r in jobs.employee_activity_build(spark, root).collect()} <= days


def test_matrix_round_trip(spark, root):
    matrix = jobs.absence_matrix(spark, root)
    assert matrix.columns[1:] == sorted(matrix.columns[1:])
    back = Counter(tuple(r) for r in absence.unpivot_matrix(matrix).collect())
    assert back == Counter(tuple(r) for r in jobs.calendar_absence_ingest(spark, root).collect())


def test_mark_validated(spark, root):
    act = jobs.employee_activity_build(spark, root).collect()
    marked = jobs.mark_validated(spark, root).collect()
    assert len(marked) == len(act)
    matched = {(r.employee_name, r.activity_date) for r in jobs.reconcile_absences(spark, root).collect()
               if r.status == "match"}
    for r in marked:
        assert r.validated == ((r.employee_name, r.activity_date) in matched)
    assert chain.DEFAULT_LOADED_AT == marked[0].last_update
