"""The Spark jobs against row-by-row Python restatements of the same rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from rollcall import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def test_attendance_and_rejects(spark, root):
    want_rows, want_rejects = [], []
    for f in {(r["file_name"], r["landed_at"], r["text"]) for r in _table(root, "meeting_exports")}:
        rows, rejects = bf.parse_file(f[0], f[2])
        want_rows += rows
        want_rejects += rejects
    got = jobs.attendance_ingest(spark, root).drop("load_timestamp").collect()
    assert Counter(tuple(r) for r in got) == Counter(want_rows)
    got_rej = jobs.meeting_rejects(spark, root).collect()
    assert Counter(tuple(r) for r in got_rej) == Counter(want_rejects)


def test_charges_and_dense_list(spark, root):
    charges = []
    for f in {(r["feed_name"], r["fetched_at"], r["text"]) for r in _table(root, "calendar_feeds")}:
        for ev in bf.parse_feed(f[2]):
            d = bf.event_date(ev["start"])
            if d is None:
                continue
            c = bf.event_cents(ev["start"], ev["end"])
            for i, name in enumerate(ev["attendees"]):
                if name is not None:
                    charges.append((f[0], ev["uid"], i + 1, name, d, c))
    got = jobs.attendee_hours(spark, root).collect()
    assert Counter((r.feed_name, r.uid, r.position, r.attendees, r.date, round(r.absent_hours * 100)) for r in got) \
        == Counter(charges)
    cells = defaultdict(int)
    for _, _, _, name, d, c in charges:
        cells[(name, d)] += c
    people = {n for n, _ in cells}
    dates = {d for _, d in cells}
    want = {(p, d): cells.get((p, d), 0) for p in people for d in dates}
    lst = jobs.calendar_absence_ingest(spark, root).collect()
    assert len(lst) == len(want)
    assert {(r.attendees, r.date): round(r.absent_hours * 100) for r in lst} == want


def test_employee_history(spark, root):
    want = bf.history(_table(root, "staff"), _table(root, "staff_changes"))
    got = jobs.dim_employee_history(spark, root).collect()
    got = sorted((r.employee_id, r.email.rstrip(" ").lower(), r.start_date, r.end_date) for r in got)
    assert got == want
    current = Counter(k for _, k, _, e in got if e == dt.date(9999, 12, 31))
    assert max(current.values()) == 1


def test_manager_hierarchy(spark, root):
    want = bf.hierarchy(_table(root, "staff"))
    got = sorted((tuple(r) for r in jobs.manager_hierarchy(spark, root).collect()), key=repr)
    assert got == want


def test_manager_hierarchy_long_chain_and_loops(spark):
    from rollcall.operators import quality
    from rollcall.sources.tables import SOURCE_SCHEMAS

    # An invented org chart: a 40-link chain, a three-person loop with a tail, and a dangling manager id.
    rows = [(1, "Top", None, None, None, None)]
    rows += [(i, f"P{i}", None, None, None, i - 1) for i in range(2, 42)]
    rows += [(100, "L1", None, None, None, 101), (101, "L2", None, None, None, 102), (102, "L3", None, None, None, 100),
             (103, "Tail", None, None, None, 100), (200, "Lost", None, None, None, 999)]
    staff = spark.createDataFrame(rows, SOURCE_SCHEMAS["staff"])
    want = bf.hierarchy(staff.toPandas().astype(object).where(staff.toPandas().notna(), None).to_dict("records"))
    got = sorted((tuple(r) for r in quality.manager_hierarchy(staff).collect()), key=repr)
    assert got == want
    assert (41, 1, 40, "ok") in got and (103, None, None, "cycle") in got and (200, 200, 0, "broken") in got


def test_hot_key_history(spark):
    """One invented key with many changes (values flip back and forth, some rows backdated)."""
    from rollcall.operators import scd2
    from rollcall.sources.tables import SOURCE_SCHEMAS

    staff = [{"source_employee_id": 1, "full_name": "Ana Pop", "email": "ana@example.com", "department": "Data",
              "grade": "Mid", "manager_id": None}]
    changes = []
    base = dt.date(2024, 9, 2)
    for i in range(1, 400):
        month = (i * 7) % 40
        day = base + dt.timedelta(days=30 * month)
        dept = ["Data", "QA", "Data ", "DATA", "Ops"][i % 5]
        changes.append({"change_id": i, "as_of": day, "full_name": "Ana Pop", "email": "ana@example.com",
                        "department": dept if month % 3 else "Data", "grade": "Mid", "manager": None,
                        "discipline": None})
    staff_df = spark.createDataFrame([tuple(r.values()) for r in staff], SOURCE_SCHEMAS["staff"])
    changes_df = spark.createDataFrame([tuple(r.values()) for r in changes], SOURCE_SCHEMAS["staff_changes"])
    dim, _ = scd2.load_dim_employee(staff_df)
    want = bf.history(staff, changes)
    hist, _ = scd2.apply_changes(dim, changes_df)
    got = sorted((r.employee_id, r.email.rstrip(" ").lower(), r.start_date, r.end_date) for r in hist.collect())
    assert got == want


def test_department_headcount_monthly(spark, root):
    dim = jobs.dim_employee_history(spark, root).collect()
    want = Counter()
    for y in (2024, 2025):
        for m in range(1, 13):
            day = dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)
            if dt.date(2024, 9, 1) <= day <= dt.date(2025, 12, 31):
                for r in dim:
                    if r.start_date <= day < r.end_date:
                        key = None if r.department is None else r.department.rstrip(" ").lower()
                        want[(y, m, key)] += 1
    got = Counter()
    for r in jobs.department_headcount_monthly(spark, root).collect():
        key = None if r.department is None else r.department.rstrip(" ").lower()
        got[(r.year, r.month, key)] += r.headcount
    assert got == want


def test_meeting_sessions(spark, root):
    files = {(r["file_name"], r["landed_at"], r["text"]) for r in _table(root, "meeting_exports")}
    want = Counter(s for s in (bf.session(*f) for f in files) if s is not None)
    got = Counter(tuple(r) for r in jobs.meeting_sessions(spark, root).collect())
    assert got == want


def test_calendar_export_and_issues(spark, root):
    want_rows, want_issues = Counter(), Counter()
    for f in {(r["feed_name"], r["fetched_at"], r["text"]) for r in _table(root, "calendar_feeds")}:
        rows, issues = bf.export_events(f[0], f[2])
        want_rows.update(rows)
        want_issues.update(issues)
    assert Counter(tuple(r) for r in jobs.calendar_events_export(spark, root).collect()) == want_rows
    assert Counter(tuple(r) for r in jobs.event_issues(spark, root).collect()) == want_issues
