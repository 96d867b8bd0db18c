import datetime as dt
import tempfile

import pytest

from rollcall import jobs
from worked_example import write_landing

D27, D28, D29 = dt.date(2025, 6, 27), dt.date(2025, 6, 28), dt.date(2025, 6, 29)


@pytest.fixture(scope="module", params=[False, True], ids=["lf", "crlf"])
def landing(spark, request):
    return write_landing(spark, tempfile.mkdtemp(prefix="rollcall-example-"), crlf=request.param)


def test_attendance(spark, landing):
    rows = jobs.attendance_ingest(spark, landing).orderBy("source_dataset", "start_time").collect()
    assert len(rows) == 5
    by_file = sorted((r.source_dataset, r.full_name, r.duration_minutes) for r in rows)
    assert by_file == [
        ("a 2025-06-27 t1.csv", "Ana Pop", 119),
        ("a 2025-06-27 t1.csv", "Dan Ionescu", 0),
        ("a 2025-06-27 t1.csv", "Mara Stan", 0),
        ("b 2025-06-29 t2.csv", "Mara Stan", 30),
        ("b 2025-06-29 t2.csv", "ana pop", 120),
    ]
    ana = [r for r in rows if r.full_name == "Ana Pop"][0]
    assert ana.email == "ana@example.com"
    assert ana.start_time == dt.datetime(2025, 6, 27, 13, 0, 0)
    assert ana.course == "Intro to SQL"
    mara = [r for r in rows if r.source_dataset.startswith("a") and r.full_name == "Mara Stan"][0]
    assert mara.start_time is None and mara.date_day is None
    courses = {r.course for r in rows}
    assert courses == {"Intro to SQL", "Joins, part 2"}


def test_event_hours_and_issues(spark, landing):
    hours = sorted((r.attendees, r.date, r.absent_hours) for r in jobs.attendee_hours(spark, landing).collect())
    assert hours == [
        ("Ana Pop", D27, 2.5), ("Ana Pop", D27, 8.0), ("Dan Ionescu", D27, 2.5),
        ("Mara Stan", D29, 8.0), ("Radu Marin", D29, 0.33),
    ]
    issues = jobs.event_issues(spark, landing).collect()
    assert [(r.uid, r.issue) for r in issues] == [(None, "no_category")]
    events = jobs.calendar_events_export(spark, landing).collect()
    assert len(events) == 5
    assert events[4].attendees == "" and events[4].organizer == "Dan Ionescu"


EXPECTED_ACTIVITY = [
    ("ANA POP", D27, "Intro to SQL", 10.5, 0.0),
    ("ANA POP", D29, "Joins, part 2", 0.0, 8.0),
    ("DAN IONESCU", D27, "Intro to SQL", 2.5, 5.5),
    ("DAN IONESCU", D29, None, 0.0, 8.0),
    ("MARA STAN", D27, None, 0.0, 8.0),
    ("MARA STAN", D29, "Joins, part 2", 8.0, 0.0),
    ("RADU MARIN", D27, None, 0.0, 8.0),
    ("RADU MARIN", D29, None, 0.33, 7.67),
]


def test_employee_activity(spark, landing):
    rows = jobs.employee_activity_build(spark, landing).collect()
    got = sorted((r.employee_name, r.activity_date, r.course, r.absent_hours, r.present_hours) for r in rows)
    assert got == sorted(EXPECTED_ACTIVITY, key=lambda t: (t[0], t[1], t[2] or ""))
    assert {r.source for r in rows} == {"confluence"} and not any(r.validated for r in rows)


def test_dense_list(spark, landing):
    rows = jobs.calendar_absence_ingest(spark, landing).collect()
    assert len(rows) == 8
    cell = {(r.attendees, r.date): r.absent_hours for r in rows}
    assert cell[("Ana Pop", D27)] == 10.5 and cell[("Ana Pop", D29)] == 0.0
    matrix = jobs.absence_matrix(spark, landing)
    assert matrix.columns == ["attendees", "2025-06-27", "2025-06-29"]


def test_flagship(spark, landing):
    rows = jobs.course_weekly_hours(spark, landing).collect()
    assert [tuple(r) for r in rows] == [
        ("Intro to SQL", 2025, 26, 5.5, 13.0),
        ("Joins, part 2", 2025, 27, 8.0, 8.0),
    ]


def test_star_reports(spark, landing):
    avg = {r.full_name: r.avg_absent_hours for r in jobs.employee_monthly_avg_absence(spark, landing).collect()}
    assert avg == {"Ana Pop": 5.25, "Dan Ionescu": 1.25, "Mara Stan": 4.0}
    assert [r.full_name for r in jobs.absent_in_week(spark, landing).collect()] == ["Mara Stan"]
    dept = {
        r.department: (r.total_present_hours, r.total_absent_hours)
        for r in jobs.department_monthly_hours(spark, landing, "2025-06-01", "2025-06-30").collect()
    }
    assert dept == {"Data": (8.0, 10.5), "QA": (13.5, 2.5), None: (8.0, 8.0)}
    top = [(r.full_name, r.total_absent_hours) for r in jobs.top_absent_months(spark, landing).collect()]
    assert top == [("Ana Pop", 10.5), ("Mara Stan", 8.0), ("Dan Ionescu", 2.5)]
    run = jobs.running_present_hours(spark, landing).collect()
    by_name = {}
    for r in sorted(run, key=lambda r: (r.full_name, r.full_date, r.activity_id)):
        by_name.setdefault(r.full_name, []).append(r.running_present_hours)
    assert by_name == {"Ana Pop": [0.0, 8.0], "Dan Ionescu": [5.5, 13.5], "Mara Stan": [8.0, 8.0]}
    med = {r.full_date: r.median_present_hours for r in jobs.daily_median_present_hours(spark, landing).collect()}
    assert med == {D27: 5.5, D29: 8.0}
    missing = jobs.missing_dates(spark, landing, "2025-06-27", "2025-06-29").collect()
    assert sorted((r.full_name, r.missing_date) for r in missing) == [
        ("Ana Pop", D28), ("Dan Ionescu", D28), ("Mara Stan", D28)
    ]
    assert jobs.fact_activity_load(spark, landing).count() == 6
