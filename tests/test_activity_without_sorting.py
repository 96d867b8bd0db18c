"""Activity and facts are built from persons' rows: the dense list is neither shuffled nor sorted. All people are made up."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from rollcall.operators import activity, warehouse

NOW = dt.datetime(2026, 1, 1)
MON, TUE, WED = (dt.date(2025, 6, d) for d in (2, 3, 4))


def _activity(spark, days=None):
    cells = spark.createDataFrame([("Ann", MON, 200), ("ann ", TUE, 900), ("Bo", WED, -50)], "attendees string, date date, cents long")
    attendance = spark.createDataFrame(
        [("ANN", MON, "SQL"), ("ANN", MON, "SQL"), ("Ann", MON, None), ("Ann", dt.date(2025, 7, 1), "SQL"), (None, MON, "SQL"), ("Cy", MON, "SQL")],
        "full_name string, date_day date, course string")
    staff = spark.createDataFrame([("Bo", "Ops", 7), ("bo", "Ops", 7), (None, "Ops", 1)], "full_name string, department string, manager_id int")
    return activity.employee_activity(cells, attendance, staff, NOW, days)


def _hours(rows):
    return Counter((r.employee_name, r.activity_date, r.course, r.absent_hours, r.present_hours, r.manager) for r in rows.collect())


def test_activity_of_namesakes_and_repeated_courses(spark):
    rows = _activity(spark)
    want = Counter()
    for absent in ({MON: 2.0}, {TUE: 9.0}):  # two spellings of one name
        for day in (MON, TUE, WED):
            a = absent.get(day, 0.0)
            for course in ("SQL", "SQL", None) if day == MON else (None,):
                want["ANN", day, course, a, max(8 - a, 0.0), None] += 1
    for day in (MON, TUE, WED):
        a = -0.5 if day == WED else 0.0
        want["BO", day, None, a, 8 - a, "7"] += 2
    assert _hours(rows) == want
    assert rows.select("id").distinct().count() == sum(want.values())
    some = _activity(spark, spark.createDataFrame([(MON,), (dt.date(2025, 7, 1),)], "date date"))
    assert _hours(some) == Counter({k: n for k, n in want.items() if k[1] == MON})


def test_dense_rows_are_not_moved(spark):
    plan = _activity(spark)._jdf.queryExecution().sparkPlan().toString()
    above = plan[: plan.index("Generate posexplode")]
    assert "Join" not in above and "Exchange" not in above and "Sort" not in above


def test_facts_are_numbered_without_sorting(spark):
    rows = _activity(spark).localCheckpoint()
    people = spark.createDataFrame(
        [(1, "Ann", "a@x.example"), (2, "ann", "b@x.example"), (3, "Ann", None), (4, "Bo", "c@x.example")], "employee_id long, full_name string, email string"
    ).withColumns({"start_date": F.lit(MON), "end_date": F.lit(dt.date(9999, 12, 31))})
    courses = spark.createDataFrame([(1, "SQL")], "course_id long, course_name string")
    facts = warehouse.load_fact(rows, people, courses)
    assert "rangepartitioning" not in facts._jdf.queryExecution().toString()
    assert facts.count() == facts.select("activity_id").distinct().count() == 3 * 10 + 6
