"""Facts link to the version valid on their day, whatever gaps and overlaps the versions have."""

import datetime as dt
import random

from rollcall.operators import warehouse

START = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def test_periods_choose_the_same_version_as_a_search_on_every_day(spark):
    # Names, emails and dates are made up for the test.
    draw = random.Random(7)
    versions = []
    for person in range(30):
        for _ in range(draw.randint(1, 5)):
            first = draw.randint(5, 50)
            versions.append((len(versions) + 1, f" Ana {person % 20}", f"a{person}@x", day(first), day(first + draw.randint(1, 12))))
    versions.append((len(versions) + 1, "Ana 3", None, day(9), None))
    dim = spark.createDataFrame(versions, "employee_id long, full_name string, email string, start_date date, end_date date")
    rows = [(100 * p + n, f"ANA {p}", day(n)) for p in range(21) for n in range(70)] + [(9000, None, day(1)), (9001, "ANA 1", None)]
    activity = spark.createDataFrame(rows, "id long, employee_name string, activity_date date")

    def distance(v, d):
        return max((v[3] - d).days, (d - v[4]).days + 1 if v[4] else 0, 0)

    expected = []
    for i, name, d in rows:
        for email in {v[2] for v in versions} if name and d else ():
            same = [v for v in versions if v[1].strip().upper() == name and v[2] == email]
            if same:
                expected.append((i, min(same, key=lambda v: (distance(v, d), v[0]))[0]))
    linked = warehouse.link_versions(activity, dim)
    assert sorted((r.id, r.employee_id) for r in linked.collect()) == sorted(expected)


def test_names_are_not_worked_out_for_every_row(spark):
    dim = spark.createDataFrame([(1, "Ana", "a@x", day(0), day(9))], "employee_id long, full_name string, email string, start_date date, end_date date")
    activity = spark.createDataFrame([(1, "ANA", day(1))], "id long, employee_name string, activity_date date")
    plan = warehouse.link_versions(activity, dim)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan and "lower(" not in plan
