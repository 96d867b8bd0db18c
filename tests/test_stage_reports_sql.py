"""Queries over the built stages (attendance, activity, absence list, employee dimension)
against DuckDB SQL run on the same stage tables."""

import datetime as dt
import os

import duckdb
import pytest

from rollcall import jobs

WEEK = "((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1)"


@pytest.fixture(scope="module")
def env(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    if not os.path.exists(root):
        pytest.skip("no sf0.01 tables")
    con = duckdb.connect()
    stages = {
        "attendance": jobs.attendance_ingest(spark, root),
        "activity": jobs.employee_activity_build(spark, root),
        "absence_list": jobs.calendar_absence_ingest(spark, root),
        "dim_employee": jobs.dim_employee_history(spark, root),
    }
    for name, df in stages.items():
        con.register(name, df.toPandas())
    return root, con


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sql(con, q):
    return sorted((tuple(r) for r in con.execute(q).fetchall()), key=repr)


COURSE_FACTS = """
SELECT e.employee_id, e.department, a.date_day AS full_date, trim(a.course) AS course_name,
       'Course' AS activity_type, round(a.duration_minutes::DECIMAL(20,2) / 60, 2)::DOUBLE AS present_hours,
       0.0::DOUBLE AS absent_hours
FROM attendance a JOIN dim_employee e
  ON a.email = lower(rtrim(e.email)) AND e.start_date <= a.date_day AND a.date_day < e.end_date
WHERE a.date_day IS NOT NULL AND a.course IS NOT NULL
"""


def test_course_facts_and_summaries(spark, env):
    root, con = env
    assert rows(jobs.course_facts_build(spark, root)) == sql(con, COURSE_FACTS)
    con.execute(f"CREATE OR REPLACE TEMP VIEW cf AS {COURSE_FACTS}")
    weekly = sql(con, f"""
        SELECT year(full_date)::INT, {WEEK.format(d='full_date')}::INT, min(course_name),
               round(sum(present_hours::DECIMAL(18,2)), 2)::DOUBLE, round(sum(absent_hours::DECIMAL(18,2)), 2)::DOUBLE
        FROM cf GROUP BY 1, 2, lower(rtrim(course_name))""")
    assert rows(jobs.course_weekly_summary(spark, root)) == weekly
    monthly = sql(con, """
        SELECT year(full_date)::INT, month(full_date)::INT, monthname(full_date), min(course_name),
               sum(present_hours::DECIMAL(18,2))::DOUBLE, sum(absent_hours::DECIMAL(18,2))::DOUBLE
        FROM cf GROUP BY 1, 2, 3, lower(rtrim(course_name))""")
    assert rows(jobs.course_monthly_summary(spark, root)) == monthly
    counts = sql(con, """
        SELECT min(department), count(*), count(DISTINCT lower(rtrim(course_name))), count(DISTINCT employee_id)
        FROM cf GROUP BY lower(rtrim(department))""")
    assert rows(jobs.department_course_counts(spark, root)) == counts


def test_attendance_reports(spark, env):
    root, con = env
    assert rows(jobs.employee_monthly_attendance(spark, root)) == sql(con, """
        SELECT email, year(date_day)::INT, month(date_day)::INT, count(DISTINCT source_dataset),
               count(DISTINCT lower(rtrim(course))), coalesce(sum(duration_minutes), 0)::BIGINT
        FROM attendance WHERE date_day IS NOT NULL GROUP BY 1, 2, 3""")
    assert rows(jobs.course_daily_attendance(spark, root)) == sql(con, """
        SELECT min(course), date_day, count(DISTINCT email), count(*), coalesce(sum(duration_minutes), 0)::BIGINT
        FROM attendance GROUP BY lower(rtrim(course)), date_day""")
    assert rows(jobs.attendance_duplicate_keys(spark, root)) == sql(con, """
        SELECT email, date_day, min(course), count(*) FROM attendance
        GROUP BY email, date_day, lower(rtrim(course)) HAVING count(*) > 1""")
    latest = sql(con, """
        SELECT * FROM attendance ORDER BY load_timestamp DESC NULLS LAST, full_name NULLS FIRST,
          email NULLS FIRST, date_day NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST,
          duration_minutes NULLS FIRST, source_dataset NULLS FIRST, course NULLS FIRST LIMIT 10""")
    got = [tuple(r) for r in jobs.latest_attendance(spark, root).collect()]
    assert sorted(got, key=repr) == latest


def test_activity_reports(spark, env):
    root, con = env
    assert rows(jobs.reconcile_absences(spark, root)) == sql(con, """
        WITH s AS (SELECT upper(trim(attendees)) AS employee_name, date AS activity_date,
                          max(absent_hours) AS source_hours FROM absence_list GROUP BY 1, 2),
             l AS (SELECT employee_name, activity_date, max(absent_hours) AS loaded_hours
                   FROM activity WHERE source = 'confluence' GROUP BY 1, 2)
        SELECT coalesce(s.employee_name, l.employee_name), coalesce(s.activity_date, l.activity_date),
               source_hours, loaded_hours,
               CASE WHEN s.employee_name IS NOT NULL AND l.employee_name IS NOT NULL AND source_hours = loaded_hours
                    THEN 'match' WHEN s.employee_name IS NOT NULL AND l.employee_name IS NOT NULL THEN 'differs'
                    WHEN s.employee_name IS NOT NULL THEN 'missing_in_load' ELSE 'extra_in_load' END
        FROM s FULL JOIN l ON s.employee_name = l.employee_name AND s.activity_date = l.activity_date""")
    assert rows(jobs.dim_course_load(spark, root)) == sql(con, """
        SELECT row_number() OVER (ORDER BY k)::BIGINT, name FROM
          (SELECT lower(rtrim(course)) AS k, min(course) AS name FROM activity WHERE course IS NOT NULL GROUP BY 1)""")
    assert rows(jobs.course_monthly_activity(spark, root)) == sql(con, """
        SELECT min(course), month(activity_date)::INT, sum(present_hours::DECIMAL(18,2))::DOUBLE,
               sum(absent_hours::DECIMAL(18,2))::DOUBLE
        FROM activity GROUP BY lower(rtrim(course)), month(activity_date)""")
    day = dt.date(2025, 6, 30)
    assert rows(jobs.employee_as_of(spark, root, day)) == sql(con, f"""
        SELECT * FROM dim_employee WHERE start_date <= DATE '{day}' AND DATE '{day}' < end_date""")
