import datetime as dt

from rollcall.operators.activity import replace_batch

D1, D2 = dt.date(2025, 6, 27), dt.date(2025, 6, 28)
SCHEMA = "id bigint, employee_name string, activity_date date, source string, absent_hours double"


def test_replace_batch_is_idempotent_and_keeps_other_sources(spark):
    stored = spark.createDataFrame(
        [(1, "ANA", D1, "confluence", 1.0), (2, "ANA", D2, "confluence", 2.0), (3, "ANA", D1, "LMS", 0.0)], SCHEMA
    )
    batch = spark.createDataFrame([(10, "ANA", D1, "confluence", 5.0)], SCHEMA)
    once = replace_batch(stored, batch)
    twice = replace_batch(once, batch)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(2, "ANA", D2, "confluence", 2.0), (3, "ANA", D1, "LMS", 0.0), (10, "ANA", D1, "confluence", 5.0)]
    assert sorted(tuple(r) for r in twice.collect()) == rows
