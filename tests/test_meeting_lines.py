"""Fields, durations and means at their edges, on values made up for the tests."""

from pyspark.sql import functions as F

from rollcall.functions.hours import avg_hours
from rollcall.functions.text import csv_fields
from rollcall.sources.meetings import bad_duration, duration_minutes


def test_fields_keep_their_places(spark):
    long = "x" * 200_000 + '""' + "y"
    rows = [(",a,b", ["", "a", "b"]), ('"Doe, Ann",1,', ["Doe, Ann", "1", ""]), ("", [""]), (f'"{long}",z', [long.replace('""', '"'), "z"]), (",,", ["", "", ""])]
    got = spark.createDataFrame([(line,) for line, _ in rows], "line string").select(csv_fields("line").alias("f")).collect()
    assert [r["f"] for r in got] == [want for _, want in rows]


def test_huge_durations_are_rejected_not_fatal(spark):
    rows = [("1h 59m 6s", 119, False), ("99999999999m", 0, True), ("9" * 40 + "h", 0, True), ("007m", 7, False), (None, 0, False), ("1.5h", 0, True),
            ("1000000m", 1000000, False), ("40000000h", 0, True)]
    got = spark.createDataFrame([(t,) for t, *_ in rows], "t string").select(duration_minutes(F.col("t")).alias("m"), bad_duration(F.col("t")).alias("bad")).collect()
    assert [(r["m"], r["bad"]) for r in got] == [(m, bad) for _, m, bad in rows]


def test_means_are_rounded_once(spark):
    hours = spark.range(40_000).select(F.when(F.col("id") < 19_999, 0.01).otherwise(0.0).alias("h"))
    assert hours.agg(avg_hours("h").alias("m")).first()["m"] == 0.0
    assert spark.range(2).select((F.col("id") * -0.01).alias("h")).agg(avg_hours("h").alias("m")).first()["m"] == -0.01
