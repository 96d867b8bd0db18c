"""Loads from raw folders and into tables that keep their name."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators import warehouse
from rollcall.plans import chain
from rollcall.sources import storage
from rollcall.sources.tables import ACTIVITY, SOURCE_SCHEMAS, apply_defaults, read_source


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def tuples(df):
    return Counter(tuple(r) for r in df.collect())


def test_readers_keep_their_version(spark, tmp_path):
    path = str(tmp_path / "kept")
    rows = spark.range(10).withColumn("month", F.col("id") % 3)
    first = storage.replace_table(rows, path, F.col("month"))
    assert first.count() == 10
    more = spark.createDataFrame([(70, 1), (71, 1)], "id long, month long")
    storage.replace_table(more, path, F.col("month"), only=["1", "2"])
    assert first.count() == 10  # what was read before the swap
    assert sorted(r["id"] for r in storage.read_table(spark, path).collect()) == [0, 3, 6, 9, 70, 71]
    assert sorted(r["id"] for r in storage.read_table(spark, path, ["1"]).collect()) == [70, 71]
    own = storage.read_table(spark, path)
    assert storage.replace_table(own.withColumn("id", F.col("id") + 1), path).count() == 6
    assert storage.replace_table(own.limit(0), path).count() == 0


def test_a_stop_before_the_swap_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "kept")
    storage.replace_table(spark.range(5), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(storage, "_put_in_force", stop)
        storage.replace_table(spark.range(9), path)
    assert storage.read_table(spark, path).count() == 5


def test_defaults_fill_omitted_columns_only(spark):
    now = dt.datetime(2026, 2, 3)
    rows = spark.createDataFrame([("ANN", None)], "employee_name string, validated boolean")
    got = apply_defaults(rows, ACTIVITY, now).first()
    assert got["validated"] is None and got["last_update"] == now and got["course"] is None
    assert apply_defaults(rows.drop("validated"), ACTIVITY, now).first()["validated"] is False
    assert apply_defaults(spark.range(1), SOURCE_SCHEMAS["timesheets"], now).first()["location_work"] == "remote"


def test_late_meetings_replace_their_dates_only(spark, root):
    cutoff, now = dt.datetime(2025, 7, 1), dt.datetime(2026, 4, 1)
    got = jobs.late_meetings_load(spark, root, cutoff, now)
    assert got.select("activity_id").distinct().count() == got.count()
    files = read_source(spark, root, "meeting_exports")
    from rollcall.sources import meetings

    late = {r[0] for r in meetings.attendance(files.where(F.col("landed_at") > F.lit(cutoff)), now).select(warehouse.date_key("date_day")).distinct().collect()}
    assert {r[0] for r in got.where(F.col("last_update") == F.lit(now)).select("date_id").distinct().collect()} <= late
    assert not {r[0] for r in got.where(F.col("last_update") == F.lit(cutoff)).select("date_id").distinct().collect()} & late
    same = ["employee_id", "date_id", "activity_type", "absent_hours", "present_hours", "source_system", "validated"]
    assert tuples(got.select(*same)) == tuples(jobs.fact_activity_load(spark, root).select(*same))


def test_activity_in_small_files_is_not_broadcast(spark, tmp_path):
    """The dimension's files are larger than those of the activity, which has more rows. All people are made up."""
    days = F.explode(F.sequence(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 12, 31)))).alias("activity_date")
    spark.range(50).select(F.concat(F.lit("P"), "id").alias("employee_name"), days).write.parquet(f"{tmp_path}/activity")
    day = F.lit(dt.date(2025, 7, 1))
    spark.range(5000).select(
        F.col("id").alias("employee_id"), F.concat(F.lit("p"), F.col("id") % 2500).alias("full_name"), F.sha2((F.col("id") % 2500).cast("string"), 256).alias("email"),
        F.when(F.col("id") < 2500, F.lit(dt.date(2025, 2, 1))).otherwise(day).alias("start_date"), F.when(F.col("id") < 2500, day).alias("end_date"),
    ).write.parquet(f"{tmp_path}/people")
    linked = warehouse.link_versions(spark.read.parquet(f"{tmp_path}/activity"), spark.read.parquet(f"{tmp_path}/people"))
    assert "BuildLeft" not in linked._jdf.queryExecution().toString()
    early = F.col("activity_date") < day
    assert linked.count() == 50 * 365 and linked.where((F.col("employee_id") < 2500) != early).isEmpty()
