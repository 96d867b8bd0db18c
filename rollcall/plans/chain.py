"""The load chain from landed files and staff tables to the stored star schema.

`Store` names the folder of one landing's tables. Each step is one method: it computes
and publishes its tables the first time and reads them afterwards. Jobs that need a step
share it, and a stopped load goes on after its last whole table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import absence, activity, keys, scd2, warehouse
from rollcall.plans import reports
from rollcall.session import checkpoint_root, cut_lineage, ensure_checkpoint_dir
from rollcall.sources import calendars, meetings, storage
from rollcall.sources.tables import read_source, source_path

# Load time stamped on rows when the caller gives none, so results are repeatable.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)

INPUTS = ("meeting_exports", "calendar_feeds", "staff", "staff_changes")


class IntegrityError(RuntimeError):
    """The star failed its key or foreign-key checks and was not published."""


def input_signature(spark: SparkSession, *folders: str) -> str:
    """A digest of the path, size and modification time of every file in some folders."""
    digest = hashlib.sha256()
    for name in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        found = []
        while files is not None and files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        digest.update(repr((name, sorted(found))).encode())
    return digest.hexdigest()[:16]


@dataclass(frozen=True)
class Store:
    """The stored tables of one landing and load time.

    With `previous` (the folder of an earlier store), employee_activity keeps the earlier
    rows except those of this batch's source and dates; rows that are loaded again keep
    their ids, and new ones get ids above the earlier maximum.
    """

    spark: SparkSession
    root: str
    folder: str
    loaded_at: dt.datetime = DEFAULT_LOADED_AT
    previous: str | None = None

    def table(
        self, name: str, compute: Callable[[], DataFrame], partition_by: list[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """The table as stored; computed, checked and published first where it is missing."""
        path = f"{self.folder}/{name}"
        if not storage.exists(self.spark, path):
            storage.publish(compute(), path, partition_by, check=check)
        return self.spark.read.parquet(path)

    def export(self, name: str, compute: Callable[[], DataFrame]) -> None:
        """A CSV file set below exports/, written once."""
        path = f"{self.folder}/exports/{name}"
        if not storage.exists(self.spark, path):
            storage.write_csv(compute(), path)

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def meeting_records(self) -> DataFrame:
        return self.table("meeting_records", lambda: meetings.records(self.source("meeting_exports")))

    def attendance(self) -> DataFrame:
        """Attendance rows; the files and lines that cannot be loaded go to attendance_rejects."""
        self.attendance_rejects()
        return self.table("attendance", lambda: meetings.loadable(self.meeting_records(), self.loaded_at))

    def attendance_rejects(self) -> DataFrame:
        return self.table("attendance_rejects", lambda: meetings.rejected(self.meeting_records()))

    def events(self) -> DataFrame:
        return self.table("calendar_events", lambda: calendars.events(self.source("calendar_feeds")))

    def events_export(self) -> DataFrame:
        """Flattened events, also exported as CSV."""
        flat = calendars.flatten_events(self.events())
        self.export("calendar_events", lambda: flat)
        return flat

    def event_issues(self) -> DataFrame:
        return self.table("event_issues", lambda: calendars.event_issues(self.events()))

    def charges(self) -> DataFrame:
        return self.table("absence_charges", lambda: absence.attendee_charges(self.events()))

    def absence_cells(self) -> DataFrame:
        """The cells of the absence list that have charges."""
        return self.table("absence_cells", lambda: absence.person_day_cents(self.charges()))

    def absence_list(self) -> DataFrame:
        """The dense absence list; it, the events and the person by date matrix are exported as CSV."""
        found = self.table("absence_list", lambda: absence.absence_list(self.charges()))
        self.events_export()
        self.event_issues()
        self.export("absence_matrix", lambda: absence.absence_matrix(self.charges()))
        self.export("absence_list", lambda: found)
        return found

    def activity(self) -> DataFrame:
        """Employee activity with a unique id per stored row."""
        return self.table("employee_activity", self._activity)

    def _activity(self) -> DataFrame:
        self.absence_list()
        rows = activity.employee_activity(self.absence_cells(), self.attendance(), self.source("staff"), self.loaded_at)
        order = ["employee_name", "activity_date", "course", "discipline", "manager", "absent_hours"]
        if not self.previous or not storage.exists(self.spark, f"{self.previous}/employee_activity"):
            return rows
        before = self.spark.read.parquet(f"{self.previous}/employee_activity")
        matched = cut_lineage(activity.keep_ids(before, rows.drop("id")), "activity-ids")
        added = keys.assign_keys(matched.where("id is null").drop("id"), order, "id", start=keys.max_key(before, "id") + 1)
        return activity.replace_batch(before, matched.where("id is not null").unionByName(added))

    def dim_date(self) -> DataFrame:
        days = self.activity().select(F.col("activity_date").alias("full_date")).distinct()
        return self.table("dim_date", lambda: warehouse.load_dim_date(self.spark, extra_dates=days))

    def dim_course(self) -> DataFrame:
        """The course dimension; courses of the previous store keep their ids."""
        known = f"{self.previous}/dim_course"
        existing = self.spark.read.parquet(known) if self.previous and storage.exists(self.spark, known) else None
        return self.table("dim_course", lambda: warehouse.load_dim_course(self.activity(), existing))

    def dim_employee(self) -> DataFrame:
        """The versioned employee dimension; rejected staff and change rows go to dim_employee_rejects."""
        path = f"{self.folder}/dim_employee"
        if not storage.exists(self.spark, path):
            history, rejects = scd2.employee_history(self.source("staff"), self.source("staff_changes"))
            self.table("dim_employee_rejects", lambda: rejects)
            storage.publish(history, path)
        return self.spark.read.parquet(path)

    def dim_employee_rejects(self) -> DataFrame:
        self.dim_employee()
        return self.spark.read.parquet(f"{self.folder}/dim_employee_rejects")

    def fact(self) -> DataFrame:
        """The activity fact, stored by month; its keys are checked before it is published."""

        def check(found: DataFrame) -> None:
            check_star(found, self.dim_employee(), self.dim_date(), self.dim_course())

        return self.table("fact_activity", self._fact, ["month_id"], check)

    def _fact(self) -> DataFrame:
        found = warehouse.load_fact(self.activity(), self.dim_employee(), self.dim_course())
        return found.withColumn("month_id", (F.col("date_id") / 100).cast("int"))

    def star(self, with_course: bool = False) -> DataFrame:
        course = self.dim_course() if with_course else None
        return warehouse.star(self.fact(), self.dim_employee(), self.dim_date(), course)

    def totals(self, *period: str, within: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The star added up per employee version and period, of all days or of those from first to last."""
        fact = self.fact() if within is None else reports.on_dates(self.fact(), *within)
        return warehouse.period_totals(fact, self.dim_employee(), self.dim_date(), list(period))


def check_star(fact: DataFrame, dim_emp: DataFrame, dim_date: DataFrame, dim_course: DataFrame) -> None:
    """Raise IntegrityError unless every key is unique and every foreign key resolves."""
    problems = {
        "fact_activity.activity_id": warehouse.duplicate_keys(fact, ["activity_id"]),
        "dim_employee.employee_id": warehouse.duplicate_keys(dim_emp, ["employee_id"]),
        "dim_date.date_id": warehouse.duplicate_keys(dim_date, ["date_id"]),
        "dim_course.course_id": warehouse.duplicate_keys(dim_course, ["course_id"]),
        "fact_activity foreign keys": warehouse.foreign_key_violations(fact, dim_emp, dim_date, dim_course),
    }
    bad = [name for name, rows in problems.items() if not rows.isEmpty()]
    if bad:
        raise IntegrityError("star checks failed: " + ", ".join(bad))


def store(
    spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT, name: str | None = None
) -> Store:
    """The store of the landed tables as they are now, below the checkpoint folder.

    A changed, added or replaced landed file gives a new store. Unless it is named, a
    store serves the jobs of one application.
    """
    ensure_checkpoint_dir(spark)
    landed = [source_path(root, n) for n in INPUTS]
    version = repr((os.path.abspath(root), loaded_at.isoformat(), input_signature(spark, *landed)))
    folder = os.path.join(checkpoint_root(spark), "rollcall", name or spark.sparkContext.applicationId,
                          hashlib.sha256(version.encode()).hexdigest()[:16])
    return Store(spark, root, folder, loaded_at)
