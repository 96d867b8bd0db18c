"""The versioned (type-2) employee dimension.

Business key: the email, lower-cased without trailing spaces. Tracked attributes are
compared lower-cased without trailing spaces, with NULL equal to ''. A changed key
closes its current version (end_date = as_of, is_current false) and opens a new one;
nothing is ever deleted, and validity intervals are half-open [start_date, end_date).

Rows that cannot be applied are quarantined with a reason instead of failing the
batch: NULL or blank keys, conflicting rows for one key and batch date, and rows
dated before the key's current version (backdated).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import END_OF_TIME, as_date
from rollcall.functions.text import is_blank, match_key, tracked_value
from rollcall.operators.history_fold import fold_changes
from rollcall.operators.keys import assign_keys, max_key
from rollcall.session import cut_lineage

TRACKED = ("full_name", "department", "grade", "manager", "discipline")
DIM_COLUMNS = (
    "employee_id", "full_name", "email", "department", "grade", "manager", "discipline",
    "start_date", "end_date", "is_current",
)
VALUE_COLUMNS = ("full_name", "email", "department", "grade", "manager", "discipline")

# First load date of the dimension.
DEFAULT_LOAD_DATE = dt.date(2024, 9, 1)

_SEP = "\u0001"


def email_key(c="email"):
    return match_key(c)


def _compare_value(df: DataFrame) -> DataFrame:
    """One string that is equal for two rows exactly when their tracked values compare equal."""
    return df.withColumn("_cmp", F.concat_ws(_SEP, *[tracked_value(F.col(c)) for c in TRACKED]))


def _accepted_staff(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per email key (_key, full_name, email, department, grade), and the rejected staff rows.

    Rows equal in name, email, department and grade count once; a key left with two
    different rows is rejected with all its rows.
    """
    s = staff.withColumn("_key", email_key())
    null_key = s.where(is_blank("_key")).select("source_employee_id", "email", F.lit("null_key").alias("reason"))
    valid = s.where(~is_blank("_key"))
    distinct_rows = valid.select("_key", "full_name", "email", "department", "grade").distinct()
    per_key = distinct_rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_versions"))
    conflicted = per_key.where("_versions > 1").select("_key")
    conflict = valid.join(conflicted, "_key", "left_semi").select(
        "source_employee_id", "email", F.lit("conflicting_rows").alias("reason")
    )
    return distinct_rows.join(conflicted, "_key", "left_anti"), null_key.unionByName(conflict)


def _staff_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.select(
        F.lit("staff").alias("table_name"), F.col("source_employee_id").alias("row_id"), "email", "reason"
    )


def load_dim_employee(staff: DataFrame, as_of: dt.date | str = DEFAULT_LOAD_DATE) -> tuple[DataFrame, DataFrame]:
    """First load from the staff table: one open version per accepted email key.

    Ids number the keys 1, 2, ... in ascending key order. Returns (dimension, rejects);
    rejects have the columns table_name, row_id, email and reason.
    """
    accepted, rejects = _accepted_staff(staff)
    dim = assign_keys(accepted, ["_key"], "employee_id").select(
        "employee_id",
        "full_name",
        "email",
        "department",
        "grade",
        F.lit(None).cast("string").alias("manager"),
        F.lit(None).cast("string").alias("discipline"),
        F.lit(as_date(as_of)).alias("start_date"),
        F.lit(END_OF_TIME).alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return dim, _staff_rejects(rejects)


def reload_staff(dim: DataFrame, staff: DataFrame, as_of: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Load the staff table again onto an existing dimension; returns (dimension, rejects).

    A key whose name, department or grade changed gets a new version that keeps the
    closed one's manager and discipline; an unknown key gets its first version; a key
    that staff no longer has keeps its versions. Keys whose current version starts after
    as_of are rejected as backdated. Loading the same staff again changes nothing.
    """
    as_of = F.lit(as_date(as_of))
    accepted, rejects = _accepted_staff(staff)
    now = dim.where("is_current").select(
        email_key().alias("_key"), F.col("employee_id").alias("_old"), "manager", "discipline",
        F.col("start_date").alias("_since"), *[F.col(c).alias(f"_{c}") for c in ("full_name", "department", "grade")],
    )
    met = accepted.join(now, "_key", "left")
    late = F.coalesce(F.col("_since") > as_of, F.lit(False))
    same = F.col("_old").isNotNull()
    for c in ("full_name", "department", "grade"):
        same = same & (tracked_value(F.col(c)) == tracked_value(F.col(f"_{c}")))
    late_rows = staff.withColumn("_key", email_key()).join(met.where(late).select("_key"), "_key", "left_semi").select(
        "source_employee_id", "email", F.lit("backdated").alias("reason")
    )
    opened = assign_keys(met.where(~late & ~same), ["_key"], "employee_id", start=max_key(dim, "employee_id") + 1)
    return _replace_versions(dim, opened, as_of), _staff_rejects(rejects.unionByName(late_rows))


def _replace_versions(dim: DataFrame, opened: DataFrame, as_of: Column) -> DataFrame:
    """Close the versions that `opened` names in _old at as_of, and add its rows as current versions."""
    closed = opened.where(F.col("_old").isNotNull()).select(F.col("_old").alias("employee_id"), F.lit(True).alias("_close"))
    kept = dim.join(closed, "employee_id", "left").select(
        "employee_id", *VALUE_COLUMNS, "start_date",
        F.when(F.col("_close"), as_of).otherwise(F.col("end_date")).alias("end_date"),
    )
    added = opened.select("employee_id", *VALUE_COLUMNS, as_of.alias("start_date"), F.lit(END_OF_TIME).alias("end_date"))
    out = kept.unionByName(added).withColumn("is_current", F.col("end_date") == F.lit(END_OF_TIME))
    return out.select(*DIM_COLUMNS)


def apply_changes(dim: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply change rows (change_id order) to the dimension; returns (dimension, rejects).

    Rows of one key and as_of that differ in a tracked column are all rejected; equal
    ones count once, at the lowest change_id, and share its outcome. New versions take
    ids above the current maximum, in change_id order. Rejects have the columns
    table_name, row_id, email and reason.
    """
    c = _compare_value(changes.withColumn("_key", email_key()))
    null_key = c.where(is_blank("_key")).select("change_id", "email", F.lit("null_key").alias("reason"))
    c = c.where(~is_blank("_key"))
    batches = cut_lineage(
        c.groupBy("_key", "as_of").agg(
            F.min("_cmp").alias("_cmp"), F.max("_cmp").alias("_hi"),
            F.min(F.struct("change_id", *VALUE_COLUMNS)).alias("_first"),
        ).select("_key", "as_of", "_cmp", (F.col("_cmp") != F.col("_hi")).alias("_conflict"), "_first.*"),
        "change-batches",
    )
    usable = batches.where("not _conflict")

    d = _compare_value(dim.withColumn("_key", email_key()))
    current = d.where("is_current").select("_key", "employee_id", "start_date", "_cmp")
    events = cut_lineage(fold_changes(current, usable.select("_key", "change_id", "as_of", "_cmp")), "employee-fold")

    refused = batches.where("_conflict").select("_key", "as_of", F.lit("conflict").alias("reason")).unionByName(
        events.where("status = 'backdated'").select("_key", F.col("start_date").alias("as_of"), F.lit("backdated").alias("reason"))
    )
    rejects = c.join(refused, c["_key"].eqNullSafe(refused["_key"]) & c["as_of"].eqNullSafe(refused["as_of"])).select(
        "change_id", "email", "reason"
    )

    closes = events.where("status = 'close'")
    kept = d.join(
        closes.where("employee_id is not null").select("employee_id", F.col("end_date").alias("_new_end")),
        "employee_id",
        "left",
    ).select(
        "employee_id", *VALUE_COLUMNS, "start_date",
        F.coalesce("_new_end", "end_date").alias("end_date"),
    )
    closed_rows = closes.where("change_id is not null").select("change_id", F.col("end_date").alias("_end"))
    opened = (
        events.where("status = 'open'")
        .select("change_id", "start_date")
        .join(closed_rows, "change_id", "left")
        .select("change_id", "start_date", F.coalesce("_end", F.lit(END_OF_TIME)).alias("end_date"))
        .join(usable.select("change_id", *VALUE_COLUMNS), "change_id")
    )
    first_new = max_key(dim, "employee_id") + 1
    opened = assign_keys(opened, ["change_id"], "employee_id", start=first_new).select(
        "employee_id", *VALUE_COLUMNS, "start_date", "end_date"
    )
    out = kept.unionByName(opened).withColumn("is_current", F.col("end_date") == F.lit(END_OF_TIME))
    return out.select(*DIM_COLUMNS), null_key.unionByName(rejects).select(
        F.lit("staff_changes").alias("table_name"), F.col("change_id").alias("row_id"), "email", "reason"
    )


def employee_history(
    staff: DataFrame, changes: DataFrame, as_of: dt.date | str = DEFAULT_LOAD_DATE
) -> tuple[DataFrame, DataFrame]:
    """First load from staff, then every change batch in arrival order; returns (dimension, rejects of both)."""
    dim, load_rejects = load_dim_employee(staff, as_of)
    hist, change_rejects = apply_changes(dim, changes)
    return hist, load_rejects.unionByName(change_rejects)


def update_by_id(dim: DataFrame, edits: DataFrame, as_of: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Edit versions addressed by surrogate id: close each and open a new version with a new id.

    edits carry employee_id plus the new values (full_name, email, department, grade,
    manager, discipline); email is tracked too. Equal edits of one id count once, and an
    edit that changes nothing is ignored. Rejected are edits of an unknown id, of a closed
    version or from before the version's start, edits of one id that differ, and edits to
    a blank email or to one that another employee has or gets. Returns (dimension,
    rejects), the rejects with employee_id and reason, one row per id.
    """
    as_of = as_date(as_of)
    values = F.concat_ws(_SEP, *[tracked_value(F.col(c)) for c in ("email",) + TRACKED])
    e = edits.withColumn("_edit", values).groupBy("employee_id").agg(
        F.min("_edit").alias("_edit"), F.max("_edit").alias("_other"), F.min(F.struct(*VALUE_COLUMNS)).alias("_new")
    )
    own = dim.withColumn("_now", values).select(
        F.col("employee_id").alias("_old"), "_now", email_key().alias("_old_key"), "is_current", "start_date"
    )
    met = e.join(own, F.col("employee_id") == F.col("_old"), "left").withColumn("_new_key", email_key(F.col("_new.email")))
    reason = (
        F.when(F.col("_old").isNull(), "unknown_id")
        .when(~F.col("is_current"), "closed_version")
        .when(F.col("_edit") != F.col("_other"), "conflicting_edits")
        .when(F.lit(as_of) < F.col("start_date"), "backdated")
        .when(is_blank("_new_key") & ~F.col("_new_key").eqNullSafe(F.col("_old_key")), "null_key")
    )
    judged = cut_lineage(
        met.withColumn("reason", reason).where(F.col("reason").isNotNull() | (F.col("_edit") != F.col("_now"))), "edits"
    )
    holders = own.where("is_current").select(F.col("_old_key").alias("_k"), "_old").unionByName(
        judged.where("reason is null").select(F.col("_new_key").alias("_k"), "_old")
    )
    shared = holders.groupBy("_k").agg((F.min("_old") != F.max("_old")).alias("_shared")).where("_shared")
    usable = judged.where("reason is null").join(shared, F.col("_new_key") == F.col("_k"), "left")
    taken = F.col("_shared").isNotNull() & ~F.col("_new_key").eqNullSafe(F.col("_old_key"))
    opened = assign_keys(
        usable.where(~taken).select("_old", "_new.*"), ["_old"], "employee_id", start=max_key(dim, "employee_id") + 1
    )
    rejects = judged.where("reason is not null").select("employee_id", "reason").unionByName(
        usable.where(taken).select("employee_id", F.lit("email_in_use").alias("reason"))
    )
    return _replace_versions(dim, opened, F.lit(as_of)), rejects


def as_of_view(dim: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The version of each key valid on as_of (start_date <= as_of < end_date)."""
    d = F.lit(as_date(as_of))
    return dim.where((F.col("start_date") <= d) & (d < F.col("end_date")))
