"""Data-quality checks: the source tables' declared rules as tables of violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import match_key, name_key
from rollcall.session import cut_lineage

# Location values the timesheet CHECK rule allows (compared lower-cased, no trailing spaces).
ALLOWED_LOCATIONS = ("office", "remote")


def _violation(df: DataFrame, table: str, id_col: str, column: str, rule: str, broken) -> DataFrame:
    return df.where(broken).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).cast("long").alias("row_id"),
        F.lit(column).alias("column"),
        F.lit(rule).alias("rule"),
    )


def source_row_violations(staff: DataFrame, timesheets: DataFrame, absences: DataFrame) -> DataFrame:
    """One row per source row and broken NOT NULL, length or CHECK rule.

    A CHECK on a NULL value passes, as in SQL; only NOT NULL rules catch NULLs.
    """
    parts = [
        _violation(staff, "staff", "source_employee_id", "full_name", "full_name_not_null",
                   F.col("full_name").isNull()),
    ]
    for c in ("full_name", "email", "department", "grade"):
        parts.append(_violation(staff, "staff", "source_employee_id", c, "length_100", F.length(c) > 100))
    loc = match_key("location_work")
    parts += [
        _violation(timesheets, "timesheets", "timesheet_id", "duration_hours", "duration_hours_not_null",
                   F.col("duration_hours").isNull()),
        _violation(timesheets, "timesheets", "timesheet_id", "duration_hours", "duration_hours_below_20",
                   F.col("duration_hours") >= 20),
        _violation(timesheets, "timesheets", "timesheet_id", "location_work", "location_work_allowed",
                   loc.isNotNull() & ~loc.isin(*ALLOWED_LOCATIONS)),
        _violation(timesheets, "timesheets", "timesheet_id", "location_work", "length_10",
                   F.length("location_work") > 10),
        _violation(absences, "absences", "absence_id", "reason", "length_100", F.length("reason") > 100),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(timesheets: DataFrame, absences: DataFrame, staff: DataFrame) -> DataFrame:
    """Timesheet and absence rows whose non-NULL employee id matches no staff row."""
    ids = staff.select("source_employee_id").distinct()

    def orphans(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return (
            df.where(F.col("source_employee_id").isNotNull())
            .join(ids, "source_employee_id", "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), "source_employee_id")
        )

    return orphans(timesheets, "timesheets", "timesheet_id").unionByName(orphans(absences, "absences", "absence_id"))


def staff_key_duplicates(staff: DataFrame) -> DataFrame:
    """Email keys (lower-cased, no trailing spaces; NULL is one key) held by two or more staff rows."""
    g = staff.groupBy(match_key("email").alias("_k")).agg(
        F.min("email").alias("email"),
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("source_employee_id")).alias("ids"),
    )
    return g.where("rows > 1").select("email", "rows", "ids")


def namesakes(staff: DataFrame) -> DataFrame:
    """Name keys (stripped, upper-cased) shared by two or more distinct employee ids."""
    g = staff.groupBy(name_key("full_name").alias("name_key")).agg(
        F.count_distinct("source_employee_id").alias("employees"),
        F.sort_array(F.collect_set("source_employee_id")).alias("ids"),
    )
    return g.where("employees > 1")


def attendance_duplicate_keys(attendance: DataFrame) -> DataFrame:
    """Attendance keys (email, day, course) held by more than one row; NULL equals NULL."""
    g = attendance.groupBy("email", "date_day", match_key("course").alias("_ck")).agg(
        F.min("course").alias("course"), F.count(F.lit(1)).alias("rows")
    )
    return g.where("rows > 1").select("email", "date_day", "course", "rows")


def manager_hierarchy(staff: DataFrame) -> DataFrame:
    """Top of each employee's management chain, its length, and broken chains and loops.

    Pointer doubling: every row keeps a jump (target, links) that doubles in length
    each round by joining the table with itself, so a chain of length L needs about
    log2(L) rounds of distributed joins. A row whose manager is NULL ends a chain
    ('ok'); one whose manager id matches no row ends it as 'broken'. Rows that never
    reach an end within enough rounds to cover every row lie on or lead into a loop.
    """
    nodes = staff.select(F.col("source_employee_id").alias("id"), F.col("manager_id").alias("mgr"))
    ids = nodes.select(F.col("id").alias("mgr"), F.lit(True).alias("_known"))
    n0 = nodes.join(ids, "mgr", "left")
    status = F.when(F.col("mgr").isNull(), F.lit("ok")).when(F.col("_known").isNull(), F.lit("broken"))
    jump = n0.select(
        "id",
        F.when(status.isNull(), F.col("mgr")).otherwise(F.col("id")).alias("target"),
        F.when(status.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("links"),
        status.alias("end_status"),
    )
    ends = cut_lineage(
        jump.where(F.col("end_status").isNotNull()).select(F.col("id").alias("target"), "end_status")
    )
    state = jump.select("id", "target", "links")
    # Rows whose jump already lands on a chain end never change again; only the
    # others take part in further rounds, so short chains finish in a few rounds.
    state = cut_lineage(state, "hierarchy")
    end_ids = ends.select("target")
    done = state.join(end_ids, "target", "left_semi")
    pending = state.join(end_ids, "target", "left_anti")
    # Every round finishes the rows within twice the previous jump of an end, so a round
    # that finishes nobody leaves only rows that lie on or lead into a loop.
    while not pending.isEmpty():
        lookup = done.unionByName(pending).select(
            F.col("id").alias("target"), F.col("target").alias("_t2"), F.col("links").alias("_l2")
        )
        stepped = cut_lineage(
            pending.join(lookup, "target", "left").select(
                "id",
                F.coalesce("_t2", "target").alias("target"),
                (F.col("links") + F.coalesce("_l2", F.lit(0))).alias("links"),
            ),
            "hierarchy",
        )
        finished = stepped.join(end_ids, "target", "left_semi")
        if finished.isEmpty():
            pending = stepped
            break
        done = done.unionByName(finished)
        pending = stepped.join(end_ids, "target", "left_anti")
    res = done.unionByName(pending).join(ends, "target", "left")
    reached = F.col("end_status").isNotNull()
    return res.select(
        F.col("id").alias("source_employee_id"),
        F.when(reached, F.col("target")).alias("top_manager_id"),
        F.when(reached, F.col("links")).cast("int").alias("depth"),
        F.when(reached, F.col("end_status")).otherwise(F.lit("cycle")).alias("status"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each check returns.

SOURCE_ROW_VIOLATIONS_SQL = """
SELECT 'staff' AS table_name, source_employee_id AS row_id, 'full_name' AS "column", 'full_name_not_null' AS rule
FROM staff WHERE full_name IS NULL
UNION ALL SELECT 'staff', source_employee_id, 'full_name', 'length_100' FROM staff WHERE length(full_name) > 100
UNION ALL SELECT 'staff', source_employee_id, 'email', 'length_100' FROM staff WHERE length(email) > 100
UNION ALL SELECT 'staff', source_employee_id, 'department', 'length_100' FROM staff WHERE length(department) > 100
UNION ALL SELECT 'staff', source_employee_id, 'grade', 'length_100' FROM staff WHERE length(grade) > 100
UNION ALL SELECT 'timesheets', timesheet_id, 'duration_hours', 'duration_hours_not_null'
FROM timesheets WHERE duration_hours IS NULL
UNION ALL SELECT 'timesheets', timesheet_id, 'duration_hours', 'duration_hours_below_20'
FROM timesheets WHERE duration_hours >= 20
UNION ALL SELECT 'timesheets', timesheet_id, 'location_work', 'location_work_allowed'
FROM timesheets WHERE lower(rtrim(location_work)) NOT IN ('office', 'remote')
UNION ALL SELECT 'timesheets', timesheet_id, 'location_work', 'length_10' FROM timesheets WHERE length(location_work) > 10
UNION ALL SELECT 'absences', absence_id, 'reason', 'length_100' FROM absences WHERE length(reason) > 100
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'timesheets' AS table_name, timesheet_id AS row_id, source_employee_id FROM timesheets t
WHERE source_employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.source_employee_id = t.source_employee_id)
UNION ALL
SELECT 'absences', absence_id, source_employee_id FROM absences a
WHERE source_employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.source_employee_id = a.source_employee_id)
"""

STAFF_KEY_DUPLICATES_SQL = """
SELECT min(email) AS email, count(*) AS rows, list_sort(list(source_employee_id)) AS ids
FROM staff GROUP BY lower(rtrim(email)) HAVING count(*) > 1
"""

NAMESAKES_SQL = """
SELECT upper(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g')) AS name_key,
       count(DISTINCT source_employee_id) AS employees, list_sort(list(DISTINCT source_employee_id)) AS ids
FROM staff GROUP BY 1 HAVING count(DISTINCT source_employee_id) > 1
"""
