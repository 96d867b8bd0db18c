"""Edits addressed by surrogate id on a small invented dimension."""

import datetime as dt

from rollcall.operators import scd2
from rollcall.sources.tables import DIM_EMPLOYEE, SOURCE_SCHEMAS

END = dt.date(9999, 12, 31)
EDIT_SCHEMA = "employee_id bigint, full_name string, email string, department string, grade string, " \
              "manager string, discipline string"


def test_update_by_id(spark):
    # Made-up employees for the test.
    dim = spark.createDataFrame(
        [
            (1, "Ana Pop", "ana@example.com", "Data", "Mid", None, None, dt.date(2024, 9, 1), dt.date(2025, 3, 1), False),
            (2, "Ana Pop", "ana@example.com", "QA", "Mid", None, None, dt.date(2025, 3, 1), END, True),
            (3, "Dan Ion", "dan@example.com", "QA", "Junior", None, None, dt.date(2024, 9, 1), END, True),
        ],
        DIM_EMPLOYEE,
    )
    edits = spark.createDataFrame(
        [
            (2, "Ana Pop", "ana.pop@example.com", "QA", "Mid", None, None),  # new email: closes 2, opens 4
            (1, "Ana Pop", "ana@example.com", "Ops", "Mid", None, None),  # closed version: rejected
            (3, "DAN ION ", "dan@example.com", "qa", "Junior", "", None),  # equal after comparison rules
            (9, "Nobody", "x@example.com", None, None, None, None),  # unknown id
        ],
        EDIT_SCHEMA,
    )
    out, rejects = scd2.update_by_id(dim, edits, dt.date(2025, 4, 1))
    rows = {r.employee_id: r for r in out.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[2].end_date == dt.date(2025, 4, 1) and not rows[2].is_current
    assert rows[4].email == "ana.pop@example.com" and rows[4].start_date == dt.date(2025, 4, 1)
    assert rows[4].is_current and rows[4].end_date == END
    assert rows[3].is_current and rows[3].end_date == END
    assert rows[1].department == "Data"
    assert sorted((r.employee_id, r.reason) for r in rejects.collect()) == [(1, "closed_version"), (9, "unknown_id")]


def test_edits_never_leave_two_current_versions(spark):
    # Made-up employees for the test.
    dim = spark.createDataFrame(
        [(i, n, f"{n}@example.com", "QA", "Mid", None, None, dt.date(2024, 9, 1), END, True) for i, n in enumerate("abcde", 1)],
        DIM_EMPLOYEE,
    )
    edits = spark.createDataFrame(
        [
            (1, "a", "a@example.com", "Ops", "Mid", None, None),  # two different edits of one id
            (1, "a", "a@example.com", "Data", "Mid", None, None),
            (2, "b", "C@example.com ", "QA", "Mid", None, None),  # an email that another employee has
            (3, "c", "c@example.com", "Ops", "Mid", None, None),  # sent twice, counts once
            (3, "c", "c@example.com", "Ops", "Mid", None, None),
            (4, "d", "new@example.com", "QA", "Mid", None, None),  # two employees want one email
            (5, "e", "new@example.com", "QA", "Mid", None, None),
        ],
        EDIT_SCHEMA,
    )
    out, rejects = scd2.update_by_id(dim, edits, dt.date(2025, 4, 1))
    current = {r.email: r.department for r in out.where("is_current").collect()}
    assert current == {f"{n}@example.com": "Ops" if n == "c" else "QA" for n in "abcde"}
    assert out.count() == 6
    assert sorted((r.employee_id, r.reason) for r in rejects.collect()) == [
        (1, "conflicting_edits"), (2, "email_in_use"), (4, "email_in_use"), (5, "email_in_use")]


def test_reloading_staff(spark):
    # Made-up employees for the test.
    dim = spark.createDataFrame(
        [
            (1, "Ana", "ana@example.com", "QA", "Mid", "7", "Testing", dt.date(2024, 9, 1), END, True),
            (2, "Dan", "dan@example.com", "QA", "Mid", None, None, dt.date(2024, 9, 1), END, True),
            (3, "Eva", "eva@example.com", "QA", "Mid", None, None, dt.date(2026, 9, 1), END, True),
            (4, "Gone", "gone@example.com", "QA", "Mid", None, None, dt.date(2024, 9, 1), END, True),
        ],
        DIM_EMPLOYEE,
    )
    staff = spark.createDataFrame(
        [(1, "Ana", "ANA@example.com", "Data", "Mid", None), (2, "DAN ", "dan@example.com", "qa", "Mid", None),
         (3, "Eva", "eva@example.com", "Data", "Mid", None), (5, "New", "bo@example.com", None, None, None),
         (6, "X", "x@example.com", "A", None, None), (7, "X", "x@example.com", "B", None, None), (8, "N", None, None, None, None)],
        SOURCE_SCHEMAS["staff"],
    )
    out, rejects = scd2.reload_staff(dim, staff, dt.date(2026, 1, 1))
    rows = {r.employee_id: r for r in out.collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert (rows[1].end_date, rows[1].is_current) == (dt.date(2026, 1, 1), False)
    assert tuple(rows[5]) == (5, "Ana", "ANA@example.com", "Data", "Mid", "7", "Testing", dt.date(2026, 1, 1), END, True)
    assert rows[6].email == "bo@example.com" and all(rows[i].is_current for i in (2, 3, 4, 6)) and rows[2].full_name == "Dan"
    assert sorted((r.row_id, r.reason) for r in rejects.collect()) == [
        (3, "backdated"), (6, "conflicting_rows"), (7, "conflicting_rows"), (8, "null_key")]
    again, _ = scd2.reload_staff(out, staff, dt.date(2026, 2, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
