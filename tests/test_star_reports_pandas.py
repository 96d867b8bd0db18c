"""Star reports against pandas computations over the same stored star tables."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rollcall import jobs
from rollcall.plans import chain


@pytest.fixture(scope="module")
def star(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    if not os.path.exists(root):
        pytest.skip("no sf0.01 tables")
    w = chain.store(spark, root)
    fact = w.fact().toPandas()
    emp = w.dim_employee().toPandas()
    dates = w.dim_date().toPandas()
    course = w.dim_course().toPandas()
    s = fact.merge(emp, on="employee_id").merge(dates, on="date_id")
    s["cents_p"] = (s["present_hours"] * 100).round().astype("int64")
    s["cents_a"] = (s["absent_hours"] * 100).round().astype("int64")
    return root, s, course, emp, dates


def key(v):
    return None if v is None or (isinstance(v, float) and v != v) else v.rstrip(" ").lower()


def test_course_weekly_hours(spark, star):
    root, s, course, _, _ = star
    t = s.merge(course, on="course_id").groupby(["course_id", "course_name", "year", "week_number"])[
        ["cents_p", "cents_a"]].sum().reset_index()
    want = {(r.course_name, r.year, r.week_number): (r.cents_p, r.cents_a) for r in t.itertuples()}
    got = {(r.course_name, r.year, r.week_number): (round(r.total_present_hours * 100),
                                                    round(r.total_absent_hours * 100))
           for r in jobs.course_weekly_hours(spark, root).collect()}
    assert got == want


def test_monthly_average_and_top(spark, star):
    root, s, _, _, _ = star
    s = s.assign(k=s["full_name"].map(key))
    g = s.groupby(["k", "year", "month"])
    avg = g["cents_a"].agg(total="sum", n="count").reset_index()
    want = {}
    for r in avg.itertuples():
        q = (Decimal(int(r.total)) / Decimal(100) / Decimal(int(r.n))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[(r.k, r.year, r.month)] = float(q)
    got = {(key(r.full_name), r.year, r.month): r.avg_absent_hours
           for r in jobs.employee_monthly_avg_absence(spark, root).collect()}
    assert got == want
    totals = g["cents_a"].sum().reset_index().sort_values(["cents_a", "k", "year", "month"],
                                                         ascending=[False, True, True, True])
    want_top = [(r.k, r.year, r.month, r.cents_a) for r in totals.head(5).itertuples()]
    got_top = [(key(r.full_name), r.year, r.month, round(r.total_absent_hours * 100))
               for r in jobs.top_absent_months(spark, root).collect()]
    assert got_top == want_top


def test_absent_in_week_and_missing_dates(spark, star):
    root, s, _, emp, dates = star
    wk = s[(s["year"] == 2025) & (s["week_number"] == 27) & (s["absent_hours"] > 0)]
    assert {key(r.full_name) for r in jobs.absent_in_week(spark, root).collect()} == set(wk["full_name"].map(key))
    days = dates[(dates["full_date"] >= dt.date(2025, 1, 1)) & (dates["full_date"] <= dt.date(2025, 6, 30))]
    have = set(zip(s["employee_id"], s["date_id"]))
    want = {(e, d) for e in emp["employee_id"] for d in days["date_id"] if (e, d) not in have}
    got = {(r.employee_id, int(r.missing_date.strftime("%Y%m%d"))) for r in jobs.missing_dates(spark, root).collect()}
    assert got == want


def test_running_totals_and_medians(spark, star):
    root, s, _, _, _ = star
    s = s.sort_values(["employee_id", "full_date", "activity_id"])
    s["run"] = s.groupby("employee_id")["cents_p"].cumsum()
    want = dict(zip(s["activity_id"], s["run"]))
    got = {r.activity_id: round(r.running_present_hours * 100) for r in jobs.running_present_hours(spark, root).collect()}
    assert got == want
    med = s.groupby("full_date")["present_hours"].median()
    got_med = {r.full_date: r.median_present_hours for r in jobs.daily_median_present_hours(spark, root).collect()}
    assert set(got_med) == set(med.index)
    assert all(abs(got_med[d] - med[d]) < 1e-9 for d in med.index)


def test_weekly_and_manager_reports(spark, star):
    root, s, _, _, _ = star
    s = s.assign(ek=s["email"].map(key), mk=s["manager"].map(key))
    wk = s.groupby(["ek", "year", "week_number"]).agg(n=("activity_id", "count"), p=("cents_p", "sum"),
                                                       a=("cents_a", "sum")).reset_index()
    want = {(r.ek, r.year, r.week_number): (r.n, r.p, r.a) for r in wk.itertuples()}
    got = {(key(r.email), r.year, r.week_number): (r.facts, round(r.total_present_hours * 100),
                                                   round(r.total_absent_hours * 100))
           for r in jobs.employee_weekly_hours(spark, root).collect()}
    assert got == want
    mgr = {}
    for (mk, y, m), grp in s.groupby(["mk", "year", "month"], dropna=False):
        mk = None if isinstance(mk, float) else mk
        mgr[(mk, y, m)] = (grp["cents_a"].sum(), grp.loc[grp["absent_hours"] > 0, "ek"].nunique())
    got_m = {(key(r.manager), r.year, r.month): (round(r.total_absent_hours * 100), r.absent_employees)
             for r in jobs.manager_monthly_absence(spark, root).collect()}
    assert got_m == mgr


def test_department_monthly_hours(spark, star):
    root, s, _, emp, dates = star
    rng = s[(s["full_date"] >= dt.date(2025, 1, 1)) & (s["full_date"] <= dt.date(2025, 6, 30))]
    rng = rng.assign(dk=rng["department"].map(key))
    sums = rng.groupby(["year", "month", "dk"], dropna=False)[["cents_p", "cents_a"]].sum()
    depts = {key(d) for d in emp["department"]}
    months = dates[(dates["full_date"] >= dt.date(2025, 1, 1)) & (dates["full_date"] <= dt.date(2025, 6, 30))]
    want = {}
    for y, m in set(zip(months["year"], months["month"])):
        for d in depts:
            hit = [v for k, v in sums.iterrows() if k[0] == y and k[1] == m and (None if isinstance(k[2], float)
                                                                              else k[2]) == d]
            want[(y, m, d)] = tuple(int(x) for x in hit[0]) if hit else (0, 0)
    got = {(r.year, r.month, key(r.department)): (round(r.total_present_hours * 100), round(r.total_absent_hours * 100))
           for r in jobs.department_monthly_hours(spark, root).collect()}
    assert got == want


def test_day_lookups(spark, star):
    root, s, _, _, _ = star
    pick = s.sort_values(["employee_id", "full_date"]).iloc[len(s) // 2]
    emp_id, day = int(pick["employee_id"]), pick["full_date"]
    want = s[(s["employee_id"] == emp_id) & (s["full_date"] == day)]
    got = jobs.employee_day_detail(spark, root, emp_id, day).collect()
    assert sorted(r.activity_id for r in got) == sorted(want["activity_id"])
    assert [r.present_hours for r in got] == sorted((r.present_hours for r in got), reverse=True)
    name = pick["full_name"]
    act = jobs.employee_activity_build(spark, root)
    expected = [r for r in act.collect()
                if r.employee_name.rstrip(" ").lower() == name.rstrip(" ").lower() and r.activity_date == day]
    looked_up = jobs.activity_on_day(spark, root, name.upper() + "  ", day).collect()
    assert sorted(map(tuple, looked_up), key=repr) == sorted(map(tuple, expected), key=repr)
