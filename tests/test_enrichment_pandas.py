"""Employee activity and fact linkage against pandas restatements of the join rules."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollcall import jobs
from rollcall.plans import chain


@pytest.fixture(scope="module")
def root(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.exists(path):
        pytest.skip("no sf0.01 tables")
    return path


def nk(s):
    return None if s is None else s.strip().upper()


def test_employee_activity(spark, root):
    lst = jobs.calendar_absence_ingest(spark, root).toPandas()
    att = jobs.attendance_ingest(spark, root).toPandas()
    staff = pq.read_table(os.path.join(root, "staff.parquet")).to_pandas()
    att = att[att["date_day"].notna()].assign(k=att["full_name"].map(nk))
    courses = att.groupby(["k", "date_day"])["course"].apply(list).to_dict()
    org = staff.assign(k=staff["full_name"].map(nk)).groupby("k").apply(
        lambda g: list(zip(g["department"], g["manager_id"])), include_groups=False
    ).to_dict()
    want = Counter()
    for r in lst.itertuples():
        name = nk(r.attendees)
        cents = round(r.absent_hours * 100)
        present = max(800 - cents, 0)
        for c in courses.get((name, r.date), [None]):
            for dept, mgr in org.get(name, [(None, None)]):
                m = None if mgr is None or mgr != mgr else str(int(mgr))
                want[(name, r.date, c, cents, present, dept, m)] += 1
    got = Counter(
        (r.employee_name, r.activity_date, r.course, round(r.absent_hours * 100), round(r.present_hours * 100),
         r.discipline, r.manager)
        for r in jobs.employee_activity_build(spark, root).collect()
    )
    assert got == want


def test_fact_links_versions(spark, root):
    w = chain.store(spark, root)
    act = w.activity().toPandas()
    emp = w.dim_employee().toPandas()
    emp["nk"] = emp["full_name"].str.strip().str.lower()
    emp["ek"] = emp["email"].str.rstrip(" ").str.lower()
    by_name = {k: [list(g.itertuples()) for _, g in grp.groupby("ek")] for k, grp in emp.groupby("nk")}

    def chosen(name, day):
        out = []
        for versions in by_name.get(name, []):
            def dist(v):
                if v.start_date <= day < v.end_date:
                    return 0
                if day < v.start_date:
                    return (v.start_date - day).days
                return (day - v.end_date).days + 1
            out.append(min(versions, key=lambda v: (dist(v), v.employee_id)).employee_id)
        return out

    memo = {}
    want = Counter()
    for r in act.itertuples():
        k = (r.employee_name.strip().lower(), r.activity_date)
        if k not in memo:
            memo[k] = chosen(*k)
        for e in memo[k]:
            want[(e, int(r.activity_date.strftime("%Y%m%d")), round(r.absent_hours * 100))] += 1
    got = Counter((r.employee_id, r.date_id, round(r.absent_hours * 100)) for r in w.fact().collect())
    assert got == want
    assert w.fact().select("activity_id").distinct().count() == w.fact().count()
