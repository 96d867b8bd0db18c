"""Leave, identities, courses and organisations against plain Python versions over the same tables."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rollcall import jobs
from rollcall.functions.text import WHITESPACE
from rollcall.plans import chain
from rollcall.sources import calendars


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def up(s):
    return s.strip(WHITESPACE).upper() or None if s is not None else None


def low(s):
    return s.strip(WHITESPACE).lower() or None if s is not None else None


def course_key(s):
    return s.rstrip(" ").lower()


def day_of(s):
    try:
        return dt.datetime.strptime(s[:8], "%Y%m%d").date() if s and re.fullmatch("[0-9]{8}", s[:8]) else None
    except ValueError:
        return None


def week(d):
    return (d.timetuple().tm_yday + (dt.date(d.year, 1, 1).weekday() + 1) % 7 - 1) // 7 + 1


def tuples(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def attended(spark, root):
    return [r.asDict() for r in jobs.attendance_ingest(spark, root).collect()]


@pytest.fixture(scope="module")
def on_leave(spark, root):
    """Plain version of the leave calendar: {(name, day): events}."""
    out = Counter()
    for e in chain.store(spark, root).events().collect():
        first, last = day_of(e["start"]), day_of(e["end"])
        if (e["categories"] or "").strip(WHITESPACE).lower() != "leaves" or first is None:
            continue
        if last and re.match("[0-9]{8}($|T000000)", e["end"]):
            last -= dt.timedelta(1)
        last = max(first, last or first)
        rule = re.fullmatch("FREQ=WEEKLY;COUNT=([0-9]+)", e["recurrence"] or "")
        names = [p["name"] for p in e["attendee_list"] if p["name"] is not None] or [e["organizer_person"] and e["organizer_person"]["name"]]
        days = {first + dt.timedelta(d + 7 * w) for d in range((last - first).days + 1) for w in range(max(1, int(rule[1]) if rule else 1))}
        out.update((n, d) for n in {up(n) for n in names} - {None} for d in days)
    return out


def test_leave_calendar(spark, root, on_leave):
    got = {(r["employee_name"], r["leave_date"]): r["events"] for r in jobs.leave_calendar(spark, root).collect()}
    assert got == dict(on_leave) and got


def test_leave_at_its_edges(spark):
    """Events made up for the test."""
    people = "ATTENDEE;CN=Ann:mailto:a@x\nATTENDEE;CN= ann :mailto:a@x\n"
    event = lambda *lines: "BEGIN:VEVENT\n" + "\n".join(lines) + "\nEND:VEVENT\n"
    text = event("CATEGORIES: Leaves", "DTSTART;VALUE=DATE:20250106", "DTEND;VALUE=DATE:20250108", "RRULE:FREQ=WEEKLY;COUNT=2", people)
    text += event("CATEGORIES:leaves", "DTSTART:20250107T090000", "DTEND:20250108T000000", "RRULE:FREQ=WEEKLY;COUNT=2;BYDAY=MO", people)
    text += event("CATEGORIES:leaves", "DTSTART:20250120T090000", "DTEND:20250119T090000", "ORGANIZER;CN=Bo:mailto:b@x")
    text += event("CATEGORIES:leaves", "DTSTART:soon", people) + event("CATEGORIES:other", "DTSTART:20250101", people)
    feeds = spark.createDataFrame([("f", dt.datetime(2025, 1, 1), text)], "feed_name string, fetched_at timestamp_ntz, text string")
    from rollcall.operators.leave import leave_calendar

    got = {(r["employee_name"], r["leave_date"].day): r["events"] for r in leave_calendar(calendars.events(feeds)).collect()}
    assert got == {("ANN", 6): 1, ("ANN", 7): 2, ("ANN", 13): 1, ("ANN", 14): 1, ("BO", 20): 1}


def test_identities(spark, root, attended):
    pairs = Counter((up(r["full_name"]), low(r["email"])) for r in attended)
    for e in chain.store(spark, root).events().collect():
        pairs.update((up(p["name"]), low(p["email"])) for p in e["attendee_list"])
    del pairs[None, None]
    names, emails = defaultdict(list), defaultdict(list)
    for s in table(root, "staff"):
        names[up(s["full_name"])].append(s["source_employee_id"])
        emails[low(s["email"])].append(s["source_employee_id"])
    want = Counter()
    for (name, email), n in pairs.items():
        by_name, by_email = names[name] if name else [], emails[email] if email else []
        if len(by_email) == 1:
            found = (by_email[0], "email")
        elif len(by_name) == 1:
            found = (by_name[0], "name")
        else:
            found = (None, "ambiguous" if by_name or by_email else "none")
        want[name, email, *found, n] += 1
    assert tuples(jobs.identity_resolution(spark, root)) == want


def test_absence_cross_check(spark, root, on_leave):
    staff = {s["source_employee_id"]: up(s["full_name"]) for s in table(root, "staff")}
    days, booked = defaultdict(lambda: [0, 0]), Counter()
    for a in table(root, "absences"):
        if a["source_employee_id"] in staff and a["date_day"]:
            days[a["source_employee_id"], a["date_day"]][0] += 1
    for i, name in staff.items():
        for (who, day), n in on_leave.items():
            if who == name:
                days[i, day][1] += n
    for t in table(root, "timesheets"):
        booked[t["source_employee_id"], t["date_day"]] += t["duration_hours"] or 0
    want = Counter((i, d, a, c, booked[i, d], "both" if a and c else "record_only" if a else "calendar_only") for (i, d), (a, c) in days.items())
    assert tuples(jobs.absence_cross_check(spark, root)) == want


def test_gaps_and_unaccounted_days(spark, root, attended, on_leave):
    staff, sheets, charges = table(root, "staff"), table(root, "timesheets"), chain.store(spark, root).charges().collect()
    booked, minutes, away, seen = Counter(), Counter(), Counter(), set()
    ids = {s["source_employee_id"] for s in staff}
    for t in sheets:
        if t["source_employee_id"] in ids and t["date_day"]:
            booked[t["source_employee_id"], t["date_day"].year, week(t["date_day"])] += t["duration_hours"] or 0
    for r in attended:
        if r["date_day"] and low(r["email"]):
            minutes[low(r["email"]), r["date_day"].year, week(r["date_day"])] += r["duration_minutes"]
    for c in charges:
        away[up(c["attendees"]), c["date"].year, week(c["date"])] += c["cents"]
    want = Counter()
    by_id = {s["source_employee_id"]: (low(s["email"]), up(s["full_name"])) for s in staff}
    for (i, y, w), hours in booked.items():
        email, name = by_id[i]
        m, c = minutes[email, y, w] if email else 0, away[name, y, w] if name else 0
        want[i, y, w, hours, m, c / 100, hours > 0 and m == 0 and c <= 0] += 1
    assert tuples(jobs.timesheet_attendance_gaps(spark, root)) == want

    seen = {(t["source_employee_id"], t["date_day"]) for t in sheets if (t["duration_hours"] or 0) > 0}
    seen |= {(a["source_employee_id"], a["date_day"]) for a in table(root, "absences")}
    met = {(low(r["email"]), r["date_day"]) for r in attended}
    start, want = dt.date(2025, 3, 1), Counter()
    days = [d for d in (start + dt.timedelta(n) for n in range(61)) if d.weekday() < 5]
    for i, (email, name) in by_id.items():
        run = []
        for d in [*days, None]:
            if d and not ((i, d) in seen or (email and (email, d) in met) or (name and (name, d) in on_leave)):
                run.append(d)
            elif run:
                want[i, run[0], run[-1], len(run)] += 1
                run = []
    assert tuples(jobs.unaccounted_days(spark, root, start, days[-1])) == want


def test_retention_and_completion(spark, root, attended):
    rows = [r for r in attended if r["course"] is not None and r["date_day"]]
    names, days, mine, minutes = {}, defaultdict(set), defaultdict(set), Counter()
    for r in rows:
        key = course_key(r["course"])
        names[key] = min(names.get(key, r["course"]), r["course"])
        days[key].add(r["date_day"])
        mine[key, r["email"]].add(r["date_day"])
        minutes[key, r["email"]] += r["duration_minutes"] or 0
    want, months, came = Counter(), Counter(), Counter()
    for (key, email), own in mine.items():
        held = sorted(days[key])
        want[names[key], email, len(held), len(own), held.index(min(own)), len(held) - 1 - held.index(max(own)), minutes[key, email]] += 1
        first = min(own)
        for m in {(d.year - first.year) * 12 + d.month - first.month for d in own}:
            came[names[key], first.replace(day=1), m] += 1
    assert tuples(jobs.course_completion(spark, root)) == want
    months = Counter((c, f, m, came[c, f, 0], n) for (c, f, m), n in came.items())
    assert tuples(jobs.course_retention(spark, root)) == months


def test_course_names(spark, root, attended):
    end, current, versions, groups = dt.date(9999, 12, 31), {}, [], defaultdict(set)
    fine = [c for c in table(root, "course_changes") if c["source_course_id"] is not None and course_key(c["course_name"] or "")]
    for c in fine:
        groups[c["source_course_id"], c["as_of"]].add(course_key(c["course_name"]))
    done = set()
    for c in sorted(fine, key=lambda c: c["change_id"]):
        key = (c["source_course_id"], c["as_of"])
        if len(groups[key]) > 1 or key in done:
            continue
        done.add(key)
        now = current.get(key[0])
        if now and (c["as_of"] < now[3] or course_key(now[2]) == course_key(c["course_name"])):
            continue
        if now:
            now[4:] = [c["as_of"], False]
        current[key[0]] = [len(versions) + 1, key[0], c["course_name"], c["as_of"], end, True]
        versions.append(current[key[0]])
    assert tuples(jobs.dim_course_history(spark, root)) == Counter(map(tuple, versions))

    out = defaultdict(lambda: [set(), set(), 0])
    for r in attended:
        d = r["date_day"]
        if d is None:
            continue
        key = None if r["course"] is None else course_key(r["course"])
        near = min(((max((v[3] - d).days, (d - v[4]).days + 1, 0), v[0], v[1]) for v in versions if course_key(v[2]) == key), default=(0, 0, None))
        group = out[near[2], d.year, d.month]
        group[0].add(key)
        group[1].add(r["email"])
        group[2] += r["duration_minutes"]
    want = Counter((i, y, m, current[i][2] if i is not None else None, len(t - {None}), len(p), n) for (i, y, m), (t, p, n) in out.items())
    assert tuples(jobs.renamed_course_attendance(spark, root)) == want


def test_organisations(spark, root):
    staff = {s["source_employee_id"]: s["manager_id"] for s in table(root, "staff")}
    below = defaultdict(set)
    for person in staff:
        at, seen = staff[person], set()
        while at in staff and at not in seen:
            seen.add(at)
            below[at].add(person)
            at = staff[at]
    away = defaultdict(set)
    for a in table(root, "absences"):
        if a["date_day"]:
            away[a["source_employee_id"], a["date_day"].year, a["date_day"].month].add(a["date_day"])
    want = Counter()
    for top, people in below.items():
        people -= {top}
        for y, m in {(y, m) for i, y, m in away if i in people}:
            days = [len(away[i, y, m]) for i in people if (i, y, m) in away]
            want[top, y, m, len(people), len(days), sum(days)] += 1
    assert tuples(jobs.organisation_absences(spark, root)) == want


def test_overlaps(spark, root, attended):
    spans = defaultdict(set)
    for r in attended:
        if r["start_time"] and r["end_time"] and r["end_time"] > r["start_time"]:
            spans[r["email"], r["date_day"]].add((r["source_dataset"], r["start_time"], r["end_time"]))
    want = Counter()
    for key, own in spans.items():
        times = sorted({t for _, a, b in own for t in (a, b)})
        depth = [(len({m for m, a, b in own if a <= t < b}), int((u - t).total_seconds())) for t, u in zip(times, times[1:])]
        want[*key, len({m for m, *_ in own}), sum(s for n, s in depth if n), sum(s for n, s in depth if n > 1), max(n for n, _ in depth)] += 1
    assert tuples(jobs.meeting_overlaps(spark, root)) == want


def test_seeded_employees(spark, root):
    rows = [tuple(r) for r in jobs.seed_employees(spark, root, 1200).orderBy("employee_id").collect()]
    assert rows[6] == (7, "Employee 007", "employee7@example.com", "Finance", "Lead", "Manager 8", "Data")
    assert rows[1199][1:3] == ("Employee 1200", "employee1200@example.com") and len({r[2] for r in rows}) == 1200
    assert jobs.seed_employees(spark, root, 0).count() == 0
