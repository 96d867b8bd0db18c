"""Plain-Python restatements of the parsing and history rules, row by row, for comparison."""

import csv
import datetime as dt
import re

HEADER = ("Name", "First Join", "Last Leave", "In-Meeting Duration", "Email")
END = dt.date(9999, 12, 31)


def fields(line):
    return next(csv.reader([line]), [""]) if line != "" else [""]


def strip(s):
    return s.strip() if s is not None else None


def export_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*(\d{1,2})/(\d{1,2})/(\d{2}),\s+(\d{1,2}):(\d{1,2}):(\d{1,2})\s+([AaPp][Mm])\s*", s)
    if not m:
        return None
    mo, d, yy, h, mi, se, ap = m.groups()
    year = int(yy) + (1900 if int(yy) >= 69 else 2000)
    h = int(h)
    if not 1 <= h <= 12:
        return None
    hour = h % 12 + (12 if ap.upper() == "PM" else 0)
    try:
        return dt.datetime(year, int(mo), int(d), hour, int(mi), int(se))
    except ValueError:
        return None


def minutes(s):
    total = 0
    for t in (s or "").split(" "):
        if re.fullmatch(r"[0-9]+h", t):
            total += int(t[:-1]) * 60
        elif re.fullmatch(r"[0-9]+m", t):
            total += int(t[:-1])
    return total


def bad_duration(s):
    return any(("h" in t or "m" in t) and not re.fullmatch(r"[0-9]+[hm]", t) for t in (s or "").split(" "))


def parse_file(name, text):
    """(attendance rows, reject rows) of one meeting file."""
    lines = [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]
    course = None
    for l in lines:
        if l.strip().startswith("Meeting title"):
            f = fields(l)
            course = f[1].strip() if len(f) > 1 else None
            break
    hdr = None
    for i, l in enumerate(lines):
        fs = [x.strip() for x in fields(l)]
        if all(h in fs for h in HEADER):
            hdr, pos = i, {h: fs.index(h) for h in HEADER}
            break
    if hdr is None:
        return [], [(name, None, None, "no_header")]
    rows, rejects = [], []
    for i in range(hdr + 1, len(lines)):
        l = lines[i]
        if re.match(r"[0-9]+\. ", l):
            break
        f = fields(l)

        def get(h):
            return f[pos[h]] if pos[h] < len(f) else None

        email = (get("Email") or "").strip().lower()
        if email == "":
            continue
        if bad_duration(get("In-Meeting Duration")):
            rejects.append((name, i + 1, l, "bad_duration"))
            continue
        start = export_time(get("First Join"))
        rows.append((get("Name"), email, start.date() if start else None, start, export_time(get("Last Leave")),
                     minutes(get("In-Meeting Duration")), name, course))
    return rows, rejects


UNFOLD = re.compile(r"\r?\n[ \t]")


def parse_feed(text):
    """Events of one feed: dict(uid, start, end, attendees list of names or None, organizer)."""
    text = UNFOLD.sub("", text)
    out = []
    for block in re.findall(r"BEGIN:VEVENT(.*?)END:VEVENT", text, re.S):
        lines = [l.strip() for l in re.split(r"\r?\n|\r", block)]

        def value(prefix, last=True):
            hits = [l for l in lines if l.startswith(prefix)]
            if not hits:
                return None
            l = hits[-1] if last else hits[0]
            return l.split(":", 1)[1] if ":" in l else None

        def person(l):
            m = re.search(r"CN=([^;:]*)", l)
            return m.group(1) if "CN=" in l else None

        att = [person(l) for l in lines if l.startswith("ATTENDEE;")]
        out.append(dict(uid=value("UID", last=False), start=value("DTSTART"), end=value("DTEND"), attendees=att))
    return out


def event_cents(start, end):
    def local(s):
        if s is None or not re.fullmatch(r"\d{8}T\d{6}", s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y%m%dT%H%M%S")
        except ValueError:
            return None

    s, e = local(start), local(end)
    if s is None or e is None:
        return 800
    secs = int((e - s).total_seconds())
    q, r = divmod(abs(secs), 36)
    c = q + (1 if r * 2 >= 36 else 0)
    return c if secs >= 0 else -c


def event_date(start):
    if start is None or not re.fullmatch(r"\d{8}", start[:8]):
        return None
    try:
        return dt.datetime.strptime(start[:8], "%Y%m%d").date()
    except ValueError:
        return None


def history(staff_rows, change_rows, as_of=dt.date(2024, 9, 1)):
    """Versions as (employee_id, email key, start, end) after applying changes one by one."""

    def key(e):
        return None if e is None or e.rstrip(" ").lower().strip() == "" else e.rstrip(" ").lower()

    def norm(v):
        return (v or "").rstrip(" ").lower()

    by_key = {}
    for r in staff_rows:
        k = key(r["email"])
        if k is not None:
            by_key.setdefault(k, set()).add((r["full_name"], r["email"], r["department"], r["grade"]))
    versions = []
    current = {}
    for i, k in enumerate(sorted(k for k, v in by_key.items() if len(v) == 1)):
        name, email, dept, grade = next(iter(by_key[k]))
        versions.append([i + 1, k, as_of, END])
        current[k] = (len(versions) - 1, tuple(norm(x) for x in (name, dept, grade, None, None)), as_of)
    tracked = ("full_name", "department", "grade", "manager", "discipline")
    groups = {}
    for c in change_rows:
        k = key(c["email"])
        if k is not None:
            groups.setdefault((k, c["as_of"]), set()).add(tuple(norm(c[t]) for t in tracked))
    next_id = len(versions) + 1
    opened = []
    for c in sorted(change_rows, key=lambda c: c["change_id"]):
        k = key(c["email"])
        if k is None or len(groups[(k, c["as_of"])]) > 1:
            continue
        cmp = tuple(norm(c[t]) for t in tracked)
        cur = current.get(k)
        if cur is not None and c["as_of"] < cur[2]:
            continue
        if cur is None or cmp != cur[1]:
            if cur is not None:
                versions[cur[0]][3] = c["as_of"]
            versions.append([None, k, c["as_of"], END, c["change_id"]])
            current[k] = (len(versions) - 1, cmp, c["as_of"])
            opened.append(len(versions) - 1)
    for idx in sorted(opened, key=lambda i: versions[i][4]):
        versions[idx][0] = next_id
        next_id += 1
    return sorted((v[0], v[1], v[2], v[3]) for v in versions)


def hierarchy(staff_rows):
    """(id, top, depth, status) by following manager ids one link at a time."""
    mgr = {r["source_employee_id"]: r["manager_id"] for r in staff_rows}
    out = []
    for start in mgr:
        seen, cur, depth = {start}, start, 0
        while True:
            m = mgr[cur]
            if m is None:
                out.append((start, cur, depth, "ok"))
                break
            if m not in mgr:
                out.append((start, cur, depth, "broken"))
                break
            if m in seen:
                out.append((start, None, None, "cycle"))
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return sorted(out, key=repr)


def session(name, landed_at, text):
    """The meeting_sessions row of one file, or None when the file has no participant header."""
    lines = [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]

    def first(prefix):
        for l in lines:
            if l.strip().startswith(prefix):
                return l
        return None

    def second(l):
        if l is None:
            return None
        f = fields(l)
        return f[1] if len(f) > 1 else None

    hdr = None
    for i, l in enumerate(lines):
        fs = [x.strip() for x in fields(l)]
        if all(h in fs for h in HEADER):
            hdr, pos = i, {h: fs.index(h) for h in HEADER}
            break
    if hdr is None:
        return None
    body = []
    for l in lines[hdr + 1:]:
        if re.match(r"[0-9]+\. ", l):
            break
        body.append(l)
    counted = loaded = rejected = 0
    for l in body:
        f = fields(l)
        if any(x != "" for x in f):
            counted += 1
        email = (f[pos["Email"]] if pos["Email"] < len(f) else "") or ""
        if email.strip().lower() == "":
            continue
        dur = f[pos["In-Meeting Duration"]] if pos["In-Meeting Duration"] < len(f) else None
        if bad_duration(dur):
            rejected += 1
        else:
            loaded += 1
    title = second(first("Meeting title"))
    stated = second(first("Attended participants"))
    stated = stated.strip() if stated is not None else None
    count = int(stated) if stated is not None and re.fullmatch(r"[+-]?[0-9]{1,9}", stated) else None
    return (name, landed_at, title.strip() if title is not None else None,
            export_time(second(first("Start time"))), export_time(second(first("End time"))),
            count, counted, loaded, rejected)


def export_events(feed_name, text):
    """Exported event rows and issue rows of one feed."""
    text = UNFOLD.sub("", text)
    rows, issues = [], []
    for block in re.findall(r"BEGIN:VEVENT(.*?)END:VEVENT", text, re.S):
        lines = [l.strip() for l in re.split(r"\r?\n|\r", block)]

        def value(prefix, last=True):
            hits = [l for l in lines if l.startswith(prefix)]
            if not hits:
                return None
            l = hits[-1] if last else hits[0]
            return l.split(":", 1)[1] if ":" in l else None

        def person(l):
            m = re.search(r"CN=([^;:]*)", l)
            return m.group(1) if m else None

        att = [person(l) for l in lines if l.startswith("ATTENDEE;")]
        orgs = [l for l in lines if l.startswith("ORGANIZER;")]
        organizer = "" if not orgs else person(orgs[-1])
        ev = dict(uid=value("UID", last=False), start=value("DTSTART"), end=value("DTEND"),
                  title=value("SUMMARY"), categories=value("CATEGORIES"), description=value("DESCRIPTION"))
        rows.append((feed_name, ev["uid"], ev["start"], ev["end"], ev["title"], ev["categories"],
                     ev["description"], ", ".join(a for a in att if a is not None), organizer))

        def missing(v):
            return v is None or v == ""

        if missing(ev["start"]) or missing(ev["end"]):
            issues.append((feed_name, ev["uid"], "incomplete_times"))
        if missing(ev["title"]):
            issues.append((feed_name, ev["uid"], "no_title"))
        if missing(ev["categories"]):
            issues.append((feed_name, ev["uid"], "no_category"))
        if not att and not orgs:
            issues.append((feed_name, ev["uid"], "no_participants"))
    return rows, issues
