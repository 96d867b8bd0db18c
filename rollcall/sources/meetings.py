"""Meeting-export files to attendance rows.

A meeting export is one CSV file: a short key/value preamble (title, participant count,
start, end, ...), a header line and one line per participant. Each landed file is one
row (file_name, landed_at, text). All parsing happens on the file's own row with
higher-order array functions, so a file never leaves its task until its participants
are exploded, and no step needs a shuffle except the removal of files landed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.plan import fence
from rollcall.functions.text import csv_fields, field, strip

# Columns a line must carry, after trimming, to count as the participant header.
HEADER_NAMES = ("Name", "First Join", "Last Leave", "In-Meeting Duration", "Email")

ATTENDANCE_COLUMNS = (
    "full_name", "email", "date_day", "start_time", "end_time", "duration_minutes",
    "source_dataset", "course", "load_timestamp",
)

# A numbered section line ("2. Participants", "3. In-Meeting activities") ends the table.
_SECTION = r"^[0-9]+\. "
# Export time stamps: M/d/yy, h:mm:ss AM/PM (either case).
_US_TIME = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2}),\s+(\d{1,2}):(\d{1,2}):(\d{1,2})\s+([AaPp][Mm])\s*$"


def distinct_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Drop rows that repeat another row exactly (the same file landed twice).

    The rows are hash-partitioned by file name with an explicit partition count, so
    the CPU-heavy parsing that follows is spread over the cluster instead of being
    coalesced into a few tasks because the compressed input looked small.
    """
    n = partitions or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "file_name").dropDuplicates()


def export_time(text: Column) -> Column:
    """Parse an export time stamp into a zone-free timestamp, NULL when unreadable.

    Two-digit years 69-99 mean 19xx and 00-68 mean 20xx.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _US_TIME, i)

    ok = text.rlike(_US_TIME)
    yy = part(3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    h12 = part(4).cast("int")
    pm = F.upper(part(7)) == "PM"
    hour = F.when((h12 < 1) | (h12 > 12), F.lit(None)).otherwise((h12 % 12) + F.when(pm, 12).otherwise(0))
    ts = F.try_make_timestamp_ntz(
        year, part(1).cast("int"), part(2).cast("int"), hour, part(5).cast("int"), part(6).cast("int")
    )
    return F.when(ok, ts)


# Whole hours or minutes.
_WHOLE = r"^([0-9]+)"
_MOST_MINUTES = 2**31 - 1


def _token_minutes(token: Column) -> Column:
    """Minutes of one 'Nh' or 'Nm' token: 0 for other tokens, NULL for a number that fits no duration."""
    number = F.regexp_extract(token, _WHOLE, 1).try_cast("long")
    number = F.when(number <= _MOST_MINUTES, number)
    return F.when(token.rlike(_WHOLE + "h$"), number * 60).when(token.rlike(_WHOLE + "m$"), number).otherwise(0)


def _total_minutes(text: Column) -> Column:
    return F.aggregate(F.split(F.coalesce(text, F.lit("")), " "), F.lit(0).cast("long"), lambda total, t: total + _token_minutes(t))


def duration_minutes(text: Column) -> Column:
    """Sum of space-separated 'Nh' (N hours) and 'Nm' (N minutes) tokens; seconds and others count 0."""
    return F.coalesce(_total_minutes(text).try_cast("int"), F.lit(0))


def bad_duration(text: Column) -> Column:
    """True when a token mentions hours or minutes but is not a whole number and that letter, or the sum fits no integer."""
    tokens = F.split(F.coalesce(text, F.lit("")), " ")
    return F.exists(tokens, lambda t: t.rlike("[hm]") & ~t.rlike(_WHOLE + "[hm]$")) | _total_minutes(text).try_cast("int").isNull()


def _lines(text: Column) -> Column:
    """LF-separated lines with a trailing CR removed (CRLF files)."""
    return F.transform(F.split(text, "\n", -1), lambda l: F.regexp_replace(l, "\r$", ""))


def _first_line(lines: Column, prefix: str) -> Column:
    """First line that starts with prefix once surrounding white space is removed."""
    return F.try_element_at(
        F.filter(lines, lambda l: l.contains(prefix) & strip(l).startswith(prefix)), F.lit(1)
    )


def _is_header(line: Column) -> Column:
    quick = F.lit(True)
    for name in HEADER_NAMES:
        quick = quick & line.contains(name)
    fields = F.transform(csv_fields(line), strip)
    exact = F.lit(True)
    for name in HEADER_NAMES:
        exact = exact & F.array_contains(fields, F.lit(name))
    return quick & exact


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: course, header position, column positions and participant records.

    Output columns: file_name, landed_at, course, has_header, header_line (1-based),
    pos_* (1-based field positions), participants (array of struct(line, fields)) and
    the raw preamble lines for start, end and participant count.
    """
    f = files.select("file_name", "landed_at", _lines(F.col("text")).alias("lines"))
    hdr = F.array_position(F.transform(F.col("lines"), _is_header), True).cast("int")
    sections = F.transform(F.col("lines"), lambda l: l.rlike(_SECTION))
    f = fence(
        f.select(
            "file_name",
            "landed_at",
            "lines",
            sections.alias("sections"),
            hdr.alias("header_line"),
            _first_line(F.col("lines"), "Meeting title").alias("title_line"),
            _first_line(F.col("lines"), "Start time").alias("start_line"),
            _first_line(F.col("lines"), "End time").alias("end_line"),
            _first_line(F.col("lines"), "Attended participants").alias("count_line"),
        )
    )
    n = F.size("lines")
    # The first numbered section line after the header closes the participant table.
    after = F.array_position(F.slice("sections", F.col("header_line") + 1, n + 1), True).cast("int")
    end = F.when(after > 0, F.col("header_line") + after).otherwise(n + 1)
    header_fields = F.transform(csv_fields(F.element_at("lines", F.greatest(F.col("header_line"), F.lit(1)))), strip)
    f = fence(
        f.select(
            "file_name",
            "landed_at",
            "lines",
            strip(field(csv_fields(F.col("title_line")), 2)).alias("course"),
            (F.col("header_line") > 0).alias("has_header"),
            "header_line",
            end.alias("end_line_no"),
            *[
                F.array_position(header_fields, F.lit(n)).cast("int").alias(p)
                for n, p in zip(HEADER_NAMES, ("pos_name", "pos_join", "pos_leave", "pos_duration", "pos_email"))
            ],
            "start_line",
            "end_line",
            "count_line",
        )
    )
    body = F.slice(
        "lines", F.col("header_line") + 1, F.greatest(F.col("end_line_no") - F.col("header_line") - 1, F.lit(0))
    )
    records = F.transform(body, lambda l: F.struct(l.alias("line"), csv_fields(l).alias("fields")))
    return f.select(
        "file_name",
        "landed_at",
        "course",
        "has_header",
        "header_line",
        "pos_name",
        "pos_join",
        "pos_leave",
        "pos_duration",
        "pos_email",
        F.when(F.col("has_header"), records).alias("participants"),
        "start_line",
        "end_line",
        "count_line",
    )


def _participant(fields: Column) -> dict[str, Column]:
    """Values of one participant record, picked by the header's positions."""
    email = F.lower(strip(field(fields, F.col("pos_email"))))
    dur = field(fields, F.col("pos_duration"))
    return {
        "full_name": field(fields, F.col("pos_name")),
        "email": email,
        "join": field(fields, F.col("pos_join")),
        "leave": field(fields, F.col("pos_leave")),
        "duration": dur,
        "has_email": email.isNotNull() & (email != ""),
        "bad_duration": bad_duration(dur),
        "blank": ~F.exists(fields, lambda x: x != ""),
    }


def records(files: DataFrame) -> DataFrame:
    """Each participant line with an email, and one row for each file without a header.

    `reason` says why a row cannot be loaded (no_header, bad_duration) and is NULL for the others.
    """
    rows = parse_files(distinct_files(files)).select(
        "file_name", "course", "has_header", "header_line", "pos_name", "pos_join", "pos_leave", "pos_duration",
        "pos_email", F.posexplode_outer("participants").alias("idx", "rec"),
    )
    p = _participant(F.col("rec.fields"))
    reason = F.when(~F.col("has_header"), F.lit("no_header")).when(p["bad_duration"], F.lit("bad_duration"))
    return rows.where(~F.col("has_header") | p["has_email"]).select(
        "file_name",
        "course",
        F.when(F.col("has_header"), F.col("header_line") + F.col("idx") + 1).cast("int").alias("line_no"),
        F.when(reason.isNotNull(), F.col("rec.line")).alias("line"),
        reason.alias("reason"),
        *[p[k].alias(k) for k in ("full_name", "email", "join", "leave", "duration")],
    )


def loadable(rows: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Attendance rows from `records`."""
    start = export_time(F.col("join"))
    return rows.where("reason is null").select(
        F.col("full_name"),
        F.col("email"),
        F.to_date(start).alias("date_day"),
        start.alias("start_time"),
        export_time(F.col("leave")).alias("end_time"),
        duration_minutes(F.col("duration")).alias("duration_minutes"),
        F.col("file_name").alias("source_dataset"),
        F.col("course"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("load_timestamp"),
    )


def rejected(rows: DataFrame) -> DataFrame:
    """Files and lines from `records` that cannot be loaded, with the reason."""
    return rows.where("reason is not null").select("file_name", "line_no", "line", "reason")


def attendance(files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Attendance rows of every loadable participant with an email (rejects left out)."""
    return loadable(records(files), loaded_at)


def rejects(files: DataFrame) -> DataFrame:
    """Files without a participant header and participant lines with an unreadable duration."""
    return rejected(records(files))


def sessions(files: DataFrame) -> DataFrame:
    """One row per loadable file: course, schedule, stated count and loaded/rejected counts.

    The counts are folded over the file's own participant array, so no join or
    shuffle is needed to attach them.
    """
    parsed = fence(parse_files(distinct_files(files)).where("has_header"))

    def count(pred) -> Column:
        return F.size(F.filter("participants", lambda r: pred(_participant(r["fields"])))).cast("int")

    stated = strip(field(csv_fields(F.col("count_line")), 2))
    return parsed.select(
        "file_name",
        "landed_at",
        "course",
        export_time(field(csv_fields(F.col("start_line")), 2)).alias("meeting_start"),
        export_time(field(csv_fields(F.col("end_line")), 2)).alias("meeting_end"),
        F.when(stated.rlike(r"^[+-]?[0-9]+$"), stated.try_cast("int")).alias("stated_participants"),
        count(lambda p: ~p["blank"]).alias("participant_lines"),
        count(lambda p: p["has_email"] & ~p["bad_duration"]).alias("loaded_rows"),
        count(lambda p: p["has_email"] & p["bad_duration"]).alias("rejected_rows"),
    )
