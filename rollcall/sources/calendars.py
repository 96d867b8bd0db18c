"""iCalendar feeds to events.

A landed feed is one row (feed_name, fetched_at, text). Folded lines are joined, the
text is cut into VEVENT blocks and each block becomes one event row with its
properties, an ordered attendee array and the last organizer. Everything runs on the
feed's own row until the blocks are exploded; the only shuffle is the removal of
feeds landed twice, which also spreads the parsing over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.plan import fence
from rollcall.functions.text import strip

_EVENT = r"(?s)BEGIN:VEVENT(.*?)END:VEVENT"
_FOLD = r"\r?\n[ \t]"
_LINE_BREAK = r"\r?\n|\r"

EVENT_COLUMNS = ("feed_name", "uid", "start", "end", "title", "categories", "description", "attendees", "organizer")

def distinct_feeds(feeds: DataFrame, partitions: int | None = None) -> DataFrame:
    """Drop feed rows that repeat another row exactly, hash-partitioned by feed name."""
    n = partitions or int(feeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return feeds.repartition(n, "feed_name").dropDuplicates()


def _value_after_first_colon(line: Column) -> Column:
    """Text after the first colon; NULL when the line has none."""
    pos = F.instr(line, ":")
    return F.when(pos > 0, line.substr(pos + 1, F.lit(1 << 30)))


def _last(lines: Column, prefix: str) -> Column:
    return F.try_element_at(F.filter(lines, lambda l: l.startswith(prefix)), F.lit(-1))


def _first(lines: Column, prefix: str) -> Column:
    return F.try_element_at(F.filter(lines, lambda l: l.startswith(prefix)), F.lit(1))


def _person(line: Column) -> Column:
    """Name after 'CN=' up to the next ';' or ':' (quotes kept), and the mailto address."""
    name = F.when(F.instr(line, "CN=") > 0, F.regexp_extract(line, r"CN=([^;:]*)", 1))
    email = F.when(
        F.instr(F.lower(line), "mailto:") > 0, strip(F.regexp_extract(line, r"(?i)mailto:(.*)$", 1))
    )
    return F.struct(name.alias("name"), email.alias("email"))


def event_blocks(feeds: DataFrame) -> DataFrame:
    """One row per VEVENT block: feed_name, fetched_at, event_no (1-based) and its trimmed lines."""
    unfolded = distinct_feeds(feeds).select(
        "feed_name", "fetched_at", F.regexp_replace("text", _FOLD, "").alias("text")
    )
    blocks = unfolded.select(
        "feed_name",
        "fetched_at",
        F.posexplode(F.regexp_extract_all("text", F.lit(_EVENT), 1)).alias("pos", "block"),
    )
    return blocks.select(
        "feed_name",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("event_no"),
        F.transform(F.split("block", _LINE_BREAK, -1), strip).alias("lines"),
    )


def parse_events(blocks: DataFrame) -> DataFrame:
    """Event properties from block lines.

    start, end, title, categories and description come from the last line starting
    with the property name (nested blocks count too), taking the text after the first
    colon. attendees keeps every 'ATTENDEE;' line in order, repeats included; the
    organizer is the last 'ORGANIZER;' line. Escapes are not decoded and recurrence
    rules are not expanded.
    """
    lines = F.col("lines")
    return blocks.select(
        "feed_name",
        "fetched_at",
        "event_no",
        _value_after_first_colon(_first(lines, "UID")).alias("uid"),
        _value_after_first_colon(_last(lines, "DTSTART")).alias("start"),
        _value_after_first_colon(_last(lines, "DTEND")).alias("end"),
        _value_after_first_colon(_last(lines, "SUMMARY")).alias("title"),
        _value_after_first_colon(_last(lines, "CATEGORIES")).alias("categories"),
        _value_after_first_colon(_last(lines, "DESCRIPTION")).alias("description"),
        _value_after_first_colon(_last(lines, "RRULE:")).alias("recurrence"),
        F.transform(F.filter(lines, lambda l: l.startswith("ATTENDEE;")), _person).alias("attendee_list"),
        F.when(
            F.exists(lines, lambda l: l.startswith("ORGANIZER;")), _person(_last(lines, "ORGANIZER;"))
        ).alias("organizer_person"),
    )


def events(feeds: DataFrame) -> DataFrame:
    """Parsed events with people as structs (attendee_list, organizer_person)."""
    return fence(parse_events(event_blocks(feeds)))


def flatten_events(ev: DataFrame) -> DataFrame:
    """The exported event table: people reduced to names, '' when absent."""
    names = F.filter(F.transform("attendee_list", lambda p: p["name"]), lambda n: n.isNotNull())
    return ev.select(
        "feed_name",
        "uid",
        "start",
        "end",
        "title",
        "categories",
        "description",
        F.array_join(names, ", ").alias("attendees"),
        F.when(F.col("organizer_person").isNull(), F.lit("")).otherwise(F.col("organizer_person.name")).alias(
            "organizer"
        ),
    )


def event_issues(ev: DataFrame) -> DataFrame:
    """One row per event and completeness issue; events are not removed anywhere."""

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    issues = F.array_compact(
        F.array(
            F.when(missing("start") | missing("end"), F.lit("incomplete_times")),
            F.when(missing("title"), F.lit("no_title")),
            F.when(missing("categories"), F.lit("no_category")),
            F.when((F.size("attendee_list") == 0) & F.col("organizer_person").isNull(), F.lit("no_participants")),
        )
    )
    return ev.select("feed_name", "uid", F.explode(issues).alias("issue"))
