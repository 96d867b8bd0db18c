"""Calendar events to absent hours per person and date.

Each event charges its full hours to every attendee on the event's start date. The
absence list is dense: every person charged anywhere gets a row for every date on
which anyone was charged, zero where they were not. The grid is built per person
from a bounded per-person map (at most one entry per calendar date) exploded over the
broadcast list of dates, so neither a hot person nor the grid itself is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.hours import from_cents, seconds_to_cents
from rollcall.functions.plan import attach_row
from rollcall.session import cut_lineage

# Hours charged when an event has no exact local start and end (all-day, UTC, missing).
DEFAULT_EVENT_HOURS = 8

_LOCAL_TIME = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$"


def _local_time(s: Column) -> Column:
    """yyyyMMddTHHmmss with nothing after, as a zone-free timestamp; otherwise NULL."""

    def part(i: int) -> Column:
        return F.regexp_extract(s, _LOCAL_TIME, i).cast("int")

    return F.when(
        s.rlike(_LOCAL_TIME),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def event_date(start: Column) -> Column:
    """The first 8 characters of start read as yyyyMMdd; NULL when unreadable."""
    head = start.substr(1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def event_cents(start: Column, end: Column, default_hours: int = DEFAULT_EVENT_HOURS) -> Column:
    """Event length in hundredths of an hour, rounded half away from zero.

    Both ends must be exact local date-times; anything else counts default_hours.
    Results may be negative or exceed a day.
    """
    s, e = _local_time(start), _local_time(end)
    seconds = F.timestamp_diff("SECOND", s, e)
    return F.when(s.isNotNull() & e.isNotNull(), seconds_to_cents(seconds)).otherwise(
        F.lit(default_hours * 100).cast("long")
    )


def attendee_charges(events: DataFrame, default_hours: int = DEFAULT_EVENT_HOURS) -> DataFrame:
    """One row per event and named attendee line, charged the event's full hours.

    Columns: feed_name, uid, position (1-based place among the event's attendee lines),
    attendees (the name), date, cents (hundredths of an hour). Events without a
    readable date or without named attendees give no rows; organizers are not charged.
    """
    ev = events.select(
        "feed_name",
        "uid",
        event_date(F.col("start")).alias("date"),
        event_cents(F.col("start"), F.col("end"), default_hours).alias("cents"),
        "attendee_list",
    ).where(F.col("date").isNotNull())
    ex = ev.select(
        "feed_name", "uid", "date", "cents", F.posexplode("attendee_list").alias("pos", "person")
    )
    return ex.where(F.col("person.name").isNotNull()).select(
        "feed_name",
        "uid",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("person.name").alias("attendees"),
        "date",
        "cents",
    )


def attendee_hours(charges: DataFrame) -> DataFrame:
    """The charges with hours as doubles, before the dense grid is built."""
    return charges.select(
        "feed_name", "uid", "position", "attendees", "date", from_cents(F.col("cents")).alias("absent_hours")
    )


def person_day_cents(charges: DataFrame) -> DataFrame:
    """Sum of charges per person and date (map-side combined before the shuffle)."""
    return charges.groupBy("attendees", "date").agg(F.sum("cents").alias("cents"))


def person_maps(cells: DataFrame) -> DataFrame:
    """One row per person with a map date -> hundredths; at most one entry per date."""
    return cells.groupBy("attendees").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "cents"))).alias("by_date")
    )


def grid_dates(cells: DataFrame) -> DataFrame:
    """One row holding the sorted distinct charged dates.

    Dates are read from eight digits, so there are at most 3.65 million of them (15 MB),
    however many events or people there are; that bounds what is broadcast.
    """
    return cells.select("date").distinct().agg(F.sort_array(F.collect_list("date")).alias("dates"))


def absence_list(charges: DataFrame) -> DataFrame:
    """Dense (attendees, date, absent_hours): every charged person on every charged date.

    Each person's row carries its date -> hours map and the broadcast list of dates and
    is exploded over the list, so the grid is generated where the person's row lives.
    """
    cells = cut_lineage(person_day_cents(charges), "absence-cells")
    per_person = attach_row(person_maps(cells), grid_dates(cells))
    grid = per_person.select("attendees", "by_date", F.explode("dates").alias("date"))
    return grid.select(
        "attendees",
        "date",
        from_cents(F.coalesce(F.element_at("by_date", F.col("date")), F.lit(0))).alias("absent_hours"),
    )


def absence_matrix(charges: DataFrame) -> DataFrame:
    """Person by date matrix: one double column per charged date, ascending, zeros kept.

    The column names are data (ISO dates), so the date list is read once on the
    driver; the calendar bounds it.
    """
    cells = person_day_cents(charges)
    dates = [r[0] for r in cells.select("date").distinct().orderBy("date").collect()]
    maps = person_maps(cells)
    return maps.select(
        "attendees",
        *[
            from_cents(F.coalesce(F.element_at("by_date", F.lit(d)), F.lit(0))).alias(d.isoformat())
            for d in dates
        ],
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Wide matrix back to (attendees, date, absent_hours), zeros kept."""
    date_cols = [c for c in matrix.columns if c != "attendees"]
    if not date_cols:
        return matrix.select("attendees", F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias(
            "absent_hours")).where(F.lit(False))
    long = matrix.unpivot("attendees", date_cols, "date", "absent_hours")
    return long.select("attendees", F.to_date("date").alias("date"), F.col("absent_hours").cast("double"))
