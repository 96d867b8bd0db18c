"""The type-2 fold: change rows applied to each key's current version in change_id order.

Whether a row is backdated depends on which earlier rows opened versions, so the rule is sequential
per key. A key has at most one row a day by then, so its rows fit an array that the calendar bounds,
however many changes arrived; one aggregate expression folds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EVENTS = "array<struct<change_id:bigint,as_of:date,opened:boolean>>"


def _step(state, row):
    """One change row applied to a state (start and _cmp of the current version, events so far)."""
    late = F.coalesce(row["as_of"] < state["start"], F.lit(False))
    opens = ~late & ~row["_cmp"].eqNullSafe(state["_cmp"])
    event = F.array(F.struct(row["change_id"].alias("change_id"), row["as_of"].alias("as_of"), opens.alias("opened")))
    return F.struct(
        F.when(opens, row["as_of"]).otherwise(state["start"]).alias("start"),
        F.when(opens, row["_cmp"]).otherwise(state["_cmp"]).alias("_cmp"),
        F.when(late | opens, F.concat(state["events"], event)).otherwise(state["events"]).alias("events"),
    )


def fold_changes(current: DataFrame, usable: DataFrame) -> DataFrame:
    """Events of folding change rows onto the current versions, key by key.

    current: _key, employee_id, start_date, _cmp (at most one current version per key).
    usable: _key, change_id, as_of, _cmp (at most one row per key and as_of).
    Returns _key, employee_id, change_id, start_date, end_date, status with status
    'open' (change_id, start_date), 'close' (employee_id or change_id, end_date) or
    'backdated' (change_id, start_date).
    """
    rows = usable.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("change_id", "as_of", "_cmp"))).alias("rows"))
    first = current.select("_key", "employee_id", F.col("start_date").alias("start"), "_cmp")
    start = F.struct("start", "_cmp", F.array().cast(_EVENTS).alias("events"))
    folded = rows.join(first, "_key", "left").select("_key", "employee_id", F.aggregate("rows", start, _step)["events"].alias("events"))
    opened = folded.withColumn("opened", F.filter("events", lambda e: e["opened"]))
    none, no_day = F.lit(None).cast("long"), F.lit(None).cast("date")

    def event(employee_id, change_id, start_date, end_date, status):
        return F.struct(employee_id.alias("employee_id"), change_id.alias("change_id"), start_date.alias("start_date"),
                        end_date.alias("end_date"), status.alias("status"))

    told = F.transform("events", lambda e: event(
        none, e["change_id"], e["as_of"], no_day, F.when(e["opened"], F.lit("open")).otherwise(F.lit("backdated"))))
    # Each opened version closes the one before it: an earlier row's, or the one the key came with.
    closed = F.transform("opened", lambda e, i: event(
        F.when(i == 0, F.col("employee_id")), F.when(i > 0, F.get("opened", i - 1)["change_id"]), no_day, e["as_of"], F.lit("close")))
    events = opened.select("_key", F.explode(F.concat(told, closed)).alias("event")).select("_key", "event.*")
    return events.where("status <> 'close' or employee_id is not null or change_id is not null")
