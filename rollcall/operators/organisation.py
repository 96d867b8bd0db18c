"""Whole organisations below each manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import cut_lineage


def people_below(staff: DataFrame) -> DataFrame:
    """(manager, person) for everyone whose chain of managers reaches that manager; nobody is below themselves.

    Each round joins the pairs with themselves, so known chains double in length and a chain of length n
    takes about log2(n) rounds. Members of a loop are all below each other.
    """
    people = staff.select(F.col("source_employee_id").alias("manager"))
    pairs = staff.select(F.col("manager_id").alias("manager"), F.col("source_employee_id").alias("person")).join(people, "manager", "left_semi")
    pairs, known = cut_lineage(pairs.distinct(), "below"), -1
    while (found := pairs.count()) != known:
        further = pairs.select(F.col("manager").alias("_top"), F.col("person").alias("manager")).join(pairs, "manager").select(F.col("_top").alias("manager"), "person")
        pairs, known = cut_lineage(pairs.unionByName(further).distinct(), "below"), found
    return pairs.where("manager <> person")


def organisation_absences(staff: DataFrame, absences: DataFrame) -> DataFrame:
    """Per manager and month, the people below, how many of them were absent and on how many days in all."""
    below = people_below(staff)
    months = absences.where("date_day is not null").groupBy(
        F.col("source_employee_id").alias("person"), F.year("date_day").alias("year"), F.month("date_day").alias("month")
    ).agg(F.countDistinct("date_day").alias("days"))
    size = below.groupBy("manager").agg(F.count("*").alias("people"))
    away = below.join(months, "person").groupBy("manager", "year", "month").agg(
        F.count("*").alias("absent_people"), F.sum("days").alias("absent_days"))
    return away.join(size, "manager").select(
        F.col("manager").alias("source_employee_id"), "year", "month", "people", "absent_people", "absent_days")
