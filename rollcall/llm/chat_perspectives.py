"""Render a conversation once for each participant, who speaks as the assistant.

In a participant's view their own turns have the role `assistant` and are trained on; the other
participants are users under their names. System turns stay system turns and belong to nobody.
Each view has its messages, the text they render to, and the character spans to train on.

A long conversation comes in parts of consecutive turn numbers, so no row or task holds an unbounded
one; joined in order, the parts give the whole dialogue. Turns go by number (null first), ties by
speaker and text; repeated turns stay. A null speaker is the participant `unknown`, a null text is
empty. A conversation with system turns alone has no participant and thus no view.

Only the renderer opens and closes messages. A mark inside a text or name gets a space (`< |im_end|>`), and
white space inside a name becomes `_`, so nobody can write a turn for someone else. `messages` keep both as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def plain(text: Column) -> Column:
    """The text with its message marks broken, so that they are read as text."""
    return F.regexp_replace(text, r"<(?=\|im_(start|end)\|>)", "< ")


def header(role: Column, name: Column) -> Column:
    """Opening line of a message; named speakers carry their name."""
    return F.concat(F.lit(OPEN), role, F.when(name.isNull(), F.lit("")).otherwise(F.concat(F.lit(" name="), plain(F.regexp_replace(name, r"\s+", "_")))), F.lit("\n"))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", system: str = "system", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conversation, part, participant, messages, rendered, train_spans), one row per part and participant."""
    said = turns.select(
        F.col(conversation).alias("_conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("content"),
        F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(0)).cast("long").alias("part"),
    )
    people = (
        said.where(F.col("speaker") != system).groupBy(F.col("_conv").alias("_of")).agg(F.sort_array(F.collect_set("speaker")).alias("people"))
    )
    parts = said.groupBy("_conv", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "content"))).alias("said"))
    views = parts.join(people, F.col("_conv").eqNullSafe(F.col("_of"))).select("_conv", "part", "said", F.explode("people").alias("participant"))

    def message(t: Column) -> Column:
        own, others = t["speaker"] == F.col("participant"), t["speaker"] != system
        role = F.when(own, F.lit("assistant")).when(others, F.lit("user")).otherwise(F.lit("system"))
        name = F.when(~own & others, t["speaker"])
        return F.struct(role.alias("role"), name.alias("name"), t["content"].alias("content"), own.alias("train"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(header(m["role"], m["name"]))
        end = start + F.length(plain(m["content"])) + len(CLOSE)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["train"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    views = views.withColumn("messages", F.transform("said", message))
    rendered = F.transform("messages", lambda m: F.concat(header(m["role"], m["name"]), plain(m["content"]), F.lit(CLOSE)))
    return views.select(
        F.col("_conv").alias(conversation), "part", "participant", "messages",
        F.array_join(rendered, "").alias("rendered"),
        F.aggregate("messages", empty, step, lambda s: s["spans"]).alias("train_spans"),
    )
