"""The cheapest repair of damaged conversations, turn by turn.

A sound conversation is empty, or holds user and assistant turns in turn, an optional system turn before
them. Turns without text, repeats of an earlier turn, turns that break off and roles out of order are
faults. Turns are kept (K), given the role user or assistant (R), deleted (D, a must for blank and repeated
ones), and empty turns are inserted (I); COSTS has the prices. Of all cheapest repairs, the one whose
letters come first in ASCII order is taken.

The costs of the best way on from each state run backwards through a conversation. Conversations are cut
into blocks of turns that are solved at once, each from a guess of the costs that the next block hands
over. Blocks whose guess was wrong by more than a constant run again until none is left; nearly always
this ends after one or two runs, as costs soon forget where they began. States are then handed forwards
in the same way to trace the edits. So a conversation of any length is spread over many tasks.

Turns go by number, null first, ties by role and text. A null text is blank, a null role fits nowhere. Rows
without a conversation id are one conversation. Repeated rows are repeated turns. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.keys import assign_keys
from rollcall.session import cut_lineage

BLOCK_TURNS = 4096
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
BROKEN_OFF = 5  # for a turn that breaks off and isn't deleted
SPACE = " \t\n\x0b\x0c\r"
OTHER, SYSTEM, USER, ASSISTANT = range(4)  # first letters of roles; also states, by the last turn written: OTHER is none yet
FAULTS = ["none", "blank", "duplicate", "truncated"]
OPENS = 16  # added to the code of a conversation's first turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {OTHER: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
END = (0, 10, 5, 0)  # costs to end a conversation in each state: nothing, or the missing turns


@lru_cache(None)
def options(code: int, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of each edit of a turn, given the costs after it."""
    fault, role = FAULTS[code // 4], code % 4
    found = [(COSTS["D"] + after[state], "D", state)]
    if fault in ("none", "truncated"):
        extra, wanted = BROKEN_OFF * (fault == "truncated"), FOLLOWS[state]
        if role == wanted or (role == SYSTEM and state == OTHER):
            found.append((COSTS["K"] + extra + after[role], "K", role))
        found.append((COSTS["R"] + extra + after[wanted], "R", wanted))
    return found


@lru_cache(None)
def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, turns inserted in front of it included."""
    turn = [min(options(code, after, state))[0] for state in range(4)]
    for _ in range(3):
        turn = [min(turn[state], COSTS["I"] + turn[FOLLOWS[state]]) for state in range(4)]
    return tuple(turn)


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs without what they have in common."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def edits(code: int, after: tuple[int, ...], state: int, ends: bool) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The first of the cheapest edits at a turn (letter and new role), and the state after them."""
    costs, steps = before(code, after), []
    while True:
        here = [(letter, then) for cost, letter, then in options(code, after, state) if cost == costs[state]]
        if costs[state] == COSTS["I"] + costs[FOLLOWS[state]]:
            here.append(("I", FOLLOWS[state]))
        letter, state = min(here)
        steps.append((letter, NAMES[state] if letter in "RI" else None))
        if letter != "I":
            break
    while ends and END[state]:
        state = FOLLOWS[state]
        steps.append(("I", NAMES[state]))
    return tuple(steps), state


def vectors(codes: list[int], came: list[int], more: bool) -> tuple[list[tuple[int, ...]], list[int]]:
    """Costs after each turn, and those before the first turn, which the block hands backwards."""
    after, now = [], tuple(came) if more else END
    for code in reversed(codes):
        after.append(now)
        first = level(before(code % OPENS, now))
        now = END if code >= OPENS else first
    return after[::-1], list(first)


def trace(codes: list[int], after: list[tuple[int, ...]], came: list[int], more: bool) -> Iterator[tuple[tuple, bool, list[int]]]:
    """For each turn its edits, whether its role may not follow the one before, and what the block hands forwards."""
    state, last = came
    for i, code in enumerate(codes):
        role = code % 4
        if code >= OPENS:
            state, illegal = OTHER, False
        else:
            illegal = (last, role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        ends = codes[i + 1] >= OPENS if i + 1 < len(codes) else not more
        steps, state = edits(code % OPENS, after[i], state, ends)
        last = role
        yield steps, illegal, [state, last]


def relay(blocks: DataFrame, work: Callable[[dict], list[int]], guess: list[int], forwards: bool) -> DataFrame:
    """(block, came): what each block gets from its neighbour, once all blocks have worked from the right values.

    `work` maps a block and the value that came to the value it hands on. Blocks start from a guess and
    work again as long as their neighbour hands on something else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            sent = [work(row) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["block"], pa.array([r["came"] for r in rows], pa.list_(pa.int32())), pa.array(sent, pa.list_(pa.int32()))], ["block", "came", "sent"])

    schema, tied = "block long, came array<int>, sent array<int>", "earlier" if forwards else "more"
    state = cut_lineage(blocks.withColumn("came", F.lit(guess).cast("array<int>")).mapInArrow(run, schema), "relay")
    while True:
        news = state.select((F.col("block") + (1 if forwards else -1)).alias("block"), F.col("sent").alias("news"))
        wrong = blocks.where(tied).select("block").join(state, "block").join(news, "block").where("came <> news").select("block", "news")
        again = cut_lineage(blocks.join(wrong, "block").withColumnRenamed("news", "came").mapInArrow(run, schema), "relay")
        if again.isEmpty():
            return state.select("block", "came")
        state = cut_lineage(state.join(again.select("block"), "block", "left_anti").unionByName(again), "relay")


def turn_code(initial: Column, blank: Column, repeated: Column, whole: Column) -> Column:
    """First letter of the role and first fault of a turn in one number."""
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    return role + 4 * F.when(blank, 1).when(repeated, 2).when(~whole, 3).otherwise(0)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All edits in order: (conversation, at, step, edit, role, text, fault, illegal, cost).

    `at` numbers the turns of all conversations and `step` the edits at one turn. `role` and `text` are
    those after the edit. `fault` and `illegal` (a role that may not follow the one before) tell about the
    given turn; inserted ones have neither.
    """
    said = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    said = assign_keys(said, ["conv", "turn", "role", "text"], "at", start=0)
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    slim = cut_lineage(said.select(
        "conv", "at", F.substring("role", 1, 1).alias("initial"), (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("whole"),
        F.unhex(F.md5(F.to_json(F.struct("role", "text")))).alias("content")), "turns")
    first = slim.groupBy("conv", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    coded = slim.join(first, "at", "left").select(
        "conv", "at", turn_code(F.col("initial"), F.col("blank"), F.col("first").isNull(), F.col("whole")).alias("code"))

    blocks = coded.groupBy(F.floor(F.col("at") / block_turns).alias("block")).agg(F.sort_array(F.collect_list(F.struct("at", "conv", "code"))).alias("turns"))
    blocks = cut_lineage(blocks, "blocks")
    edge = lambda shift, at, name: blocks.select((F.col("block") + shift).alias("block"), F.struct(F.element_at("turns", at)["conv"].alias("conv")).alias(name))
    blocks = blocks.join(edge(1, -1, "left"), "block", "left").join(edge(-1, 1, "right"), "block", "left")
    same = lambda side, at: F.col(side).isNotNull() & F.element_at("turns", at)["conv"].eqNullSafe(F.col(side)["conv"])
    blocks = blocks.withColumns({"earlier": same("left", 1), "more": same("right", -1)})
    opens = lambda t, i: F.when(i == 0, ~F.col("earlier")).otherwise(~t["conv"].eqNullSafe(F.get("turns", i - 1)["conv"]))
    blocks = cut_lineage(blocks.select(
        "block", "earlier", "more", F.col("turns")[0]["at"].alias("start"), F.transform("turns", lambda t, i: t["code"] + OPENS * opens(t, i).cast("int")).alias("codes")), "blocks")

    costs = relay(blocks, lambda b: vectors(b["codes"], b["came"], b["more"])[1], list(END), forwards=False)
    blocks = cut_lineage(blocks.join(costs.withColumnRenamed("came", "costs"), "block"), "blocks")

    def traced(b: dict) -> list[tuple[tuple, bool, list[int]]]:
        return list(trace(b["codes"], vectors(b["codes"], b["costs"], b["more"])[0], b["came"], b["more"]))

    states = relay(blocks, lambda b: traced(b)[-1][2], [ASSISTANT, ASSISTANT], forwards=True)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                out = [(b["start"] + i, FAULTS[b["codes"][i] % OPENS // 4], illegal and letter != "I", step, letter, new)
                       for i, (steps, illegal, _) in enumerate(traced(b)) for step, (letter, new) in enumerate(steps)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["at", "fault", "illegal", "step", "edit", "new"]).cast(kinds)

    kinds = pa.schema([("at", pa.int64()), ("fault", pa.string()), ("illegal", pa.bool_()), ("step", pa.int32()), ("edit", pa.string()), ("new", pa.string())])
    found = blocks.join(states, "block").mapInArrow(written, "at long, fault string, illegal boolean, step int, edit string, new string")
    inserted = F.col("edit") == "I"
    price = sum((F.when(F.col("edit") == letter, cost).otherwise(0) for letter, cost in COSTS.items()), F.lit(0))
    broken = F.when((F.col("fault") == "truncated") & F.col("edit").isin("K", "R"), BROKEN_OFF).otherwise(0)
    return found.join(said, "at").select(
        F.col("conv").alias(conversation), "at", "step", "edit", F.coalesce("new", "role").alias("role"),
        F.when(inserted, F.lit("")).otherwise(F.col("text")).alias("text"),
        F.when(~inserted, F.col("fault")).alias("fault"), "illegal", (price + broken).cast("long").alias("cost"))


def report(edited: DataFrame, conversation: str = "conv_id", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation: counts of its faults, the cost of its repair and the letters of all edits in order."""
    counts = {name: F.count_if(F.col("fault") == name) for name in FAULTS[1:]} | {"illegal": F.count_if("illegal"), "cost": F.sum("cost")}
    parts = edited.groupBy(conversation, F.floor(F.col("at") / block_turns).alias("part")).agg(
        *[c.alias(name) for name, c in counts.items()], F.sort_array(F.collect_list(F.struct("at", "step", "edit"))).alias("steps"))
    parts = parts.withColumn("steps", F.array_join("steps.edit", ""))
    return parts.groupBy(conversation).agg(
        *[F.sum(name).alias(name) for name in counts], F.array_join(F.sort_array(F.collect_list(F.struct("part", "steps")))["steps"], "").alias("audit"))
