"""Repairs against a search over all edits. All turns are made up for the tests."""

import random
import re

import pytest

from rollcall.llm import conversation_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at string"


def plain(turns):
    """Cheapest (cost, letters) and the roles and texts they give, by trying every edit."""
    seen, faults, states = set(), [], {"": (0, "", ())}

    def inserted(states):
        for _ in range(3):
            for done, (cost, letters, kept) in list(states.items()):
                for role in ("user", "assistant"):
                    keep(states, done, role[0], cost + 5, letters + "I", (*kept, (role, "")))
        return states

    def keep(states, done, initial, cost, letters, kept):
        shown = done + initial
        if re.fullmatch("(s?(ua)*u?)?", shown):
            short = shown if len(shown) < 3 else shown[:1].replace("u", "") + ("ua" if shown[-1] == "a" else "uau")  # same future
            states[short] = min(states.get(short, (10**9, "", ())), (cost, letters, kept))

    for _, role, text in turns:
        bare = (text or "").rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        after = {}
        for done, (cost, letters, kept) in inserted(states).items():
            keep(after, done, "", cost + 2, letters + "D", kept)
            if fault in (None, "truncated"):
                cost += 5 * (fault == "truncated")
                keep(after, done, (role or "?")[:1] or "?", cost, letters + "K", (*kept, (role, text)))
                for new in ("user", "assistant"):
                    keep(after, done, new[0], cost + 1, letters + "R", (*kept, (new, text)))
        states = after
    best = min(v for k, v in inserted(states).items() if re.fullmatch("(s?(ua)+)?", k))
    initials = [(role or "?")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, best[0], best[1]), best[2]


def conversations(seed, n, longest):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "broken", "more", "", None, " \n"] + [f"Made up {i}." for i in range(30)]
    rows = []
    for conv in range(n):
        for t in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.5 else "ua"[t % 2].replace("u", "user").replace("a", "assistant")
            role = rng.choice(["system", "tool", None, "", "user"]) if rng.random() < 0.1 else role
            rows.append((conv, None if rng.random() < 0.05 else t, role, rng.choice(texts), "extra"))
    return rows


@pytest.mark.parametrize("seed, n, longest, block", [(1, 60, 9, 4096), (2, 40, 12, 3), (3, 3, 150, 7)])
def test_repairs_equal_a_full_search(spark, seed, n, longest, block):
    rows = conversations(seed, n, longest)
    rows += [rows[0], rows[0], (None, 1, "user", "Alone.", "extra")]
    edited = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA), block_turns=block).cache()
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.report(edited, block_turns=block).collect()}
    kept = {}
    for r in edited.where("edit <> 'D'").orderBy("at", "step").collect():
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    order = lambda r: [(v is not None, v) if v is not None else (False, 0) for v in r]
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, role, text))
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        want, left = plain(sorted(turns, key=order))
        assert got[conv] == want and tuple(kept.get(conv, ())) == left, (conv, sorted(turns, key=order))


def test_empty_table(spark):
    edited = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert edited.count() == 0 and conversation_repair.report(edited).count() == 0
