"""Repaired conversations against a plain search over all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tablewright.llm.conversation_repair import plan_repairs, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"
MOVES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SAID = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Gaps, faults, cost, audit and repaired turns of one conversation, from the last turn back."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(t, r or "", x or "") for t, r, x in turns]
    faults, earlier = [], set()
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]+", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in earlier else "truncated" if visible[-1] not in ".!?" else "")
        earlier.add((role, text))
    best = {"": (0, "", ()), "a": (0, "", ()), "s": None, "u": None}

    def insert(best):
        for _ in range(4):
            for state in best:
                to = "a" if state == "u" else "u"
                if best[to] is not None:
                    cost, audit, said = best[to]
                    new = (cost + 2, "I" + audit, ((SAID[to], ""), *said))
                    best[state] = min([b for b in (best[state], new) if b is not None])
        return best

    best = insert(best)
    for (_, role, text), fault in reversed(list(zip(turns, faults, strict=True))):
        now = {}
        for state in best:
            options = [(best[state][0] + 3, "D" + best[state][1], best[state][2])]
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                to = MOVES.get((state, role[:1]))
                if to:
                    options.append((best[to][0] + extra, "K" + best[to][1], ((role, text), *best[to][2])))
                to = "a" if state == "u" else "u"
                options.append((best[to][0] + 2 + extra, "R" + best[to][1], ((SAID[to], text), *best[to][2])))
            now[state] = min(options)
        best = insert(now)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    first = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:], strict=False))
    cost, audit, said = best[""]
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), list(said)


def check(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    said = {}
    for r in sorted(repair_turns(turns, plans).collect(), key=lambda r: (str(r["conv_id"]), r["step"])):
        assert r["step"] == len(said.setdefault(r["conv_id"], []))
        said[r["conv_id"]].append((r["role"], r["text"]))
    conversations = {}
    for conv_id, *turn in rows:
        conversations.setdefault(conv_id, []).append(turn)
    assert found.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        counts, lines = plain_repair(turns)
        assert found[conv_id] == counts
        assert said.get(conv_id, []) == lines


def random_turns(rng, conv_id, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "So it goes. \n", *[f"Line {i}." for i in range(2 * n)]]
    return [(conv_id, rng.choice([None, *range(n + n // 2)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    check(spark, [t for c in range(300) for t in random_turns(rng, c, rng.randint(1, 9))])


def test_long_conversations_cut_into_pieces(spark, tiny_batches):
    rng = random.Random(4)
    rows = [t for c in range(40) for t in random_turns(rng, c, rng.choice([1, 2, 3, 12, 40]))]
    check(spark, rows + random_turns(rng, None, 20))


def test_one_very_long_conversation(spark):
    rng = random.Random(5)
    check(spark, random_turns(rng, 1, 400) + random_turns(rng, 2, 3) + [(3, 0, "user", "word " * 200_000), (3, 1, "assistant", "Ja.")])


def test_extra_columns_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 1, 2)], SCHEMA + ", hash int, audit int")
    plan = plan_repairs(turns)
    assert [tuple(r) for r in plan.collect()] == [(1, 0, 0, 0, 0, 0, 2, "KI")]
    assert repair_turns(turns, plan).columns == ["conv_id", "step", "role", "text"]
    assert plan_repairs(turns.limit(0)).isEmpty()
