"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from fleetscope.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn int, role string, text string, cost int, place string"
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(turns):
    """Cost, edits and text of the best repair, by trying states from left to right with whole strings."""
    best, seen = {"": (0, "", "")}, set()
    counts = [0, 0, 0]

    def insert(best):
        grown = dict(best)
        for _ in range(3):
            for last, (cost, audit, text) in list(grown.items()):
                for role in ("user", "assistant"):
                    if (last, role[0]) in NEXT:
                        way = cost + 3, audit + "I", f"{text}\n{role}:"
                        if role[0] not in grown or way[:2] < grown[role[0]][:2]:
                            grown[role[0]] = way
        return grown

    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        if fault is not None:
            counts[fault] += 1
        seen.add((role, text))
        after = {}
        for last, (cost, audit, done) in insert(best).items():
            ways = [(last, cost + 4, audit + "D", done)]
            if fault not in (0, 1):
                stays = cost + (3 if fault == 2 else 0)
                if (last, role[:1]) in NEXT:
                    ways.append((role[0], stays, audit + "K", f"{done}\n{role}:{text}"))
                ways += [(r[0], stays + 3, audit + "R", f"{done}\n{r}:{text}") for r in ("user", "assistant") if (last, r[0]) in NEXT]
            for state, *way in ways:
                if state not in after or tuple(way[:2]) < after[state][:2]:
                    after[state] = tuple(way)
        best = after
    cost, audit, text = min((w for s, w in insert(best).items() if s in ("", "a")), key=lambda w: w[:2])
    return *counts, cost, audit, hashlib.sha256(text[1:].encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(8)
    rows = []
    for c in range(150):
        length = 60 if c == 7 else draw.randrange(1, 9)
        for turn in range(length):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            rows.append((c, turn, role, draw.choice(["Yes.", "No!", "Well", " ", f"Line {turn}.", f"Cut {turn}"]), 1, "x"))
    return rows


@pytest.mark.parametrize("most_turns", [500, 4])
def test_repairs_are_the_cheapest(spark, conversations, most_turns):
    groups = defaultdict(list)
    for c, turn, role, text, *_ in conversations:
        groups[c].append((role, text))
    rows = list(conversations)
    random.Random(2).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, TURNS), most_turns=most_turns).collect()
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) for r in found}
    assert len(found) == len(groups)
    assert got == {c: cheapest(turns) for c, turns in groups.items()}
    assert all(r.gaps == 0 for r in found)


def test_nulls_gaps_repeats_and_missing_conversations(spark):
    rows = [(1, None, "user", "Hello.", 1, "x"), (1, 3, "assistant", "Hi.", 1, "x"), (1, 6, "user", None, 1, "x"),
            (2, None, None, None, 1, "x"), (None, 1, "user", "Who?", 1, "x"), (None, 2, "assistant", "Me.", 1, "x"),
            *[(4, 1, "user", "Again.", 1, "x")] * 30]
    ids = spark.createDataFrame([(1,), (2,), (None,), (3,), (3,), (4,)], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in repair_conversations(turns, ids, most_turns=7).collect()}
    empty = hashlib.sha256().hexdigest()
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1].gaps, found[1].blank, found[1].cost, found[1].audit) == (2, 1, 4, "KKD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi.").hexdigest()
    assert (found[2].gaps, found[2].cost, found[2].audit, found[2].repaired_sha256) == (0, 4, "D", empty)
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert (found[4].duplicate, found[4].illegal, found[4].cost) == (29, 29, 119)
    assert found[4].audit == "K" + "D" * 29 + "I"
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert repair_conversations(turns.limit(0), ids).count() == 5
    assert repair_conversations(turns.limit(0)).count() == 0
