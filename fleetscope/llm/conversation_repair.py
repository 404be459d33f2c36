"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation, or no turn at all. Keeping, re-roling, deleting and
inserting turns are weighted deductions from right to left: an item says how
cheaply the turns from some place on can be completed after a given role.
Knuth's agenda pops the lightest item first. Every deduction costs something or
covers one turn more, so a popped item is final, and the search ends with its goal.

A long conversation is cut into runs that are solved apart, once for each role
that may stand before and after them; a fold over the runs then joins the best ways.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import stored

#: Turns of a run that is solved at once.
RUN = 500
#: Characters after which a run is closed as well.
RUN_CHARS = 8_000_000

#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may come before a state, as (state, initial of the role that leads on).
_BEFORE = {START: (), SYSTEM: ((START, "s"),), USER: ((START, "u"), (SYSTEM, "u"), (ASSISTANT, "u")),
           ASSISTANT: ((USER, "a"),)}
_AFTER = {(before, role): state for state, ways in _BEFORE.items() for before, role in ways}
_BLANKS = " \t\n\v\f\r"
#: Cost of an edit, and of a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

_TURN = "turn long, role string, text string, digest long"
_RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
_WAY = "entry int, exit int, cost long, audit string"


@lru_cache(maxsize=20_000)
def lightest(marks: str, exits: tuple[int, ...]) -> dict[int, tuple[int, str]]:
    """Cheapest edits of a run that ends in one of ``exits``, by the state before the run.

    ``marks`` has one letter per turn: ``x`` must go, otherwise the initial of
    its role, as a capital if the turn is cut off. Edits are written K, R, D
    and I; of equally cheap ones the first in ASCII order counts.
    """
    goals, final = {}, set()
    agenda = [(0, 0, "", state) for state in exits]
    while agenda and len(goals) < len(_BEFORE):
        cost, covered, audit, state = heapq.heappop(agenda)
        if (covered, state) in final:
            continue
        final.add((covered, state))
        ways = [(cost + INSERT, covered, "I" + audit, before) for before, role in _BEFORE[state] if role != "s"]
        if covered == len(marks):
            goals[state] = cost, audit
        else:
            mark = marks[-1 - covered]
            ways.append((cost + DELETE, covered + 1, "D" + audit, state))
            if mark != "x":
                stays = cost + (CUT_OFF if mark.isupper() else 0)
                for before, role in _BEFORE[state]:
                    if mark.lower() == role:
                        ways.append((stays, covered + 1, "K" + audit, before))
                    elif role != "s":
                        ways.append((stays + REROLE, covered + 1, "R" + audit, before))
        for way in ways:
            if (way[1], way[3]) not in final:
                heapq.heappush(agenda, way)
    return goals


def marked(turns: list[dict], seen: set[int]) -> str:
    """One letter per turn: ``b`` blank, ``d`` seen before, else as for ``lightest``. Adds to ``seen``."""
    marks = []
    for turn in turns:
        text, initial = turn["text"].rstrip(_BLANKS), turn["role"][:1]
        initial = initial if initial in ("s", "u", "a") else "o"
        marks.append("b" if not text else "d" if turn["digest"] in seen else initial if text[-1] in ".!?" else initial.upper())
        seen.add(turn["digest"])
    return "".join(marks)


def ways_through(marks: str, exits: Iterable[int]) -> list[dict]:
    """The best way through a run for every state before it and each of ``exits`` after it."""
    marks = marks.replace("b", "x").replace("d", "x")
    return [{"entry": entry, "exit": state, "cost": cost, "audit": audit}
            for state in exits for entry, (cost, audit) in lightest(marks, (state,)).items()]


def _lines(turns: list[dict], audit: str, state: int) -> Iterator[str]:
    """Repaired turns of a run as ``role:text``."""
    left = iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else "assistant" if state == USER else "user"
        state = _AFTER[state, role[0]]
        yield f"{role}:{turn['text'] if turn else ''}"


class Fold:
    """Result of one conversation so far. For each state that it may be in, it keeps the cheapest edits and their text's hash."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.lowest = self.latest = None
        self.turns, self.role = 0, ""
        self.paths = {START: (0, "", hashlib.sha256())}

    def add(self, turns: list[dict], marks: str, ways: list[dict]) -> None:
        """Go on by one run."""
        self.counts["blank"] += marks.count("b")
        self.counts["duplicate"] += marks.count("d")
        self.counts["truncated"] += sum(map(str.isupper, marks))
        for turn in turns:
            if self.role and self.role + turn["role"][:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = turn["role"][:1] or "-"
            if turn["turn"] is not None and turn["turn"] != self.latest:
                self.lowest = turn["turn"] if self.lowest is None else self.lowest
                self.latest, self.turns = turn["turn"], self.turns + 1
        best = {}
        for way in ways:
            if way["entry"] in self.paths:
                cost, audit, _ = self.paths[way["entry"]]
                found = cost + way["cost"], audit + way["audit"], way
                best[way["exit"]] = min(best.get(way["exit"], found), found, key=lambda f: f[:2])
        paths = {}
        for state, (cost, audit, way) in best.items():
            digest = self.paths[way["entry"]][2].copy()
            text = "\n".join(_lines(turns, way["audit"], way["entry"]))
            if text:
                digest.update((("\n" if way["entry"] != START else "") + text).encode("utf-8", "replace"))
            paths[state] = cost, audit, digest
        self.paths = paths

    def result(self) -> dict:
        cost, audit, digest = min((self.paths[s] for s in (START, ASSISTANT) if s in self.paths), key=lambda p: p[:2])
        gaps = 0 if self.latest is None else self.latest - self.lowest + 1 - self.turns
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int | None, list[dict], bool]]:
    """Runs of turns of one conversation each, and whether a run surely is the whole conversation."""
    at, turns, chars, whole = (), [], 0, False
    for batch in batches:
        for row in batch.to_pylist():
            conversation = (row.pop("conv_id"),)
            if conversation != at:
                if turns:
                    yield at[0], turns, whole
                turns, chars, whole, at = [], 0, at != (), conversation
            elif len(turns) >= most or chars >= RUN_CHARS:
                yield at[0], turns, False
                turns, chars, whole = [], 0, False
            turns.append(row)
            chars += len(row["text"])
    if turns:
        yield at[0], turns, False  # it may go on in the next partition


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 1000 rows or about ``RUN_CHARS`` characters of turns."""
    waiting, chars = [], 0
    for row in rows:
        waiting.append(row)
        chars += sum(len(t["text"]) for t in row.get("turns") or ())
        if len(waiting) == 1000 or chars >= RUN_CHARS:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, chars = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def _arrow(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(ddl))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = RUN) -> DataFrame:
    """Find the cheapest repair of every conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by their number (nulls first), those of one number by
    role and text; a null role or text is empty, a null ``conv_id`` is one more
    conversation. A turn is blank, or else a duplicate (role and text came
    before), or else truncated (its last sign is none of ``.!?``). The first two
    must be deleted (4); a truncated one costs 3 if it stays. Giving a turn the
    user's or assistant's role costs 3, inserting an empty one 3.

    Returns per conversation ``conv_id``, ``gaps`` (missing turn numbers), the
    number of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours whose roles do not follow each other), ``cost``, ``audit`` (the
    edits' initials) and ``repaired_sha256`` of the repaired ``role:text``
    lines. With ``conversations (conv_id)`` it returns those, also if no turn is left.
    """
    arrow_turns = _arrow(f"conv_id long, place long, marks string, turns array<struct<{_TURN}>>, done struct<{_RESULT}>")
    arrow_ways = _arrow(f"conv_id long, place long, marks string, turns array<struct<{_TURN}>>, ways array<struct<{_WAY}>>")
    arrow_results = _arrow(f"conv_id long, {_RESULT}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            first = TaskContext.get().partitionId() << 32
            for k, (conversation, run, whole) in enumerate(_runs(batches, most_turns)):
                if whole:
                    fold, marks = Fold(), marked(run, set())
                    fold.add(run, marks, ways_through(marks, (START, ASSISTANT)))
                    yield {"conv_id": conversation, "done": fold.result()}
                else:
                    yield {"conv_id": conversation, "place": first + k, "turns": run}
        return _batches(rows(), arrow_turns)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for row in (r for b in batches for r in b.to_pylist()):
                marks = marked(row["turns"], set(row.pop("earlier") or ()))
                yield {**row, "marks": marks, "ways": ways_through(marks, _BEFORE)}
        return _batches(rows(), arrow_ways)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            at, fold = (), None
            for row in (r for b in batches for r in b.to_pylist()):
                if (row["conv_id"],) != at:
                    if fold:
                        yield {"conv_id": at[0], **fold.result()}
                    at, fold = (row["conv_id"],), Fold()
                fold.add(row["turns"], row["marks"], row["ways"])
            if fold:
                yield {"conv_id": at[0], **fold.result()}
        return _batches(rows(), arrow_results)

    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    keys = ["conv_id", "turn", "role", "head", "digest"]
    plain = plain.withColumn("digest", F.xxhash64("role", "text")).withColumn("head", F.substring("text", 1, 50))
    runs = stored(plain.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("head").mapInArrow(
        cut, f"conv_id long, place long, marks string, turns array<struct<{_TURN}>>, done struct<{_RESULT}>"), "turn-runs")
    split = runs.filter("done IS NULL").select("conv_id", "place", "turns")
    # turns whose role and text stand in an earlier run of the conversation
    told = split.select("conv_id", "place", F.explode(F.array_distinct("turns.digest")).alias("digest"))
    first = told.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    again = (told.alias("t").join(first.alias("f"), F.expr("t.conv_id <=> f.conv_id AND t.digest = f.digest AND place > first"))
             .groupBy("place").agg(F.collect_list("t.digest").alias("earlier")))
    solved = split.join(again, "place", "left").mapInArrow(
        solve, f"conv_id long, place long, marks string, turns array<struct<{_TURN}>>, ways array<struct<{_WAY}>>")
    joined = solved.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(join, f"conv_id long, {_RESULT}")
    found = runs.filter("done IS NOT NULL").select("conv_id", "done.*").unionByName(joined)
    if conversations is None:
        return found
    names = [c for c in found.columns if c != "conv_id"]
    every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    empty = {**dict.fromkeys(names, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(found, F.expr("id <=> conv_id"), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(empty[c])).alias(c) for c in names))
