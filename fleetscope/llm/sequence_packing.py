"""Packing tokenised documents into training sequences of a fixed length without padding.

Whole sequences are cut off long documents. What remains of each document is an
item of a cutting-stock problem over the histogram of lengths: a linear program
chooses patterns of lengths that fill a sequence, and a knapsack solved by dynamic
programming prices new patterns until none improves the plan. The patterns' counts
are rounded, and documents of each length take their places by rank. Lengths are
counted in units; the tokens by which a sequence runs over, and documents without a
pattern, are laid end to end and cut into sequences of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm.shared import bases, stored
from fleetscope.llm.token_files import PieceEncoder

#: Length classes of a sequence, and so the size of the linear program.
CLASSES = 256


@lru_cache(maxsize=2)
def _encoder(model: str, width: type) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(model, width)


def best_pattern(value: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``len(value)`` units exactly with items of 1 unit and more.

    ``value[c]`` is worth an item of ``c`` units; returns the worth and how many items of each size.
    """
    units = len(value)
    worth, last = np.full(units + 1, -np.inf), np.zeros(units + 1, dtype=int)
    worth[0] = 0
    for filled in range(1, units + 1):
        ways = worth[filled - 1:: -1][:units - 1] + value[1: filled + 1]
        last[filled] = ways.argmax() + 1
        worth[filled] = ways[last[filled] - 1]
    pattern, left = np.zeros(units, dtype=int), units
    while left > 0 and np.isfinite(worth[units]):
        pattern[last[left]] += 1
        left -= last[left]
    return worth[units], pattern


def cutting_plan(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns that fill a sequence, with how often to use each.

    ``demand[c]`` items have ``c`` units, of ``len(demand)`` in a sequence. The linear
    program leaves as few units as possible outside full patterns. It starts with all
    items outside; the simplex method takes in one priced pattern after the other.
    """
    units = len(demand)
    sizes = np.flatnonzero(demand[1:]) + 1
    if not len(sizes):
        return []
    # tiny distinct amounts keep the simplex method from standing still
    amount = demand[sizes] + 1e-5 * (1 + np.arange(len(sizes)) / len(sizes))
    inverse, cost = np.eye(len(sizes)), sizes.astype(float)
    columns: list[np.ndarray | None] = [None] * len(sizes)
    while True:
        value = np.full(units, -np.inf)
        value[sizes] = cost @ inverse
        worth, pattern = best_pattern(value)
        if not worth > 1e-6:
            break
        entering = inverse @ pattern[sizes]
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.where(entering > 1e-9, amount / entering, np.inf)
        leaves = int(steps.argmin())
        step = steps[leaves]
        amount = np.maximum(amount - step * entering, 0)
        amount[leaves], cost[leaves], columns[leaves] = step, 0, pattern
        pivot = inverse[leaves] / entering[leaves]
        inverse -= np.outer(entering, pivot)
        inverse[leaves] = pivot
    left, plan = demand.copy(), []
    chosen = sorted(((times, k) for k, times in enumerate(amount) if columns[k] is not None), key=lambda c: (c[0] % 1, c[1]))
    for times, k in chosen:
        left -= columns[k] * int(times)
        plan.append([columns[k], int(times)])
    for entry in reversed(plan):  # round up, largest fractions first, while the documents last
        if (entry[0] <= left).all():
            left -= entry[0]
            entry[1] += 1
    return [(pattern, times) for pattern, times in plan if times]


def pack_sequences(docs: DataFrame, model: str, end_id: int, length: int = 4096) -> DataFrame:
    """Encode ``docs (doc_id, text)`` and pack all tokens into sequences of ``length``.

    ``model`` is the content of a ``tokenizer.json``; ``end_id`` closes every document,
    so a null or empty text is that id alone. ``length`` is a power of two and at least
    ``CLASSES``. Every sequence is full but for the last tokens of the table, which fill
    sequences whose lengths are smaller powers of two, so nothing is padded. Returns
    one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (of the ids as unsigned 32-bit little-endian integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Repeated rows are documents of their own.
    """
    unit = length // CLASSES
    width = np.uint16 if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else np.uint32
    size = np.dtype(width).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId(), 0
        tokenizer, end = _encoder(model, width), width(end_id).tobytes()
        ranks = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [f + end for f in tokenizer.encode(part.column("text").to_pylist())]
                tokens = np.array([len(i) // size for i in ids], dtype=np.int64)
                classes = tokens % length // unit
                ranked = np.empty_like(tokens)
                for k, c in enumerate(classes.tolist()):
                    ranked[k] = ranks[c]
                    ranks[c] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), task)), pa.array(np.arange(row, row + len(ids))), part.column("doc_id"),
                     pa.array(tokens), pa.array(classes), pa.array(ranked), pa.array(ids, pa.binary())],
                    names=["task", "row", "doc_id", "tokens", "units", "nth", "ids"])
                row += len(ids)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Check sums of all tokens that cannot be cut, per full length, and the ids of those that can."""
        for batch in batches:
            task, row, tokens, units = (batch.column(k).to_numpy() for k in ("task", "row", "tokens", "units"))
            alone = (task > alone_task[units]) | (task == alone_task[units]) & (row >= alone_row[units])
            kept = np.maximum(tokens - tokens % length, np.where(alone, 0, tokens - overrun[units]))
            sums, ends = [], []
            for i, k in zip(batch.column("ids"), kept.tolist()):
                ids = np.frombuffer(i.as_buffer(), dtype=width)
                sums.append([zlib.crc32(ids[at: min(at + length, k)].astype("<u4")) for at in range(0, len(ids), length)])
                ends.append(ids[k:].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("task", "row", "doc_id", "tokens")), pa.array(sums, pa.list_(pa.int64())),
                 pa.array(ends, pa.binary())], names=["task", "row", "doc_id", "tokens", "sums", "last_ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            counts = pieces.value_lengths().to_numpy(zero_copy_only=False)
            owner, flat = np.repeat(np.arange(len(batch)), counts), pieces.flatten()
            start, tokens, sequence, offset = (flat.field(k).to_numpy() for k in range(4))
            last = [np.frombuffer(i.as_buffer(), dtype=width) for i in batch.column("last_ids")]
            known, total, sums = batch.column("sums").to_pylist(), batch.column("tokens").to_pylist(), []
            for o, s, n in zip(owner.tolist(), start.tolist(), tokens.tolist()):
                at = s - total[o] + len(last[o])  # in the last ids
                before = 0 if s % length else known[o][s // length]
                sums.append(zlib.crc32(last[o][max(at, 0): max(at + n, 0)].astype("<u4"), before))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(tokens), pa.array(sums, pa.int64()),
                 batch.column("tokens").take(pa.array(owner)), pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    encoded = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "task long, row long, doc_id long, tokens long, units long, nth long, ids binary"), "packing-ids")
    items = encoded.select("task", "row", "tokens", "units", "nth")
    whole = F.sum(F.expr(f"tokens div {length}")).alias("whole")
    counts = stored(items.groupBy("task", "units").agg(F.count("*").alias("docs"), whole), "packing-counts")
    demand = np.zeros(CLASSES, dtype=np.int64)
    for row in counts.groupBy("units").agg(F.sum("docs").alias("docs")).collect():  # at most CLASSES rows
        demand[row.units] = row.docs
    demand[0] = 0
    plan = cutting_plan(demand)
    planned = sum(times for _, times in plan)

    # which ranks of each class go to which pattern
    slots, ranks, first = [], np.zeros(CLASSES, dtype=np.int64), 0
    overrun = np.zeros(CLASSES, dtype=np.int64)  # tokens at the end of a document that its sequence may have no room for
    for pattern, times in plan:
        overrun[pattern > 0] = np.maximum(overrun[pattern > 0], pattern.sum() * (unit - 1))
        for c in np.flatnonzero(pattern).tolist():
            slots.append((c, int(ranks[c]), int(ranks[c] + pattern[c] * times), first, int(pattern[c])))
            ranks[c] += pattern[c] * times
        first += times
    spark = docs.sparkSession
    slots = F.broadcast(spark.createDataFrame(slots, "class long, from_rank long, to_rank long, first long, each long"))
    ranked = (items.join(bases(counts.select("task", "units", "docs"), "docs", "units"), ["task", "units"])
              .withColumn("rank", F.col("nth") + F.col("base"))
              .join(slots, F.expr("units = class AND rank >= from_rank AND rank < to_rank"), "left")
              .select("task", "row", "tokens", "units", "rank", F.expr(f"tokens - tokens % {length}").alias("start"),
                      F.expr("first + (rank - from_rank) div each").alias("sequence_id")))
    ranked = stored(ranked, "packing-ranks")

    # from these on, the documents of a class have no pattern and may be cut anywhere
    alone_task, alone_row = np.full((2, CLASSES), np.iinfo(np.int64).max)
    for row in ranked.filter("sequence_id IS NULL").groupBy("units").agg(F.min(F.struct("task", "row")).alias("first")).collect():
        alone_task[row.units], alone_row[row.units] = row.first

    # documents of a pattern stand by size; what reaches beyond the sequence is loose
    before = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranked.filter("sequence_id IS NOT NULL")
              .withColumn("offset", F.coalesce(F.sum(F.expr("tokens - start")).over(before), F.lit(0)))
              .withColumn("length", F.greatest(F.lit(0), F.least(F.expr("tokens - start"), length - F.col("offset")))))
    placed = stored(placed, "packing-placed")
    loose = (ranked.filter("sequence_id IS NULL AND tokens > start")
             .select("task", "row", "start", F.expr("tokens - start").alias("length"))
             .unionByName(placed.filter("tokens > start + length").select(
                 "task", "row", F.expr("start + length").alias("start"), F.expr("tokens - start - length").alias("length"))))

    # whole sequences of long documents
    within = Window.partitionBy("task").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    full = ranked.filter(f"tokens >= {length}").withColumn("whole", F.expr(f"tokens div {length}"))
    whole = bases(counts.groupBy("task").agg(F.sum("whole").alias("whole")), "whole")
    total = int(counts.agg(F.sum("whole")).first()[0] or 0)
    full = (full.withColumn("ahead", F.coalesce(F.sum("whole").over(within), F.lit(0))).join(whole, "task")
            .select("task", "row", "ahead", "base", F.explode(F.expr("sequence(0L, whole - 1)")).alias("k"))
            .select("task", "row", F.expr(f"k * {length}").alias("start"), F.lit(length).cast("long").alias("length"),
                    F.expr(f"{planned}L + base + ahead + k").alias("sequence_id"), F.lit(0).cast("long").alias("offset")))

    # loose tokens end to end, cut at every full length and then at the bits of the rest
    loose = stored(loose, "packing-loose")
    sums = loose.groupBy("task").agg(F.sum("length").alias("tokens"))
    tokens = int(sums.agg(F.sum("tokens")).first()[0] or 0)
    ends = [tokens - tokens % length]
    while ends[-1] < tokens:
        ends.append(ends[-1] + (1 << (tokens - ends[-1]).bit_length() - 1))
    tail = F.array(*[F.lit(e).cast("long") for e in ends])
    at = Window.partitionBy("task").orderBy("row", "start").rowsBetween(Window.unboundedPreceding, -1)
    loose = loose.withColumn("ahead", F.coalesce(F.sum("length").over(at), F.lit(0))).join(bases(sums, "tokens"), "task")
    loose = loose.withColumn("begin", F.col("ahead") + F.col("base")).withColumn("end", F.col("begin") + F.col("length"))
    inside = F.filter(F.concat(F.array(F.expr(f"end - end % {length}")), tail),
                      lambda e: (e > F.col("begin")) & (e < F.col("end")))
    edges = F.array_sort(F.array_distinct(F.concat(F.array("begin", "end"), inside)))
    between = "transform(slice(edges, 1, size(edges) - 1), (e, i) -> struct(e AS low, edges[i + 1] AS high))"
    parts = loose.withColumn("edges", edges).select("task", "row", "start", "begin", F.explode(F.expr(between)).alias("p"))
    last = F.array_max(F.filter(tail, lambda e: e <= F.col("p.low")))
    floor = F.when(F.col("p.low") < ends[0], F.expr(f"p.low - p.low % {length}")).otherwise(last)
    number = F.when(F.col("p.low") < ends[0], F.expr(f"p.low div {length}")).otherwise(
        ends[0] // length + F.array_position(tail, last) - 1)
    parts = parts.select("task", "row", F.expr("start + p.low - begin").alias("start"), F.expr("p.high - p.low").alias("length"),
                         (F.lit(planned + total) + number).alias("sequence_id"), (F.col("p.low") - floor).alias("offset"))

    pieces = placed.filter("length > 0").select("task", "row", "start", "length", "sequence_id", "offset")
    pieces = pieces.unionByName(full).unionByName(parts).groupBy("task", "row").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    # few ids move to the pieces: most tokens are summed up where they lie
    short = encoded.select("task", "row", "doc_id", "tokens", "units", "ids").mapInArrow(
        shorten, "task long, row long, doc_id long, tokens long, sums array<long>, last_ids binary")
    return short.join(pieces, ["task", "row"]).select("doc_id", "tokens", "sums", "last_ids", "pieces").mapInArrow(
        digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
