"""Jaccard self-join of texts on word n-grams.

Two texts link when their sets of distinct word shingles have at least the
given Jaccard similarity. Equal sets are first folded into one, so thousands
of copies cost one row. Texts that could be similar gather in tiles; inside a
tile the sets are ordered by size, and only sets within the size band that
the threshold allows meet. A hashed bitmap per set then bounds each overlap
from above by bit counts, and only pairs that pass are intersected exactly.

Tiles are formed by min-hash keys instead of size alone: within one size band
of a large corpus nearly all pairs share nothing, and comparing all of them
would grow with the square of the corpus. ``miss`` bounds the chance that a
pair exactly at the threshold shares no key; it falls steeply above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.llm.shared import stored
from fleetscope.llm.words import mix, shingle_sets

#: Texts per block; a tile holds two blocks at most.
BLOCK = 500
_BITMAP_WORDS = 32
_SEED = 7


def _key_counts(similarity: float, miss: float) -> tuple[int, int]:
    """Values per key and keys per text: keys long enough to keep unrelated
    texts apart, and enough of them for ``miss``."""
    per_key = 5 if similarity >= 0.85 else 4
    return per_key, math.ceil(math.log(miss) / math.log1p(-similarity ** per_key))


def _keys(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray, per_key: int) -> np.ndarray:
    """Min-hash keys of one set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 1024):
        lowest = np.minimum(lowest, (short[i: i + 1024, None] * factors + shifts).min(axis=0))
    values = lowest.reshape(-1, per_key).astype(np.uint64)
    keys = np.arange(len(values), dtype=np.uint64)
    for j in range(per_key):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + values[:, j])
    return keys.view(np.int64)


def _print_of(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that are equal for equal sets."""
    twice = mix(shingles + np.uint64(1))
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (twice, mix(twice ^ shingles)))


def signatures(docs: DataFrame, width: int, similarity: float, miss: float) -> DataFrame:
    """``doc_id, n_shingles, print_a, print_b, keys`` of every text."""
    per_key, count = _key_counts(similarity, miss)
    draw = np.random.default_rng(_SEED)
    factors = draw.integers(0, 2 ** 31, per_key * count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2 ** 32, per_key * count, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), *_print_of(s), _keys(s, factors, shifts, per_key) if len(s) else [])
                    for s in shingle_sets(batch.column(1), width)]
            sizes, first, second, keys = zip(*rows) if rows else ((), (), (), ())
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([np.asarray(k, dtype=np.int64) for k in keys]) if rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>")


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(sets), _BITMAP_WORDS * 64), dtype=bool)
    for row, s in zip(bits, sets):
        row[(s % np.uint64(bits.shape[1])).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def links_in_tile(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the index of the first set of its component.

    Pairs that are already connected are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    maps = _bitmaps(sets)
    share = round(similarity * 10_000)
    label = np.arange(len(sets))
    for i, own in enumerate(sets):
        end = int(np.searchsorted(sizes, sizes[i] * 10_000 // share, side="right"))
        near = np.arange(i + 1, end)
        near = near[label[near] != label[i]]
        if not len(near):
            continue
        only_own = np.bitwise_count(maps[i] & ~maps[near]).sum(axis=1, dtype=np.int64)
        only_near = np.bitwise_count(maps[near] & ~maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_own, sizes[near] - only_near)
        for j in near[10_000 * most >= share * (sizes[i] + sizes[near] - most)]:
            if label[j] == label[i]:
                continue
            common = len(np.intersect1d(own, sets[j], assume_unique=True))
            if 10_000 * common >= share * (sizes[i] + sizes[j] - common):
                label[label == label[j]] = label[i]
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = np.array(order)[label]
    return out


def similar_texts(docs: DataFrame, width: int = 5, similarity: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """Components of texts linked by similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable by links. Null and
    blank texts have no shingles and link with nothing. Rows that share a
    ``doc_id`` count as one node. Rows with a null ``doc_id`` are returned
    with a null component.
    """
    signed = stored(signatures(docs, width, similarity, miss), "shingle-signatures")
    same = ["n_shingles", "print_a", "print_b"]
    classes = stored(signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")), "shingle-classes")
    keys = classes.select("first_id", F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.min("first_id").alias("low"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "shingle-keys")
    groups = stored(connected_components(keys.join(shared, "key").select(F.col("first_id").alias("a"),
                                                                         F.col("low").alias("b"))), "shingle-groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    member = (groups.join(blocks, "component")
              .join(classes.drop("keys").withColumnRenamed("first_id", "node"), "node")
              .withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "component", *same, F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, sets = [], []
        told = zip(*(table.column(c).to_pylist() for c in ("node", *same)))
        column = table.column("text")
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
        for (node, *size_and_print), s in zip(told, shingle_sets(column, width)):
            if size_and_print == [len(s), *_print_of(s)]:  # rows may share an id and differ in text
                nodes.append(node)
                sets.append(s)
        root = links_in_tile(sets, similarity)
        nodes = np.array(nodes, dtype=np.int64)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    links = member.join(texts, "node").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
    # classes of equal sets whose rows share an id with another class are one node
    found = connected_components(links)
    named = (classes.drop("keys").join(found, F.col("first_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    named = stored(named, "shingle-components")
    return signed.drop("keys").join(named, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
