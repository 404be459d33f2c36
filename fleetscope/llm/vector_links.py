"""Near-duplicate vectors by cosine similarity.

Random hyperplanes give each vector a sign code per hash table; vectors with
the same code in some table meet and their cosine is computed exactly in
double precision. Equal vectors are folded into one first. A crowded bucket is
cut into blocks, and each pair of blocks is a task of its own, so no bucket
has to fit into one task. A pair that meets in several tables counts only in
the first of them. Code length follows the number of vectors, and the number
of tables follows from the code length and the accepted chance of a miss.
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

#: Vectors per block; a task compares two blocks at most.
BLOCK = 1000
#: Vectors that a bucket should hold on average.
BUCKET = 256
_SEED = 11


def table_shape(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits per code and number of tables, so that a pair exactly at
    ``cosine`` shares no code with probability ``miss`` at most."""
    bits = min(30, max(6, math.ceil(math.log2(max(vectors, 1) / BUCKET))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-same))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors as rows; the array holds lists of one length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _min_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable over the pairs ``(a, b)``."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, cosine: float = 0.95, miss: float = 1e-6) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``
    (true for that vector). Null, empty and zero vectors and those with null
    or non-finite components link with nothing; vectors of different length
    never link. Repeated rows are linked copies of each other.
    """
    usable = F.expr("""embedding is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(embedding, x -> x <> 0)""")
    # single-precision vectors travel as they are; tasks widen them for the cosine
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    classes = stored(rows.filter(usable).filter("vec_id is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    bits, tables = table_shape(classes.count(), cosine, miss)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            lengths = np.array(batch.column(1).value_lengths())
            codes = np.empty((len(lengths), tables), dtype=np.int32)
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                planes = np.random.default_rng(_SEED + int(size)).standard_normal((int(size), tables * bits))
                above = _matrix(batch.column(1).take(pa.array(own))) @ planes > 0
                codes[own] = (above.reshape(len(own), tables, bits) * weights).sum(axis=2)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32)),
                                             pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])

    coded = classes.select("node", "embedding", "copies").mapInArrow(
        code, f"node long, embedding {kind}, copies long, codes array<int>")
    entries = coded.withColumn("size", F.size("embedding")).select("*", F.posexplode("codes").alias("t", "code"))
    crowds = stored(entries.groupBy("t", "code", "size").agg(F.count("*").alias("n")).filter("n > 1")
                    .select("t", "code", "size", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")),
                    "vector-buckets")
    tiles = (entries.join(crowds, ["t", "code", "size"])
             .withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
             .select("t", "code", "size", "i", "j", "own", "node", "embedding", "copies", "codes"))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, own, copies = (table.column(c).to_numpy() for c in ("node", "own", "copies"))
        unit = _matrix(table.column("embedding").chunk(0))
        codes = table.column("codes").chunk(0).flatten().to_numpy().reshape(len(node), -1)
        t, i, j = (table.column(c)[0].as_py() for c in ("t", "i", "j"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = left[a], right[b]
        fresh = a < b if i == j else np.ones(len(a), dtype=bool)
        for before in range(t):
            fresh &= codes[a, before] != codes[b, before]
        a, b = a[fresh], b[fresh]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        order = np.argsort(np.argsort(node))
        root = np.argsort(node)[_min_labels(len(node), order[a], order[b])[order]]
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": node[root[some]]})

    found = stored(tiles.groupBy("t", "code", "size", "i", "j").applyInArrow(link, "node long, links long, root long"),
                   "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = stored(classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                   .join(groups, "node", "left")
                   .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "node").alias("component_id")), "vector-components")
    return rows.join(named, "embedding", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))
