"""Hard negatives for contrastive training, found in blocks of candidate vectors.

Candidates are written as Parquet row groups in the order of a Hilbert curve, so
that a block holds neighbours. A zone map keeps the smallest and largest value of
each dimension per block. For an anchor, interval arithmetic on a zone map bounds
every inner product that its block can hold; blocks whose bounds miss what the
anchor still looks for are not read. Anchors are handled in groups of neighbours,
each by one task that reads one block at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import numbered, shared_file, stored
from fleetscope.session import checkpoint_root

#: Vectors per block and anchors per group.
BLOCK, GROUP = 4096, 256
#: Leading dimensions and bits of each that place a vector on the curve.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Largest size of a scaled component; inner products then stay exact in double precision.
LARGEST = 1 << 20

_BLOCK_SCHEMA = pa.schema({"vec_id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.int32())})
_FOUND = pa.schema({"anchor_id": pa.int64(), "positive_id": pa.int64(), "rank": pa.int32(), "negative_id": pa.int64(),
                    "positive_score": pa.int64(), "negative_score": pa.int64()})


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``points`` (whole numbers below ``2 ** bits``) on the Hilbert curve."""
    axes = [column.astype(np.int64) for column in points.T]
    for bit in reversed(range(1, bits)):  # undo the turns of the curve, from the largest cube down
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros(len(points), dtype=np.int64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(points), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis ^ flips) >> bit & 1
    return index


def matrix(lists: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), -1)
    rows = np.zeros((len(sizes), max(sizes, default=0)), dtype=kind)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    return rows


def distinct_rows(block: pa.Table) -> pa.Table:
    """A block without repeated rows."""
    ids = block["vec_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return block
    rows = zip(ids.tolist(), block["label"].to_pylist(), map(tuple, block["vector"].to_pylist()))
    return block.take(sorted({row: k for k, row in enumerate(rows)}.values()))


def curve_place(vectors: np.ndarray) -> np.ndarray:
    """Place of each vector's direction on the curve."""
    length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    lead = (vectors / length * np.sqrt(vectors.shape[1]))[:, :CURVE_DIMENSIONS]
    cells = 1 << CURVE_BITS
    return hilbert_index(np.clip((lead / 6 + 0.5) * cells, 0, cells - 1).astype(np.int64), CURVE_BITS)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; what only one side has counts as zero."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


class Best:
    """The best candidates of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, most: int):
        self.scores = np.full((queries, most), -np.inf)
        self.ids = np.full((queries, most), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add candidates to the queries ``rows``; ``ids`` ascend, and excluded ones score minus infinity."""
        most, every = self.scores.shape[1], np.arange(len(rows))
        found = [(self.scores[rows], self.ids[rows])]
        for _ in range(min(most, scores.shape[1])):
            top = scores.argmax(axis=1)  # the first of equals
            found.append((scores[every, top][:, None], ids[top][:, None]))
            scores[every, top] = -np.inf
        scores, ids = (np.concatenate(part, axis=1) for part in zip(*found))
        for _ in range(2):
            order = np.lexsort((ids, -scores), axis=-1)
            scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
            scores[:, 1:][(ids[:, 1:] == ids[:, :-1]) & (scores[:, 1:] == scores[:, :-1])] = -np.inf  # a repeated row
        self.scores[rows], self.ids[rows] = scores[:, :most], ids[:, :most]


class Blocks:
    """Candidate blocks with their zone maps, read one at a time."""

    def __init__(self, zones: pa.Table):
        self.files, self.groups = zones["file"].to_pylist(), zones["row_group"].to_pylist()
        self.low, self.high = matrix(zones["low"]), matrix(zones["high"])
        self.labels = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each block can hold for each anchor."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return _product(up, self.low) + _product(down, self.high), _product(up, self.high) + _product(down, self.low)

    def read(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a block."""
        system, path = shared_file(self.files[k])
        with system.open_input_file(path) as file:
            block = pq.ParquetFile(file).read_row_group(self.groups[k], use_threads=False)
        return block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])


def nearest_of_label(anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, blocks: Blocks, most: int) -> Best:
    """The ``most`` best-scoring other vectors of each anchor's own label."""
    best = Best(len(anchors), most)
    _, upper = blocks.bounds(anchors)
    has_label = (blocks.labels[0] <= labels[:, None]) & (labels[:, None] <= blocks.labels[1])
    for k in np.argsort(-upper.max(axis=0, initial=0), kind="stable"):
        rows = np.flatnonzero(has_label[:, k] & (upper[:, k] >= best.scores[:, -1]))
        if len(rows):
            block_ids, block_labels, vectors = blocks.read(k)
            scores = _product(anchors[rows], vectors)
            scores[(block_labels != labels[rows, None]) | (block_ids == ids[rows, None])] = -np.inf
            best.offer(rows, scores, block_ids)
    return best


def best_in_windows(anchors: np.ndarray, labels: np.ndarray, windows: tuple[np.ndarray, np.ndarray], blocks: Blocks,
                    most: int) -> list[Best]:
    """The ``most`` best-scoring vectors of other labels in each anchor's windows, given as arrays of
    lowest and highest scores with a column per window."""
    best = [Best(len(anchors), most) for _ in range(windows[0].shape[1])]
    lower, upper = blocks.bounds(anchors)
    for k in np.argsort(-upper.max(axis=0, initial=0), kind="stable"):
        wanted = [(upper[:, k] >= np.maximum(low, b.scores[:, -1])) & (lower[:, k] <= high) & (low <= high)
                  for low, high, b in zip(windows[0].T, windows[1].T, best)]
        if not np.any(wanted):
            continue
        rows = np.flatnonzero(np.any(wanted, axis=0))
        block_ids, block_labels, vectors = blocks.read(k)
        scores = _product(anchors[rows], vectors)
        scores[block_labels == labels[rows, None]] = -np.inf
        for b, need, low, high in zip(best, wanted, windows[0].T, windows[1].T):
            own = need[rows]
            inside = scores[own]
            inside[(inside < low[rows[own], None]) | (inside > high[rows[own], None])] = -np.inf
            b.offer(rows[own], inside, block_ids)
    return best


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Mine negatives that score nearly as high as an anchor's positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Rows with a null id, label or vector or a null or non-finite component
    take no part; a repeated row counts once. Components become ``floor(scale * x)``
    (at most ``LARGEST`` in size), missing ones of shorter vectors zero, and a score
    is an inner product; equal scores go by the smaller id. An anchor's positives are
    its best ``positives`` other rows of the same label. For each, the best
    ``negatives`` rows of other labels count that score from ``low`` to ``high``
    percent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    folder = f"{checkpoint_root(vectors.sparkSession)}/corpus/candidate-blocks-{uuid.uuid4().hex}"

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("embedding"))
            whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
            ends = np.arange(len(whole) + 1, dtype=np.int32) * whole.shape[1]
            lists = pa.ListArray.from_arrays(ends, whole.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(curve_place(whole)), lists],
                                             names=["vec_id", "label", "place", "vector"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.parquet"
        system, path = shared_file(file)
        writer, zones = None, []

        def put(block: pa.Table) -> None:
            nonlocal writer
            if writer is None:
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                writer = pq.ParquetWriter(system.open_output_stream(path), _BLOCK_SCHEMA, compression="zstd")
            block = distinct_rows(block.sort_by("vec_id").cast(_BLOCK_SCHEMA))
            writer.write_table(block, row_group_size=BLOCK)
            rows, labels = matrix(block["vector"], np.int32), block["label"].to_numpy()
            zones.append({"file": file, "row_group": len(zones), "low": rows.min(axis=0), "high": rows.max(axis=0),
                          "low_label": labels.min(), "high_label": labels.max()})

        waiting = []
        for batch in batches:
            waiting.append(batch.select(_BLOCK_SCHEMA.names))
            if sum(map(len, waiting)) >= BLOCK:
                table = pa.Table.from_batches(waiting)
                while len(table) >= BLOCK:
                    put(table.slice(0, BLOCK))
                    table = table.slice(BLOCK)
                waiting = table.to_batches()
        if sum(map(len, waiting)):
            put(pa.Table.from_batches(waiting))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(zones, pa.schema({
                "file": pa.string(), "row_group": pa.int32(), "low": pa.list_(pa.int32()), "high": pa.list_(pa.int32()),
                "low_label": pa.int64(), "high_label": pa.int64()}))

    def mine(group: pa.Table) -> pa.Table:
        system, path = shared_file(zone_folder)
        blocks = Blocks(pq.read_table(path, filesystem=system))
        anchors, ids, labels = matrix(group["vector"]), group["vec_id"].to_numpy(), group["label"].to_numpy()
        near = nearest_of_label(anchors, ids, labels, blocks, positives)
        known = np.isfinite(near.scores)
        score = np.where(known, near.scores, 0).astype(np.int64)
        windows = np.where(known, -(-low * score // 100), 1), np.where(known, high * score // 100, 0)
        found = best_in_windows(anchors, labels, windows, blocks, negatives)
        columns = [[] for _ in range(6)]
        for p, best in enumerate(found):
            row, rank = np.nonzero(np.isfinite(best.scores))
            for column, values in zip(columns, (ids[row], near.ids[row, p], rank + 1, best.ids[row, rank], score[row, p],
                                                best.scores[row, rank])):
                column.append(values.astype(np.int64))
        return pa.table([np.concatenate(c) for c in columns], names=_FOUND.names).cast(_FOUND)

    def prepared(frame: DataFrame) -> DataFrame:
        x = F.col("embedding")
        usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (frame.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
                .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.cast("array<double>").alias("embedding"))
                .mapInArrow(scaled, "vec_id long, label long, place long, vector array<int>"))

    order = ["place", "vec_id"]
    zones = stored(prepared(vectors).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "file string, row_group int, low array<int>, high array<int>, low_label long, high_label long"), "block-zones")
    zone_folder = zones.inputFiles()[0].rsplit("/", 1)[0] if zones.inputFiles() else ""
    anchors = numbered(prepared(vectors.filter(is_anchor)).dropDuplicates(), "anchors", *order)
    groups = anchors.count() // GROUP + 1  # each a task of its own, as reading blocks takes the time and not the anchors' size
    return anchors.withColumn("group", F.floor(F.col("position") / GROUP)).repartition(groups, "group").groupBy("group").applyInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
