"""Helpers the corpus operators share: stored intermediate tables and text as byte arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

#: Text handled at once inside a task, in bytes; the work arrays are about 40 times as large.
SLICE_BYTES = 1 << 20


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before, and it gives Spark the table's true size for later joins.
    Every call writes a folder of its own; the deployment clears the folder
    that ``spark.checkpoint.dir`` names.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that tasks open for a path or URI below the shared checkpoint folder."""
    if path.startswith("/") or path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column (null: empty) into runs of whole texts.

    Yields the first row's index, the UTF-8 bytes of the run and the offsets
    of its texts in them. A text longer than ``most_bytes`` is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def numbered(frame: DataFrame, name: str, *order: str) -> DataFrame:
    """Store ``frame`` with each row's ``position`` (from 0) in ascending ``order``.

    Rows are counted per task and the counts are summed up, so no task sees all
    rows. Rows equal in ``order`` keep the positions they got when stored.
    """
    task, row = F.shiftright(F.monotonically_increasing_id(), 33), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = stored(frame.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("task", task).withColumn("row", row), name)
    return placed.join(F.broadcast(bases(placed.groupBy("task").agg(F.count("*").alias("rows")), "rows")), "task").withColumn(
        "position", F.col("row") + F.col("base")).drop("task", "row", "base")


def bases(counts: DataFrame, total: str, *groups: str) -> DataFrame:
    """Replace ``total`` in ``counts``, a table with one row per task (and group), by ``base``: its sum over earlier tasks."""
    before = Window.partitionBy(*groups).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("base", F.coalesce(F.sum(total).over(before), F.lit(0)).cast("long")).drop(total)
