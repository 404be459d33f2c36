"""Aligning collections whose layout differs by server version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.schemas import EXTRA_TABLES, TABLES


def align(frames: Sequence[DataFrame], schema_ddl: str) -> DataFrame:
    """Union frames by column name, missing columns as NULL, then cast to
    the declared schema (extra columns are dropped)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    fields = [f.strip().split(" ", 1) for f in _split_fields(schema_ddl)]
    cols = []
    for name, dtype in fields:
        col = F.col(name) if name in out.columns else F.lit(None)
        cols.append(col.cast(dtype).alias(name))
    return out.select(*cols, *([F.col("snapshot_date")] if "snapshot_date" in out.columns else []))


def _split_fields(ddl: str) -> list[str]:
    """Top-level ``name type`` items of a DDL field list."""
    items, depth, current = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            items.append(current)
            current = ""
        else:
            current += ch
    if current.strip():
        items.append(current)
    return items


def snapshot_scan(spark: SparkSession, layout_paths: Sequence[str], table: str,
                  snapshot_date: str | None = None) -> DataFrame:
    """One relation over all servers for ``table`` from folders written by
    collectors of different server versions (each partitioned by
    ``snapshot_date``). Layouts are aligned to the declared schema with
    missing columns NULL. A given date is selected by partition pruning; by
    default every server's own latest snapshot is taken, as servers may be
    collected on different days. A folder that cannot be read is an error."""
    frames = [spark.read.parquet(path) for path in layout_paths]
    ddl = TABLES.get(table) or EXTRA_TABLES[table]
    aligned = align(frames, ddl)
    if snapshot_date is None:
        owner = "server" if "server" in aligned.columns else "host"
        latest = aligned.groupBy(owner).agg(F.max("snapshot_date").alias("snapshot_date"))
        return aligned.join(latest, [owner, "snapshot_date"], "left_semi").select(*aligned.columns)
    return aligned.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
