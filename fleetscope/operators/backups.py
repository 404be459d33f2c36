"""Backup recency per database and backup class, per server and across the
replicas of an availability group.

The backup history is the large input; it is reduced to one row per
(server, database, class) with a partial aggregate before any join, so the
joins only see as many rows as there are databases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import as_datetime, fold, ts_literal

NEVER = "1900-01-01 00:00:00"


def backup_class(type_col: str = "type"):
    """'D' for full and differential backups, 'L' for log backups."""
    t = F.col(type_col)
    return F.when(t.isin("D", "I"), F.lit("D")).when(t == "L", F.lit("L"))


def latest_backups(backup_sets: DataFrame, server_col: str = "server") -> DataFrame:
    """Latest backup per (server, folded database name, class); ties go to
    the larger media_set_id. Repeated rows do not change a maximum."""
    latest = F.max(F.struct("backup_finish_date", "media_set_id", "type", "is_copy_only",
                            "physical_device_name"))
    return (backup_sets
            .withColumn("backup_class", backup_class())
            .filter(F.col("backup_class").isNotNull())
            .groupBy(F.col(server_col).alias("server"), fold(F.col("database_name")).alias("db_key"),
                     "backup_class")
            .agg(latest.alias("b")))


def covered_databases(databases: DataFrame) -> DataFrame:
    """Databases whose backups are checked: not tempdb (id 2), not a
    snapshot, not offline (state 6)."""
    return databases.filter(
        (F.col("database_id") != 2) & F.col("source_database_id").isNull() & (F.col("state") != 6)
    ).select("server", "database_id", "name", "recovery_model", fold(F.col("name")).alias("db_key"))


def _report(dbs: DataFrame, latest: DataFrame) -> DataFrame:
    full = dbs.join(latest.filter(F.col("backup_class") == "D"), ["server", "db_key"], "left")
    full = full.select(
        "server", F.col("name").alias("database_name"), F.lit("D").alias("backup_class"),
        F.col("b.type").alias("type"),
        F.coalesce(F.col("b.backup_finish_date"), ts_literal(NEVER)).alias("last_backup_time"),
        F.when(~F.col("b.is_copy_only"), F.col("b.physical_device_name")).alias("physical_device_name"))
    logs = (dbs.filter(F.col("recovery_model") != 3)
            .join(latest.filter(F.col("backup_class") == "L"), ["server", "db_key"], "inner")
            .select("server", F.col("name").alias("database_name"), F.lit("L").alias("backup_class"),
                    F.col("b.type").alias("type"), F.col("b.backup_finish_date").alias("last_backup_time"),
                    F.when(~F.col("b.is_copy_only"), F.col("b.physical_device_name"))
                    .alias("physical_device_name")))
    return full.unionByName(logs)


def last_backup(databases: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Latest backup of each database per class ('D' full or differential,
    'L' log unless the recovery model is simple), with the type and device
    of that backup (no device for a copy-only backup). A database never
    backed up gets class 'D' at 1900-01-01. Names match ignoring case and
    trailing blanks."""
    return _report(covered_databases(databases), latest_backups(backup_sets))


def replica_edges(nodes: DataFrame, servers: DataFrame) -> DataFrame:
    """(server, node) pairs: every replica of a server plus the server itself
    (a standalone server is its own only node)."""
    own = servers.select("server", F.col("server").alias("node"))
    return nodes.select("server", "node").unionByName(own).distinct()


def cluster_last_backup(databases: DataFrame, backup_sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """As ``last_backup`` but counting backups taken on any replica of the
    server's availability group. Per-node maxima are computed first and only
    then fanned out through the replica edges (a handful per server)."""
    per_node = latest_backups(backup_sets).withColumnRenamed("server", "node")
    edges = replica_edges(nodes, databases.select("server").distinct())
    merged = (edges.join(per_node, "node")
              .groupBy("server", "db_key", "backup_class").agg(F.max("b").alias("b")))
    return _report(covered_databases(databases), merged)


def restore_gaps(databases: DataFrame, backup_sets: DataFrame, as_of, *, days: int = 63,
                 max_gap: dt.timedelta = dt.timedelta(hours=36)) -> DataFrame:
    """Spans of the last ``days`` longer than ``max_gap`` in which a database
    gained no point it could be restored to.

    A full backup always gives such a point, a differential one only after a
    full one that is not copy-only, and a log backup after any full one. What
    came first decides, so two minima per database replace a walk over its history.
    """
    since, until = ts_literal(as_datetime(as_of) - dt.timedelta(days=days)), ts_literal(as_of)
    done, kind = F.col("backup_finish_date"), F.col("type")
    history = backup_sets.select("server", fold(F.col("database_name")).alias("db_key"), done.alias("at"), kind, "is_copy_only")
    bases = history.filter(kind == "D").groupBy("server", "db_key").agg(
        F.min("at").alias("first_full"), F.min(F.when(~F.col("is_copy_only"), F.col("at"))).alias("first_base"))
    usable = ((kind == "D") | (kind == "I") & (F.col("first_base") < F.col("at")) | (kind == "L") & (F.col("first_full") < F.col("at")))
    points = history.join(bases, ["server", "db_key"]).filter(usable).select("server", "db_key", "at").distinct()
    inside = points.filter((F.col("at") > since) & (F.col("at") < until)).withColumn("has_restore_point", F.lit(True))
    before = points.filter(F.col("at") <= since).select("server", "db_key", F.lit(True).alias("has_restore_point")).distinct()
    covered = covered_databases(databases).select("server", "database_id", F.col("name").alias("database_name"), "db_key")
    starts = (covered.join(before, ["server", "db_key"], "left").withColumn("at", since)
              .withColumn("has_restore_point", F.coalesce("has_restore_point", F.lit(False)))
              .unionByName(covered.join(inside, ["server", "db_key"])))
    following = F.lead("at").over(Window.partitionBy("server", "database_id").orderBy("at"))
    return (starts.withColumn("gap_end", F.coalesce(following, until)).filter(F.col("gap_end") - F.col("at") > F.lit(max_gap))
            .select("server", "database_id", "database_name", F.col("at").alias("gap_start"), "gap_end", "has_restore_point"))
