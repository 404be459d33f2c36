"""Database files, integrity and capacity checks.

All checks join small catalog tables (databases, files, objects) keyed by
(server, database_id); the only large inputs are page and history tables,
which are filtered before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import as_datetime, last_days, ts_literal

FILE_TYPE_LABELS = {"ROWS": "Data", "LOG": "Log", "FILESTREAM": "FileStream", "FULLTEXT": "FullText"}
UNLIMITED_SIZES = (-1, 268435456)


def _label(col, labels: dict, default=None):
    expr = None
    for key, label in labels.items():
        expr = F.when(col == key, F.lit(label)) if expr is None else expr.when(col == key, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def database_files(databases: DataFrame, master_files: DataFrame, file_usage: DataFrame,
                   filegroups: DataFrame) -> DataFrame:
    """Each database file: type label, total and free MB (pages div 128,
    free at least counted from 1 MB), growth as ``n%`` or ``nMB``, maximum
    size in MB (NULL when unlimited) and its filegroup."""
    dbs = databases.select("server", "database_id", F.col("name").alias("database_name"))
    fg = filegroups.select("server", "database_id", "data_space_id", F.col("data_space_id").alias("fg_id"),
                           F.col("name").alias("fg_name"), F.col("type_desc").alias("fg_type"),
                           F.col("is_default").alias("fg_default"))
    files = (master_files.join(dbs, ["server", "database_id"])
             .join(file_usage, ["server", "database_id", "file_id"], "left")
             .join(fg, ["server", "database_id", "data_space_id"], "left"))
    mb = F.expr("size div 128")
    return files.select(
        "server", "database_name", F.col("name").alias("file_name"), "physical_name",
        _label(F.col("type_desc"), FILE_TYPE_LABELS, "unknown").alias("file_type"),
        mb.alias("total_size"),
        (F.greatest(mb, F.lit(1)) - F.expr("coalesce(used_pages, 0) div 128")).alias("free_space"),
        F.when(F.col("is_percent_growth"), F.concat(F.col("growth").cast("string"), F.lit("%")))
        .otherwise(F.concat(F.expr("growth div 128").cast("string"), F.lit("MB"))).alias("growth_units"),
        F.when(F.col("max_size").isin(*UNLIMITED_SIZES), F.lit(None))
        .otherwise(F.expr("max_size div 128")).alias("max_size"),
        "fg_id", "fg_name", "fg_type", "fg_default")


# Labels of suspect-page event types.
SUSPECT_EVENT_LABELS = {
    1: "823 error caused by an operating system CRC error or 824 error other than a bad checksum or a torn page",
    2: "Bad checksum",
    3: "Torn Page",
    4: "Restored (The page was restored after it was marked bad)",
    5: "Repaired (DBCC repaired the page)",
    7: "Deallocated by DBCC",
}


def corruption_issues(suspect_pages: DataFrame, databases: DataFrame, master_files: DataFrame,
                      as_of, days: int = 7) -> DataFrame:
    """Suspect pages updated in the last ``days`` days, with their database,
    file path and event label (NULL for unlabelled types)."""
    pages = suspect_pages.filter(last_days(F.col("last_update_date"), as_of, days))
    return (pages.join(databases.select("server", "database_id", F.col("name").alias("database_name")),
                       ["server", "database_id"])
            .join(master_files.select("server", "database_id", "file_id",
                                      F.col("physical_name").alias("physical_file_path")),
                  ["server", "database_id", "file_id"])
            .select("server", "database_name", "file_id", "physical_file_path", "page_id",
                    _label(F.col("event_type"), SUSPECT_EVENT_LABELS).alias("event_description"),
                    "error_count", F.col("last_update_date").alias("last_updated")))


def last_checkdb(boot_page_fields: DataFrame, databases: DataFrame) -> DataFrame:
    """For online databases other than tempdb: every recorded last-known-good
    consistency check time, numbered in ascending order."""
    online = databases.filter((F.col("state") == 0) & (F.col("database_id") != 2)).select(
        "server", "database_id", F.col("name").alias("database_name"))
    checks = (boot_page_fields.filter(F.col("field") == "dbi_dbccLastKnownGood")
              .join(online, ["server", "database_id"])
              .select("server", "database_id", "database_name",
                      F.col("value").try_cast("timestamp_ntz").alias("last_known_good")))
    w = Window.partitionBy("server", "database_id").orderBy(F.col("last_known_good").asc_nulls_first())
    return checks.select("server", "database_name", "last_known_good", F.row_number().over(w).alias("row_num"))


# Largest value of each integer type an identity column can have.
INTEGER_TYPE_MAXIMA = (("tinyint", 255), ("smallint", 32767), ("int", 2147483647),
                       ("bigint", 9223372036854775807))


def identity_exhaustion(identity_columns: DataFrame, objects: DataFrame, databases: DataFrame, *,
                        pct: float = 80) -> DataFrame:
    """Identity columns above ``pct`` percent of their type's maximum in
    online user databases. The ratio is taken in decimal and rounded to
    seven places before scaling to percent; shipped tables and unused
    columns are skipped."""
    maxima = identity_columns.sparkSession.createDataFrame(
        list(INTEGER_TYPE_MAXIMA), "type_name string, max_value bigint")
    dbs = databases.filter((F.col("database_id") > 4) & (F.col("state") == 0)).select(
        "server", "database_id", F.col("name").alias("database_name"))
    tables = objects.filter(~F.col("is_ms_shipped")).select(
        "server", "database_id", "object_id", "schema_name", F.col("name").alias("table_name"))
    ratio = (F.col("last_value").cast("decimal(19,0)") / F.col("max_value").cast("decimal(19,0)")) \
        .cast("decimal(9,7)") * 100
    rows = (identity_columns.filter(F.col("last_value").isNotNull())
            .join(F.broadcast(maxima), "type_name")
            .join(tables, ["server", "database_id", "object_id"])
            .join(dbs, ["server", "database_id"])
            .withColumn("pct_used", ratio)
            .filter(F.col("pct_used") > pct))
    note = F.concat_ws("", F.col("schema_name"), F.lit("."), F.col("table_name"), F.lit("."), F.col("name"),
                       F.lit(" ("), F.col("type_name"), F.lit(") has reached "),
                       F.col("pct_used").cast("string"), F.lit("%"))
    return rows.select("server", F.lit("MaxIdentity").alias("type"), "database_name",
                       F.col("pct_used").cast("double").alias("pct_used"), note.alias("note"))


def sequence_exhaustion(sequences: DataFrame, databases: DataFrame, server_properties: DataFrame, *,
                        pct: float = 80, min_major_version: int = 11) -> DataFrame:
    """Sequences whose current value is above ``pct`` percent of their
    maximum (floating point), on servers of major version 11 and later; in
    the identity report's shape."""
    major = (server_properties.filter(F.col("name") == "ProductVersion")
             .select("server", F.split_part(F.col("value"), F.lit("."), F.lit(1)).try_cast("int").alias("major"))
             .groupBy("server").agg(F.max("major").alias("major")))
    dbs = databases.filter((F.col("database_id") > 4) & (F.col("state") == 0)).select(
        "server", "database_id", F.col("name").alias("database_name"))
    used = F.try_divide(F.col("current_value").cast("double"), F.col("maximum_value").cast("double")) * 100
    rows = (sequences.join(major.filter(F.col("major") >= min_major_version), "server", "left_semi")
            .join(dbs, ["server", "database_id"])
            .withColumn("pct_used", used).filter(F.col("pct_used") > pct))
    note = F.concat(F.col("name"), F.lit(" ("), F.col("type_name"), F.lit(") has reached "),
                    F.format_number(F.col("pct_used"), 2), F.lit("%"))
    return rows.select("server", F.lit("MaxSequence").alias("type"), "database_name", "pct_used",
                       note.alias("note"))


# Files shipped with the server that are never attached as databases.
SHIPPED_FILE_NAMES = ("32veaiq8.mdf", "ku5zi-bj.mdf", "wakslhwn.ldf", "w1ilinrh.ldf")
DATABASE_FILE_SUFFIXES = (".mdf", ".ndf", ".ldf")


def normalise_path(col):
    """Lower-case path with doubled backslashes collapsed."""
    return F.lower(F.regexp_replace(col, r"\\\\+", r"\\"))


def orphaned_files(os_files: DataFrame, master_files: DataFrame, server_properties: DataFrame, as_of, *,
                   skipped_names: Sequence[str] = SHIPPED_FILE_NAMES) -> DataFrame:
    """Data and log files on a Windows host's disks that no database of the
    host's single instance uses, largest first. Skips drive C, the recycle
    bin, template folders and files shipped with the server."""
    props = server_properties.groupBy("server").agg(
        F.max(F.when(F.col("name") == "HostPlatform", F.col("value"))).alias("platform"))
    host = F.split_part(F.col("server"), F.lit("\\"), F.lit(1))
    per_host = props.withColumn("host", host).groupBy("host").agg(
        F.count(F.lit(1)).alias("instances"), F.max("platform").alias("platform"))
    hosts = per_host.filter((F.col("instances") == 1) & (F.col("platform") == "Windows")).select("host")
    used = master_files.select(F.split_part(F.col("server"), F.lit("\\"), F.lit(1)).alias("host"),
                               normalise_path(F.col("physical_name")).alias("k"))
    path = normalise_path(F.col("os_file"))
    name = F.substring_index(path, "\\", -1)
    folder = F.expr("substring(lower(os_file), 1, length(os_file) - length(substring_index(os_file, '\\\\', -1)))")
    candidates = (os_files.join(hosts, "host", "left_semi")
                  .withColumn("k", path)
                  .filter(path.endswith(".mdf") | path.endswith(".ndf") | path.endswith(".ldf"))
                  .filter(~path.startswith("c:") & ~path.contains(":\\$recycle.bin\\")
                          & ~folder.endswith("binn\\template\\") & ~name.isin([n.lower() for n in skipped_names])))
    orphans = candidates.join(used, ["host", "k"], "left_anti")
    return orphans.select(
        "host", "os_file", "dt_modified", "size_mb",
        F.datediff(ts_literal(as_datetime(as_of)), F.col("dt_modified")).alias("days_old")
    ).orderBy(F.col("size_mb").desc(), "host", "os_file")
