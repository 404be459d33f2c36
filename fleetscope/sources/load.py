"""Landing collected telemetry into stored tables.

Every load validates keys, sends rows it cannot place to a quarantine
table, drops repeated rows and merges into the stored copy with an
anti-join, so loading the same input again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.schemas import KEYS, TABLES
from fleetscope.sources.tables import read_table


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether data was stored under ``path``, with or without a success marker."""
    if not path_exists(spark, path):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return any(f.getPath().getName()[0] not in "_." for f in listed)


def merge_new_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                   partition_by: list[str] | None = None) -> None:
    """Append the rows whose key is not stored yet (idempotent merge).

    When the table is partitioned, only stored partitions within the range
    of the new rows are read.
    """
    if has_table(spark, path):
        stored = spark.read.parquet(path).select(*((partition_by or []) + key))
        for column in partition_by or []:
            low, high = rows.agg(F.min(column), F.max(column)).first()
            stored = stored.filter(F.col(column).between(F.lit(low), F.lit(high)))
        rows = rows.join(stored, (partition_by or []) + key, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def errorlog_load(spark: SparkSession, error_log: DataFrame, path: str) -> DataFrame:
    """Land error-log rows into ``path``/lines partitioned by ``log_day``;
    rows without a log_date go to ``path``/quarantine. Each line
    (server, archive_no, line_no) is stored once; text and process are
    kept exactly. Returns the stored table."""
    key = KEYS["error_log"]
    cols = ["server", "archive_no", "line_no", "log_date", "process_info", "text"]
    rows = error_log.select(*cols).dropDuplicates(key).checkpoint()  # read again by both merges
    good = rows.filter(F.col("log_date").isNotNull()).withColumn("log_day", F.to_date("log_date"))
    bad = rows.filter(F.col("log_date").isNull())
    merge_new_rows(spark, good, f"{path}/lines", key, ["log_day"])
    merge_new_rows(spark, bad, f"{path}/quarantine", key)
    return spark.read.parquet(f"{path}/lines").select(*cols, "log_day")


LOAD_RESULT_SCHEMA = ("table_name string, rows_read bigint, rows_quarantined bigint, "
                      "duplicates_dropped bigint, rows_written bigint")


FINGERPRINT = ["_long_hash", "_short_hash"]


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add two hashes that tell rows apart by all their columns, NULLs included."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    values = [*columns, *[c.isNull() for c in columns]]
    return df.withColumns({"_long_hash": F.xxhash64(*values), "_short_hash": F.hash(*values)})


def load_table(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Land one table; return its one-row load report.

    Copies are counted by fingerprint, so the shuffle carries 13 bytes a row
    whatever the table's columns. Only rows that have copies are shuffled
    whole; all others go straight from the input to the stored table.
    """
    columns = df.columns
    bad = F.lit(False)
    for k in KEYS[name]:
        bad = bad | F.col(k).isNull()
    marked = with_fingerprint(df).withColumn("_bad", bad)
    counts = marked.groupBy(*FINGERPRINT, "_bad").agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    # a written table has a known size, so that Spark can tell whether it is small enough to broadcast
    counts.filter("_copies > 1").select(*FINGERPRINT, "_copies").write.mode("overwrite").parquet(f"{path}/{name}_repeated")
    repeated = spark.read.parquet(f"{path}/{name}_repeated")
    single = marked.join(repeated, FINGERPRINT, "left_anti").withColumn("_copies", F.lit(1).cast("long"))
    rows = single.unionByName(marked.join(repeated, FINGERPRINT).dropDuplicates(FINGERPRINT))
    targets = ((f"{path}/{name}", ~F.col("_bad"), columns), (f"{path}/{name}_quarantine", F.col("_bad"), [*columns, "_copies"]))
    for target, wanted, kept in targets:
        part = rows.filter(wanted)
        if has_table(spark, target):
            stored = with_fingerprint(spark.read.parquet(target).select(*columns))
            part = part.join(stored.select(*FINGERPRINT), FINGERPRINT, "left_anti")
        part.select(*kept).write.mode("append").parquet(target)

    def total(value, where) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")

    return counts.agg(
        F.lit(name).alias("table_name"), total(F.col("_copies"), F.lit(True)).alias("rows_read"),
        total(F.col("_copies"), F.col("_bad")).alias("rows_quarantined"),
        total(F.col("_copies") - 1, ~F.col("_bad")).alias("duplicates_dropped"),
        total(F.lit(1), ~F.col("_bad")).alias("rows_written"))


def fleet_table_load(spark: SparkSession, root: str, path: str, tables=tuple(TABLES)) -> DataFrame:
    """Land every telemetry table under ``root`` into ``path`` and return one
    report row per table: rows read, quarantined (NULL key column),
    duplicates dropped and rows written; read = quarantined + dropped +
    written. Rerunning on the same input adds nothing to the stored tables."""
    reports = [load_table(spark, name, read_table(spark, root, name), path) for name in tables]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
