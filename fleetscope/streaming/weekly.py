"""Restartable streams that keep weekly counts and latest-backup tables.

Each stream reads its table as files arrive and, in ``foreachBatch``, stores what
the batch changes in the result: counts to add or take away, or newest backups.
The current table is the merge of all changes. Where a batch must know earlier
rows (copies of a line, a header that arrives after its message), they are kept
by week, and only the weeks that the batch touches are read.

Every batch has a folder of its own, which a replay after a failure replaces, so
a restart counts nothing twice. Rows of any age count in their own week. Changes
are merged into one table every ``MERGE_EVERY`` batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.functions.text import null_safe_keys, week_start
from fleetscope.operators import errorlog, events
from fleetscope.schemas import TABLES
from fleetscope.sources.load import path_exists

#: Batches after which their changes become one table.
MERGE_EVERY = 50
#: Files that a batch takes at most.
BATCH_FILES = 100


def stream_source(spark: SparkSession, root: str, name: str, batch_files: int = BATCH_FILES) -> DataFrame:
    """The table ``name`` under ``root`` as a file stream. A single-file table
    is addressed through a glob so the source watches its folder for that name only."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if not os.path.isdir(path):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", batch_files).parquet(path)


class ChangeLog:
    """``foreachBatch`` sink that stores each batch's changes of a table.

    ``changes(batch, batch_id)`` gives them, and ``merge`` combines the changes
    of several batches into fewer rows of the same columns.
    """

    def __init__(self, path: str, changes: Callable[[DataFrame, int], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 merge_every: int = MERGE_EVERY):
        self.path, self.changes, self.merge, self.merge_every = path.rstrip("/"), changes, merge, merge_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.changes(batch, batch_id).write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        if batch_id % self.merge_every == self.merge_every - 1:
            self._current(batch.sparkSession, batch_id).write.mode("overwrite").parquet(f"{self.path}/merged/batch={batch_id}")

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """Ids of the batches that have a folder of this kind."""
        if not path_exists(spark, f"{self.path}/{kind}"):
            return []
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in system.listStatus(folder)]
        return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))

    def _current(self, spark: SparkSession, last: int) -> DataFrame:
        """The table after batch ``last``. What was merged at ``last`` itself isn't used, as it may be unfinished."""
        merged = max((b for b in self._batches(spark, "merged") if b < last), default=-1)
        folders = [f"{self.path}/changes/batch={b}" for b in self._batches(spark, "changes") if merged < b <= last]
        if merged >= 0:
            folders.append(f"{self.path}/merged/batch={merged}")
        return self.merge(spark.read.parquet(*folders))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current table, or nothing before the first batch."""
        batches = self._batches(spark, "changes")
        return self._current(spark, batches[-1]) if batches else None


def landed(rows: DataFrame, path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store a batch's rows by their ``week``; return them and the earlier rows of the same weeks."""
    spark = rows.sparkSession
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("week")
     .parquet(f"{path}/rows/batch={batch_id}"))
    every = spark.read.schema(StructType([*rows.schema]).add("batch", "long")).parquet(f"{path}/rows")
    new = every.filter(F.col("batch") == batch_id)
    weeks = [r.week for r in new.select("week").distinct().collect()]  # a few dozen at most
    return new.drop("batch"), every.filter((F.col("batch") < batch_id) & F.col("week").isin(weeks)).drop("batch")


def run_stream(source: DataFrame, sink: ChangeLog, checkpoint: str) -> None:
    """Process everything available now, then stop (restart resumes)."""
    query = (source.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def summed(*groups: str, count: str) -> Callable[[DataFrame], DataFrame]:
    """Merge of changed counts; what adds up to nothing goes."""
    return lambda changes: changes.groupBy(*groups).agg(F.sum(count).alias(count)).filter(F.col(count) != 0)


WEEKLY_ERRORLOG_GROUPS = ["server", "week_start", "message", "error", "severity", "state"]


def _message_counts(lines: DataFrame, sign: int) -> DataFrame:
    coded = errorlog.errorlog_attach_codes(errorlog.dedupe_lines(lines))
    return (coded.withColumn("week_start", week_start(F.col("log_date")))
            .groupBy("server", "week_start", F.col("text").alias("message"), "error", "severity", "state")
            .agg((F.count(F.lit(1)) * sign).alias("count")))


def errorlog_changes(path: str) -> ChangeLog:
    """Weekly message counts. A line or header changes only what its server and process logged at the same
    time, so those lines are counted without and with the batch."""
    merge = summed(*WEEKLY_ERRORLOG_GROUPS, count="count")

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.filter(F.col("log_date").isNotNull() & F.col("text").isNotNull())
        new, earlier = landed(rows.withColumn("week", F.to_date(week_start(F.col("log_date")))), path, batch_id)
        touched = new.select(*errorlog.HEADER_KEY).distinct()
        earlier = earlier.alias("e").join(touched.alias("t"), null_safe_keys("e", "t", errorlog.HEADER_KEY), "left_semi")
        return merge(_message_counts(earlier.unionByName(new), 1).unionByName(_message_counts(earlier, -1)))

    return ChangeLog(path, changes, merge)


def errorlog_weekly_stream(spark: SparkSession, root: str, path: str, batch_files: int = BATCH_FILES) -> DataFrame:
    """Weekly (Saturday to Friday) counts of error-log messages per server,
    codes attached from header lines, maintained by a restartable stream
    over ``<root>/error_log``. Returns the current weekly table."""
    sink = errorlog_changes(f"{path}/weekly")
    run_stream(stream_source(spark, root, "error_log", batch_files), sink, f"{path}/progress")
    table = sink.read(spark)
    if table is None:
        return spark.createDataFrame([], "server string, week_start timestamp_ntz, message string, "
                                         "error string, severity string, state string, count bigint")
    return table.select(*WEEKLY_ERRORLOG_GROUPS, "count")


def event_changes(path: str) -> ChangeLog:
    """Weekly event counts, to which a batch adds the records that no earlier batch had."""
    merge = summed("host", "week_start", "log_type", "event_msg", count="event_count")

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.filter(events.database_event_filter()).withColumn("week", F.to_date(week_start(F.col("time_generated"))))
        new, earlier = landed(rows, path, batch_id)
        key = ["week", *events.EVENT_KEY]
        fresh = new.dropDuplicates(events.EVENT_KEY).join(earlier.select(*key), key, "left_anti")
        return (fresh.groupBy("host", week_start(F.col("time_generated")).alias("week_start"), F.col("log_name").alias("log_type"),
                              events.event_message().alias("event_msg")).agg(F.count(F.lit(1)).alias("event_count")))

    return ChangeLog(path, changes, merge)


def os_event_weekly_stream(spark: SparkSession, root: str, path: str, batch_files: int = BATCH_FILES) -> DataFrame:
    """Weekly counts of critical and error events of database and cluster
    sources per host, log and ``source - message``, kept by a restartable
    stream over ``<root>/os_events``."""
    sink = event_changes(f"{path}/weekly")
    run_stream(stream_source(spark, root, "os_events", batch_files), sink, f"{path}/progress")
    table = sink.read(spark)
    if table is None:
        return spark.createDataFrame([], "host string, week_start timestamp_ntz, log_type string, "
                                         "event_msg string, event_count bigint")
    return table.select("host", "week_start", "log_type", "event_msg", "event_count")


BACKUP_KEY = ["server", "database_name", "backup_class"]


def _latest_in(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("backup_finish_date", "media_set_id", "type", "is_copy_only", "physical_device_name"))
    return rows.groupBy(*BACKUP_KEY).agg(best.alias("b")).select(*BACKUP_KEY, "b.*")


def _latest_of_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    t = F.col("type")
    cls = F.when(t.isin("D", "I"), F.lit("D")).when(t == "L", F.lit("L"))
    return _latest_in(batch.withColumn("backup_class", cls).filter(F.col("backup_class").isNotNull()))


def backup_latest_stream(spark: SparkSession, root: str, path: str, batch_files: int = BATCH_FILES) -> DataFrame:
    """Per server, database (name as stored) and class ('D' full or
    differential, 'L' log): the latest backup seen so far (ties: larger
    media_set_id), kept by a restartable stream over ``<root>/backup_sets``.
    A batch stores the newest backup of each key it has and reads nothing
    else; an older row arriving later never wins the merge."""
    sink = ChangeLog(f"{path}/latest", _latest_of_batch, _latest_in)
    run_stream(stream_source(spark, root, "backup_sets", batch_files), sink, f"{path}/progress")
    table = sink.read(spark)
    cols = [*BACKUP_KEY, "type", F.col("backup_finish_date").alias("last_backup_time"), "is_copy_only",
            "physical_device_name", "media_set_id"]
    if table is None:
        return spark.createDataFrame([], "server string, database_name string, backup_class string, "
                                         "type string, last_backup_time timestamp_ntz, is_copy_only boolean, "
                                         "physical_device_name string, media_set_id bigint")
    return table.select(*cols)
