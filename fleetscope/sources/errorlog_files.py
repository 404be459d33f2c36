"""Reading raw error-log files into error-log rows.

Layout: one folder per server and archive,
``<root>/server_key=<server, '\\' written as '@'>/archive=<n>/<files>``.
A record starts ``yyyy-MM-dd HH:mm:ss[.fraction] <process> <text>``;
a line that does not start with a timestamp continues the record before it
(stack dumps and other multi-line messages). The process may be empty. A large
log is several files, in the order of their names, each beginning with a record.
UTF-16 files with a byte-order mark and UTF-8 files are both read.

Files are read in splits, so several tasks share a large one. Records are numbered
within each split; sums over the splits before it turn that into the position in
the whole log, and lines at the start of a split join the last record before it.
Lines are bytes until their record is whole, as UTF-16 letters may hold a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_REGEX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?) (\S*) ([\s\S]*)$"

#: Bytes of a line that tell whether a record starts there.
START_BYTES = 64
#: Records of a rendered file.
FILE_RECORDS = 100_000


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all log files under ``root`` as ``path``, ``split`` (where the
    part of the file begins that one task reads), ``last`` (whether it is the
    file's last one), ``seq`` (ascending within a split) and ``line`` (bytes
    without the line feed)."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return lines.select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
                        F.col("_metadata.file_block_start").alias("split"),
                        F.expr("_metadata.file_block_start + _metadata.file_block_length >= _metadata.file_size").alias("last"),
                        F.monotonically_increasing_id().alias("seq"),
                        F.col("value").cast("binary").alias("line"))


def _utf16_text(record: Column) -> Column:
    """Text of a record's bytes. They begin with the second byte of the line feed before it, or with the file's mark."""
    lead = F.when(F.hex(F.substring(record, 1, 2)) == "FFFE", 3).when(F.hex(F.substring(record, 1, 1)) == "00", 2).otherwise(1)
    return F.decode(F.substring(record, lead, F.length(record)), "UTF-16LE")


def errorlog_ingest(log_lines: DataFrame) -> DataFrame:
    """Rows ``server, archive_no, line_no, log_date, process_info, text``
    from ``log_lines`` as ``read_log_lines`` gives them. ``line_no`` is the
    record's position in its log, over all its files; lines before the first
    record of a file are dropped."""
    server_key = F.url_decode(F.replace(F.regexp_extract("path", r"server_key=([^/]+)", 1), F.lit("+"), F.lit("%2B")))
    marked = (log_lines.filter((F.col("split") == 0) & (F.hex(F.substring("line", 1, 2)) == "FFFE"))
              .select("path", F.lit(True).alias("utf16")).distinct())
    lines = log_lines.join(marked, "path", "left").withColumn("utf16", F.coalesce("utf16", F.lit(False)))
    # dates are plain ASCII, so they show in any single-byte reading, without the zeros of UTF-16
    start = F.translate(F.decode(F.substring("line", 1, START_BYTES), "ISO-8859-1"), "\0", "")
    starts = start.rlike(r"^(\xFF\xFE|\xEF\xBB\xBF)?\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? ").cast("long")
    order = Window.partitionBy("path", "split").orderBy("seq")
    # the window and the grouping share their keys, so the lines are shuffled once
    lines = (lines.withColumn("nth", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next", F.lead("seq").over(order))
             # the second byte of a UTF-16 file's last line feed is no line
             .filter(~(F.col("last") & F.col("next").isNull() & F.col("utf16") & (F.hex("line") == "00"))))
    parts = lines.groupBy("path", "split", "nth").agg(
        F.min("utf16").alias("utf16"), F.array_sort(F.collect_list(F.struct("seq", "line"))).alias("lines"))
    parts = parts.select("path", "split", "nth", "utf16", F.col("lines.line").alias("lines"))

    splits = (log_lines.groupBy("path", "split").agg(F.sum(starts).alias("records"))
              .withColumn("server", F.replace(server_key, F.lit("@"), F.lit("\\")))
              .withColumn("archive_no", F.regexp_extract("path", r"archive=(\d+)", 1).cast("int")))
    before = (Window.partitionBy("server", "archive_no").orderBy(F.length("path"), "path", "split")
              .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("base", F.coalesce(F.sum("records").over(before), F.lit(0))).drop("records")
    parts = parts.join(splits, ["path", "split"]).withColumn("line_no", F.col("nth") + F.col("base"))

    # at most one part per split goes on with a record of an earlier one
    rests = parts.filter("nth = 0").groupBy("path", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("split", "lines"))).alias("rests"))
    rests = rests.select("path", "line_no", F.flatten("rests.lines").alias("rest"))
    records = parts.filter("nth > 0").join(rests, ["path", "line_no"], "left")
    whole = F.concat("lines", F.coalesce("rest", F.array().cast("array<binary>")))
    joined = F.reduce(F.slice(whole, 2, F.size(whole)), F.element_at(whole, 1),
                      lambda done, line: F.concat(done, F.lit(b"\n"), line))
    text = F.array_join(F.transform(whole, lambda line: F.decode(line, "UTF-8")), "\n")
    raw = F.when(F.col("utf16"), _utf16_text(joined)).otherwise(F.ltrim(text, F.lit("\ufeff")))
    raw = F.regexp_replace(F.replace(raw, F.lit("\r\n"), F.lit("\n")), "\r\\z", "")
    records = records.withColumn("raw", raw)
    return records.select(
        "server", "archive_no", F.col("line_no").cast("long"),
        F.to_timestamp_ntz(F.regexp_extract("raw", RECORD_REGEX, 1)).alias("log_date"),
        F.nullif(F.regexp_extract("raw", RECORD_REGEX, 2), F.lit("")).alias("process_info"),
        F.regexp_extract("raw", RECORD_REGEX, 3).alias("text"))


def render_errorlog(error_log: DataFrame, root: str, file_records: int = FILE_RECORDS) -> None:
    """Write error-log rows as raw files in the layout above (the inverse of
    ``errorlog_ingest`` for rows with a date and text)."""
    rows = (error_log.filter(F.col("log_date").isNotNull() & F.col("text").isNotNull())
            .dropDuplicates(["server", "archive_no", "line_no"]))
    line = F.concat(F.date_format("log_date", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" "),
                    F.coalesce("process_info", F.lit("")), F.lit(" "), F.col("text"))
    keys = ["server_key", "archive", "line_no"]
    (rows.select(F.replace(F.col("server"), F.lit("\\"), F.lit("@")).alias("server_key"),
                 F.col("archive_no").alias("archive"), "line_no", line.alias("value"))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .drop("line_no").write.mode("overwrite").option("maxRecordsPerFile", file_records).partitionBy("server_key", "archive").text(root))
