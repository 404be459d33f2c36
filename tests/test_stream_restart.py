import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from fleetscope.schemas import TABLES
from fleetscope.streaming import weekly


def _write(spark, rows, folder):
    spark.createDataFrame(rows, TABLES["error_log"]).coalesce(1).write.mode("append").parquet(folder)


def test_restart_with_late_rows_and_split_headers(spark):
    # Invented log lines for the test: a header that arrives one file after
    # its message, a copy of a line in a later file, and a row ten days late.
    t = dt.datetime(2026, 12, 5, 10, 0, 0)
    late = dt.datetime(2026, 11, 28, 9, 0, 0)
    src = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(src, "error_log.parquet")
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = [
        ("s1", 0, 11, t, "spid5", "Something failed."),
        ("s1", 0, 20, t, "spid5", "Other line"),
    ]
    _write(spark, first, table)
    r1 = {tuple(r) for r in weekly.errorlog_weekly_stream(spark, src, out).collect()}
    assert ("s1", dt.datetime(2026, 12, 5), "Something failed.", "", "", "", 1) in r1

    second = [
        ("s1", 0, 10, t, "spid5", "Error: 50000, Severity: 16, State: 1."),
        ("s1", 0, 20, t, "spid5", "Other line"),
        ("s1", 1, 3, late, None, "Late line"),
        ("s1", 1, 4, None, "spid9", "No date"),
    ]
    _write(spark, second, table)
    r2 = {tuple(r) for r in weekly.errorlog_weekly_stream(spark, src, out).collect()}
    assert r2 == {
        ("s1", dt.datetime(2026, 12, 5), "Something failed.", "50000", "16", "1", 1),
        ("s1", dt.datetime(2026, 12, 5), "Other line", "50000", "16", "1", 1),
        ("s1", dt.datetime(2026, 11, 28), "Late line", "", "", "", 1),
    }
    r3 = {tuple(r) for r in weekly.errorlog_weekly_stream(spark, src, out).collect()}
    assert r3 == r2


def test_saturday_week_start(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 1, 1, 23, 0),), (dt.datetime(2027, 1, 2, 0, 0),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(weekly.week_start(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 12, 26), dt.datetime(2027, 1, 2)]


def test_many_small_batches_equal_one_large_one(spark, tmp_path, monkeypatch):
    # Invented lines: copies, headers and rows of three weeks, dealt over files at random.
    monkeypatch.setattr(weekly.ChangeLog.__init__, "__defaults__", (3,))
    draw = random.Random(9)
    start = dt.datetime(2026, 12, 1)
    rows = []
    for k in range(300):
        when = start + dt.timedelta(hours=draw.randrange(0, 500, 50))
        text = f"Error: {k % 3}, Severity: 16, State: 1." if k % 7 == 0 else f"Message {k % 4}"
        rows.append(("s1" if k % 3 else "s2", 0, k, when, draw.choice(["spid1", None]), text))
    rows += rows[::5]
    draw.shuffle(rows)
    small, large = tmp_path / "small", tmp_path / "large"
    for k in range(0, len(rows), 45):
        _write(spark, rows[k:k + 45], str(small / "error_log.parquet"))
    _write(spark, rows, str(large / "error_log.parquet"))
    batches = weekly.errorlog_weekly_stream(spark, str(small), str(tmp_path / "a"), batch_files=1)
    assert len(list((tmp_path / "a/weekly/changes").glob("batch=*"))) == 8
    assert len(list((tmp_path / "a/weekly/merged").glob("batch=*"))) == 2
    whole = weekly.errorlog_weekly_stream(spark, str(large), str(tmp_path / "b"))
    assert sorted(map(tuple, batches.collect())) == sorted(map(tuple, whole.collect()))


def test_a_replayed_batch_counts_once_and_reads_only_its_weeks(spark, tmp_path):
    rows = [("s", 0, k, dt.datetime(2026, 11, 1 + k), "spid1", "Text") for k in range(20)]
    log = spark.createDataFrame(rows, TABLES["error_log"])
    sink = weekly.errorlog_changes(str(tmp_path / "weekly"))
    sink(log.filter("line_no < 15"), 0)
    for _ in range(2):  # as after a failure
        sink(log.filter("line_no >= 15"), 1)
    assert sum(r["count"] for r in sink.read(spark).collect()) == 20
    new, earlier = weekly.landed(log.filter("line_no = 19").withColumn("week", F.to_date(weekly.week_start(F.col("log_date")))),
                                 str(tmp_path / "weekly"), 2)
    assert {r.week for r in earlier.collect()} == {r.week for r in new.collect()}
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "week" in plan.split("PartitionFilters: [")[1].split("]")[0]
