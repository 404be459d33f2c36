"""Stored results, reports and user checks on small rows (all values are made up for the tests)."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.errors import AnalysisException

from fleetscope.operators import errorlog, inventory, storage, workload
from fleetscope.plans import jobs, reports
from fleetscope.schemas import TABLES
from fleetscope.session import output_location
from fleetscope.sources import load
from fleetscope.sources.snapshot import snapshot_scan

WEEK = dt.datetime(2024, 1, 31)
LOG = TABLES["error_log"]


def test_summary_of_one_week_only_with_text_names(spark, tmp_path):
    at = [WEEK - dt.timedelta(days=d) for d in (1, 20)]
    rows = [("007", 0, 1, at[0], "spid5", "Disk slow"), ("008", 0, 1, at[1], "spid5", "Disk slow")]
    spark.createDataFrame(rows, LOG).write.parquet(f"{tmp_path}/error_log.parquet")
    new = [r.server for r in jobs.errorlog_summary_job(spark, str(tmp_path), WEEK).collect()]
    old = [r.server for r in jobs.errorlog_summary_job(spark, str(tmp_path), WEEK - dt.timedelta(days=19)).collect()]
    again = [r.server for r in jobs.errorlog_summary_job(spark, str(tmp_path), WEEK).collect()]
    assert (new, old, again) == (["007"], ["008"], ["007"])


def test_report_keeps_rank_and_host_events(spark, tmp_path):
    servers = spark.createDataFrame([("h1\\APP",), ("h2",)], "server string")
    waits = spark.createDataFrame([("h1\\APP", w, t) for w, t in (("A", 5), ("B", 90), ("C", 7))],
                                  "server string, wait_type string, wait_time long")
    events = jobs._per_instance(spark.createDataFrame([("h1", "disk & fan")], "host string, event_msg string"), servers)
    lines = reports.server_report(spark, {"WaitStats": waits, "EventViewer": events}, servers, str(tmp_path), WEEK)
    for folder in {r.server_key for r in lines.collect()}:
        text = "\n".join(r.value for r in spark.read.text(f"{tmp_path}/date=2024-01-31/server_key={folder}").collect())
        doc = ET.fromstring(text)
        if folder == "h1@APP":
            assert [e.text for e in doc.iter("wait_type")] == ["B", "C", "A"]
            assert [e.text for e in doc.iter("event_msg")] == ["disk & fan"]


def test_failing_checks_do_not_stop_others(spark):
    t = spark.createDataFrame([("s", "x;y")], "server string, v string")
    checks = {"cast": "SELECT server, CAST(v AS INT) AS n FROM t", "good": "SELECT server, v FROM t WHERE v = 'x;y';",
              "parse": "SELEC server"}
    sections, failed = reports.run_sql_checks(spark, checks, {"t": t})
    assert [tuple(r) for r in sections["good"].collect()] == [("s", "x;y")] and len(sections) == 1
    errors = {r.subject: r.error for r in failed.collect()}
    assert errors.keys() == {"cast", "parse"} and "SELEC" in errors["parse"] and "CAST_INVALID_INPUT" in errors["cast"]


def test_snapshot_of_each_server_and_unreadable_folder(spark, tmp_path):
    rows = [("a", "w", 1, "2024-01-01"), ("a", "w", 2, "2024-01-02"), ("b", "w", 3, "2024-01-01")]
    (spark.createDataFrame(rows, "server string, wait_type string, wait_time_ms long, snapshot_date string")
     .write.partitionBy("snapshot_date").parquet(f"{tmp_path}/w"))
    found = snapshot_scan(spark, [f"{tmp_path}/w"], "waits").collect()
    assert {(r.server, r.wait_time_ms) for r in found} == {("a", 2), ("b", 3)}
    with pytest.raises(AnalysisException):
        snapshot_scan(spark, [f"{tmp_path}/w", f"{tmp_path}/absent"], "waits")


def test_memory_patterns_match_short_texts(spark):
    rows = [("s", 0, i, WEEK, "spid1", "A significant part of SQL Server process memory has been paged out.") for i in (1, 2)]
    servers = spark.createDataFrame([("s",)], "server string")
    assert errorlog.memory_pressure(spark.createDataFrame(rows, LOG), servers, WEEK).first().max_count == 2


def test_login_state_ignores_headers_of_other_severity(spark):
    rows = [("s", 0, 1, WEEK, "Logon", "Error: 18456, Severity: 20, State: 1."),
            ("s", 0, 2, WEEK, "Logon", "Error: 18456, Severity: 14, State: 8."),
            ("s", 0, 3, WEEK, "Logon", "Login failed for user 'u'. Reason: no. [CLIENT: 10.0.0.1]")]
    assert errorlog.login_failure_summary(spark.createDataFrame(rows, LOG), WEEK).first().state == "8"


def test_missing_index_scores_beyond_38_digits_rank_first(spark):
    big = 9 * 10 ** 18
    row = lambda table, n: ("s", "d", "dbo", table, "[c]", None, None, n, n, n, 99.5, "q", WEEK)
    df = spark.createDataFrame([row("small", 10), row("huge", big)], """server string, database_name string,
        schema_name string, table_name string, equality_columns string, inequality_columns string, include_columns string,
        execution_count long, total_logical_reads long, total_worker_time long, impact double, code string,
        last_execution_time timestamp_ntz""")
    found = {r.object_name: r.improvement_measure for r in workload.missing_indexes(df).collect()}
    assert found["d.dbo.small"] == 9900.0 and found["d.dbo.huge"] == pytest.approx(9.9 * big ** 3)
    assert [r.object_name for r in workload.missing_indexes(df, k=1).collect()] == ["d.dbo.huge"]


def test_doubled_backslashes_name_the_same_file(spark):
    df = spark.createDataFrame([("D:\\\\Data\\\\A.mdf", "d:\\data\\a.mdf")], "a string, b string")
    assert df.filter(storage.normalise_path(df.a) == storage.normalise_path(df.b)).count() == 1


def test_inventory_returns_the_stored_name(spark):
    lists = spark.createDataFrame([("c", '{"defaultConnectionString": "initial catalog=m", "Servers": '
                                         '[{"connectionString": "DATA SOURCE=DC1-A\\\\share"}]}')], "collector_host string, json string")
    props = spark.createDataFrame([("dc1-a\\SHARE", "HostPlatform", "Linux")], TABLES["server_properties"])
    row = inventory.server_inventory(lists, props).first()
    assert (row.server, row.catalog, row.is_linux) == ("dc1-a\\SHARE", "m", True)


def test_digest_counts_each_run_once(spark):
    runs = spark.createDataFrame([("s", i, "check", "script", "failed", 1) for i in (1, 2)],
                                 "server string, seq long, subject string, kind string, error string, duration int")
    assert reports.error_digest(runs).first().error_count == 2


def test_location_of_a_remote_source_is_stable(spark, tmp_path, monkeypatch):
    here = output_location(spark, "job", "s3://bucket/fleet")
    monkeypatch.chdir(tmp_path)
    assert output_location(spark, "job", "s3://bucket/fleet") == here


def test_the_lines_of_a_busy_server_fill_several_files_in_order(spark, tmp_path):
    rows = spark.range(5000).selectExpr("'busy' AS server", "id AS n").union(spark.range(3).selectExpr("'a\\\\b' AS server", "id"))
    servers = rows.select("server").distinct()
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = reports.server_report(spark, {"Rows": rows, "Empty": rows.limit(0)}, servers, str(tmp_path), dt.date(2027, 1, 2), compress=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found.count() == 5003 + 2 * 6
    files = sorted((tmp_path / "date=2027-01-02/server_key=busy").glob("part-*"))
    lines = "".join(f.read_text() for f in files).splitlines()
    assert len(files) > 2 and lines[:4] == ["<Report>", "<Empty>", "</Empty>", "<Rows>"] and lines[-2:] == ["</Rows>", "</Report>"]
    assert len(set(lines[4:-2])) == 5000 and all(line.startswith("<Rows_Data>") for line in lines[4:-2])


def test_rows_that_differ_only_in_the_place_of_a_null_are_loaded_apart(spark, tmp_path):
    rows = [("s", t, None, "d", 1) for t in [dt.datetime(2027, 1, 1)]] + [("s", dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 1), None, 1)]
    rows += [rows[0]] * 2 + [(None, dt.datetime(2027, 1, 1), None, None, 1)] * 2
    table = spark.createDataFrame(rows, TABLES["trace_events"])
    for _ in range(2):
        report = load.load_table(spark, "trace_events", table, str(tmp_path))
        assert tuple(report.first()) == ("trace_events", 6, 2, 2, 2)
        assert spark.read.parquet(str(tmp_path / "trace_events")).count() == 2
        assert [r["_copies"] for r in spark.read.parquet(str(tmp_path / "trace_events_quarantine")).collect()] == [2]
