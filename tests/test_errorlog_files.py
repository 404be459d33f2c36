"""Raw error-log files; the log lines are made up for the test."""

import datetime

import pytest

from fleetscope.sources.errorlog_files import errorlog_ingest, read_log_lines, render_errorlog

LOG = "server string, archive_no int, line_no long, log_date timestamp_ntz, process_info string, text string"


def log_rows(count, server="a\\b"):
    start = datetime.datetime(2027, 1, 1)
    return [(server, k % 2, k // 2 + 1, start + datetime.timedelta(seconds=k), None if k % 3 == 0 else f"spid{k}",
             f"message {k}\n  second line" + "\n\n2027 is no date" * (k % 4)) for k in range(count)]


@pytest.fixture
def small_splits(spark):
    """Let a task read only 700 bytes of a file."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_log_in_several_files_keeps_its_order_and_lines_without_process(spark, tmp_path):
    rows = log_rows(60)
    render_errorlog(spark.createDataFrame(rows, LOG), str(tmp_path / "logs"), file_records=4)
    lines = read_log_lines(spark, str(tmp_path / "logs"))
    assert lines.select("path").distinct().count() >= 15
    assert sorted(map(tuple, errorlog_ingest(lines).collect()), key=str) == sorted(rows, key=str)


def test_tasks_share_a_file_and_number_its_records_as_one(spark, tmp_path, small_splits):
    rows = log_rows(200, "h+1 x") + log_rows(3, "other")
    render_errorlog(spark.createDataFrame(rows, LOG).coalesce(1), str(tmp_path / "logs"))
    lines = read_log_lines(spark, str(tmp_path / "logs"))
    assert lines.rdd.getNumPartitions() > 10
    assert sorted(map(tuple, errorlog_ingest(lines).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_utf_16_files_with_letters_that_hold_a_line_feed(spark, tmp_path, small_splits, newline):
    folder = tmp_path / "server_key=s/archive=0"
    folder.mkdir(parents=True)
    texts = [f"text {k} ਊĊ é" + "\n  more" * (k % 3) for k in range(60)]
    lines = [f"2027-01-01 00:00:{k:02d}.5 spid{k} {text}" for k, text in enumerate(texts)]
    (folder / "a.log").write_bytes(b"\xff\xfe" + ("lost\n" + "\n".join(lines) + "\n").replace("\n", newline).encode("utf-16-le"))
    (folder / "b.log").write_bytes(f"lost too{newline}2027-01-02 00:00:00 x last".encode())
    found = sorted(map(tuple, errorlog_ingest(read_log_lines(spark, str(tmp_path))).collect()))
    assert [r[5] for r in found] == [*texts, "last"]
    assert [r[2] for r in found] == list(range(1, 62))
