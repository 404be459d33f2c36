"""Job, host, incident and digest operators on small rows built here (all
values are invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.operators import hosts, jobs
from fleetscope.plans import reports
from fleetscope.schemas import EXTRA_TABLES


def day(month: int, day: int, hour: int = 0, minute: int = 0, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)


def step(number, target=0, outcome=1, date=0, time=0, subsystem="TSQL", command="EXEC dbo.load"):
    return (number, f"step {number}", subsystem, command, target, outcome, date, time)


def job_rows(spark, *rows):
    """Jobs from (job_id, fields) pairs; what is not given is plain."""
    plain = {"server": "s", "name": "job", "enabled": True, "description": "x", "category": "misc",
             "steps": [], "activity": [], "alerts": [], "schedules": []}
    names = ["server", "job_id", "name", "enabled", "description", "category", "steps", "activity", "alerts", "schedules"]
    full = [{**plain, "job_id": job_id, **fields} for job_id, fields in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], EXTRA_TABLES["jobs"])


def log_rows(spark, *rows):
    return spark.createDataFrame([("s", *r) for r in rows], EXTRA_TABLES["job_log"])


def test_step_two_unreachable(spark):
    found = jobs.job_step_reachability(job_rows(spark, ("j", {"steps": [step(3), step(1, target=3), step(2)]}))).collect()
    assert {r.step_id: r.is_reachable for r in found} == {1: True, 2: False, 3: True}


def test_midnight_is_a_valid_run_time(spark):
    df = spark.createDataFrame([(20240131, 0), (20240230, 0), (0, 0), (20240131, 60)], "d int, t int")
    got = [r[0] for r in df.select(jobs.agent_datetime(F.col("d"), F.col("t"))).collect()]
    assert got == [day(1, 31), None, None, None]


def test_start_of_idle_and_running_jobs(spark):
    session, old = day(1, 1), day(1, 1, year=2023)
    steps = [step(1, date=20240105, time=10000), step(2, date=20240104, time=0)]
    found = jobs.job_last_start(job_rows(
        spark, ("idle", {"steps": steps, "activity": [(session, day(1, 5), day(1, 5, 1), day(1, 5, 2), 1, None, None)]}),
        ("running", {"steps": steps, "activity": [(session, None, day(1, 5, 1), None, 1, None, None)]}),
        ("last step done", {"steps": steps, "activity": [(session, None, day(1, 5, 1), None, 2, None, None)]}),
        ("earlier session", {"steps": steps, "activity": [(old, None, day(1, 5, 1), None, None, None, None)]}),
        ("never", {"steps": [step(1), step(2, date=20240104)]}), ("no steps", {}))).collect()
    assert {r.job_id: (r.start_time, r.run_requested_date, r.is_running) for r in found} == {
        "idle": (day(1, 5, 1), day(1, 5), False), "running": (day(1, 4), None, True),
        "last step done": (day(1, 5, 1), None, False), "earlier session": (day(1, 5, 1), None, False),
        "never": (None, None, False)}


def test_unused_jobs_month_boundaries(spark):
    def ran(at, due=None):
        return [(day(1, 1), None, None, None, None, at, due)]
    found = jobs.unused_jobs(job_rows(
        spark, ("old", {"activity": ran(day(12, 31, year=2022)), "enabled": False}), ("recent", {"activity": ran(day(1, 1, year=2023))}),
        ("overdue", {"activity": ran(day(1, 1), day(1, 30))}), ("never ran", {"activity": ran(None)}),
        ("kept", {"activity": ran(None), "description": "do not delete"}), ("alert", {"activity": ran(None), "alerts": ["a"]}),
        ("no category", {"activity": ran(None), "category": None}), ("no activity", {})), day(1, 31)).collect()
    assert {(r.job_id, r.status, r.last_run) for r in found} == {
        ("old", "Disabled ***", day(12, 31, year=2022)), ("overdue", "Enabled", day(1, 1)), ("never ran", "Enabled", None)}


def test_maintenance_errors_of_the_newest_runs(spark):
    log = log_rows(spark, (4, "plan", "night_ly", "A", day(1, 2), "four"), (2, "plan", "night_ly", "B", day(1, 1), "two "),
                   (2, "plan", "night_ly", "B", day(1, 1), "two "), (1, "plan", "night_ly", "A", day(1, 1), "old"),
                   (5, "plan", "night_ly", "A", day(1, 2), None), (6, "plan", "clean", "A", day(1, 2), None),
                   (3, "plan", "clean", "A", day(1, 1), "gone"))
    named = job_rows(spark, ("a", {"name": "Night_Ly.Sub"}), ("b", {"name": "nightxly"}), ("c", {"name": "clean.A"}))
    assert [tuple(r) for r in jobs.maintenance_plan_errors(named, log).collect()] == [("s", "a", "two four")]


def test_package_last_error(spark):
    log = log_rows(spark, (1, "package", "load.dtsx", "OnError", day(1, 1), "first"), (2, "package", "Load.dtsx", "OnError", day(1, 1), "second"),
                   (3, "package", "Load.dtsx", "OnWarning", day(1, 1), "warning"))
    steps = [step(1, command='/FILE "\\\\share\\etl\\Load.DTSX" /X b.dtsx'), step(2), step(3, command="other.dtsx")]
    found = jobs.package_last_error(job_rows(spark, ("j", {"steps": steps})), log).collect()
    assert {(r.step_id, r.package_name, r.message) for r in found} == {(1, "Load.dtsx", "second"), (3, "other.dtsx", None)}


def test_failed_steps_with_message_and_caller(spark):
    plan = '/SQL "Maintenance Plans\\Nightly"'
    failed = {"steps": [step(1, outcome=0, date=20240131)], "description": "runs the Report Server feed",
              "alerts": ["pager", "mail"], "schedules": ["daily", "adhoc"]}
    found = jobs.failed_job_steps(job_rows(
        spark, ("a", {"name": "load", **failed}), ("off", {**failed, "enabled": False}),
        ("b", {"name": "nightly", "steps": [step(1, date=20240131, command=plan, subsystem="SSIS")]}),
        ("c", {"name": "stale", "steps": [step(1, date=20240131), step(2, outcome=0, date=20240130)]})),
        log_rows(spark, (1, "step", "a", "1", day(1, 31), "early"), (2, "step", "a", "1", day(1, 31), "boom"),
                 (3, "plan", "Nightly", "A", day(1, 31), "index failed"))).collect()
    assert {tuple(r) for r in found} == {
        ("s", "load", 1, "step 1", "Failed", day(1, 31), "Transact-SQL script (T-SQL)", "boom", f"Report Server, Alert - {alert}, Schedule - adhoc")
        for alert in ("pager", "mail")} | {
        ("s", "nightly", 1, "step 1", "Succeeded + Minor Errors", day(1, 31), "Maintenance Plans(SSIS)", "index failed", "")}


def host_row(spark, counters=(), disks=(), output=()):
    return spark.createDataFrame([("h", list(counters), list(disks), list(output))], EXTRA_TABLES["host_snapshots"])


def test_deadlock_counter_of_padded_names(spark):
    found = hosts.deadlock_count(host_row(spark, counters=[
        ("h\\a", "MSSQL$A:Locks  ", "Number of Deadlocks/sec ", "_Total ", 0), ("h", "SQLServer:Locks", "Number of Deadlocks/sec", "Page", 3)]))
    assert [tuple(r) for r in found.collect()] == [("h\\a", 0)]


def test_disk_rounding_and_labels(spark):
    found = hosts.disk_volumes(host_row(spark, disks=[
        ("D:", 3, 2 * 1024 ** 3, 134217728, ""), ("E:", 2, 1, 1, "usb"), ("F:", 3, 0, 0, "empty"), (None, 3, 1, 1, "hidden")]))
    assert [tuple(r) for r in found.collect()] == [
        ("h", "D:", 2.0, 0.12, "Local Disk", 93.75, 6.25), ("h", "F:", 0.0, 0.0, "empty", None, None)]


def test_program_listing_split(spark):
    lines = ["Name      Vendor    Version", "R&D  Tool   Acme      1.0  ", None, "   ", "0 Bare tool 1      2.1"]
    found = hosts.installed_programs(host_row(spark, output=[("wmic", "product get name,vendor,version", lines), ("wmic", "os", ["x"])]))
    assert [tuple(r) for r in found.collect()] == [("h", "R&D  Tool", "Acme", "1.0"), ("h", "0 Bare tool 1", "2.1", None)]


def test_dir_listing(spark):
    def line(time, size, name):
        return f"{time:20}{size:>18} {name}"
    lines = [line("01/02/2024  03:04 PM", "5", "no folder"), " Volume in drive D is Data", " Directory of D:\\db ", None,
             line("01/02/2024  12:04 AM", "2097152", "A b.mdf"), line("13/02/2024  03:04 PM", "2097152", "bad date"),
             line("01/02/2024  03:04 PM", "<DIR>", "sub"), "               1 File(s)      2097152 bytes",
             " Directory of D:\\db\\sub", line("01/02/2024 03:04 PM", "1", "c.ldf")]
    found = hosts.dir_listing_ingest(host_row(spark, output=[("dir", "D:", lines)])).collect()
    assert [(r.os_file, r.dt_modified, r.size_mb) for r in found] == [
        ("D:\\db\\A b.mdf", day(1, 2, 0, 4), 2), ("D:\\db\\sub\\c.ldf", day(1, 2, 15, 4), 0)]


def test_collection_diagnostics_and_digest(spark):
    runs = spark.createDataFrame([("s", 1, "ScriptA", "script", None, 15), ("s", 2, "ScriptB", "script", None, 61),
                                  ("s", 3, "Disks", "builtin", None, 4), ("", 4, "Connect", "builtin", "timeout", 1)],
                                 "server string, seq long, subject string, kind string, error string, duration int")
    diag = {r.subject for r in reports.collection_diagnostics(runs).collect()}
    assert diag == {"ScriptB", "Disks"}  # a general message belongs to no server
    slow = "Query run successfully! but execution has been taking too long({} sec)"
    digest = {r.server: (r.error_count, r.digest) for r in reports.error_digest(runs.union(runs)).collect()}
    assert digest == {"s": (2, f"ScriptB: {slow.format(61)}\nDisks: {slow.format(4)}"), "": (1, "Connect: timeout")}
