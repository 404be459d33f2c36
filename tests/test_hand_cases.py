"""Edge cases on small rows built here (all values are invented for the tests)."""

import datetime as dt

from fleetscope.operators import accounts, backups, errorlog, inventory, storage, workload
from fleetscope.plans import reports
from fleetscope.schemas import EXTRA_TABLES, TABLES

AS_OF = dt.datetime(2024, 1, 31)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES.get(name) or EXTRA_TABLES[name])


def test_wait_thresholds(spark):
    waits = _df(spark, "waits", [("s", "A", 1000), ("s", "B", 1999), ("s", "SLEEP_TASK", 9_000_000)])
    assert [tuple(r) for r in workload.wait_stats(waits).collect()] == [("s", "B", 1)]


def test_wait_top_k_ties_by_type(spark):
    waits = _df(spark, "waits", [("s", "B", 5000), ("s", "A", 5000), ("s", "C", 4000), ("t", "Z", 2000)])
    got = sorted(tuple(r) for r in workload.wait_stats(waits, k=1).collect())
    assert got == [("s", "A", 5), ("t", "Z", 2)]


def test_header_codes_first_header_wins(spark):
    t = dt.datetime(2024, 1, 30, 10, 0)
    log = _df(spark, "error_log", [
        ("s", 0, 1, t, "Logon", "Error: 18456, Severity: 14, State: 8."),
        ("s", 0, 2, t, "Logon", "Error: 17806, Severity: 20, State: 14."),
        ("s", 0, 3, t, "Logon", "Login failed for user 'x'."),
        ("s", 0, 4, t, "spid9", "Error: 1, Severity: 1, State: 1."),
        ("s", 0, 5, t, None, "alone"),
        ("s", 0, 6, None, None, None),
    ])
    got = sorted(tuple(r)[5:] for r in errorlog.errorlog_attach_codes(log).collect())
    assert got == [("Login failed for user 'x'.", "18456", "14", "8"), ("alone", "", "", "")]


def test_denoise_window_and_rules(spark):
    old = AS_OF - dt.timedelta(days=7)
    log = _df(spark, "error_log", [
        ("s", 0, 1, old, "spid1", "kept?"),
        ("s", 0, 2, AS_OF, "spid1", "Starting up database 'x'."),
        ("s", 0, 3, AS_OF, "spid1", "Clearing tempdb database.   "),
        ("s", 0, 4, AS_OF, "Login", "anything"),
        ("s", 0, 5, AS_OF, None, "kept"),
        ("s", 0, 6, AS_OF, "spid1", "FAIL_PAGE_ALLOCATION 1"),
    ])
    got = [r.text for r in errorlog.errorlog_denoise(log, AS_OF).collect()]
    assert got == ["kept"]


def test_summary_templates_and_lists(spark):
    t = AS_OF - dt.timedelta(hours=1)
    msg = ("SQL Server has encountered {} occurrence(s) of I/O requests taking longer than 15 seconds to "
           "complete on file [D:\\{}.mdf] in database id {}.")
    log = _df(spark, "error_log", [
        ("s", 0, 1, t, "spid1", msg.format(3, "a", 7)),
        ("s", 0, 2, t, "spid2", msg.format(9, "b", 5)),
        ("s", 0, 2, t, "spid2", msg.format(9, "b", 5)),
    ])
    rows = errorlog.errorlog_summary(log, AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.message.startswith("SQL Server has encountered occurrence(s)")
    assert (r["count"], r.databases, r.user_names, r.process_info) == (2, "5, 7", "", "spid2")


def test_memory_pressure_groups_and_empty_server(spark):
    t = AS_OF - dt.timedelta(hours=2)
    log = _df(spark, "error_log", [
        ("a", 0, i, t, "spid1", "There is insufficient system memory in resource pool 'default' x") for i in range(3)
    ] + [("a", 0, 10 + i, t, "spid1", "Failed allocate pages: FAIL_PAGE_ALLOCATION 1") for i in range(2)])
    servers = spark.createDataFrame([("a",), ("b",)], "server string")
    got = {r.server: r.max_count for r in errorlog.memory_pressure(log, servers, AS_OF).collect()}
    assert got == {"a": 3, "b": None}


def test_three_copies_make_three_pairs(spark):
    dbs = _df(spark, "databases", [("s", 5, "db", 0, "ONLINE", None, 1, "FULL", None, None, "CHECKSUM", 150,
                                    False, False, False, True, True)])
    idx = _df(spark, "indexes", [("s", 5, 1, i, f"ix{i}", "NONCLUSTERED", False, False) for i in (2, 3, 4, 5)])
    cols = _df(spark, "index_columns", [("s", 5, 1, i, c, k) for i in (2, 3, 4) for c, k in ((10, 1), (11, 2))]
               + [("s", 5, 1, 5, 11, 1), ("s", 5, 1, 5, 10, 2)])
    usage = _df(spark, "index_usage", [("s", 5, 1, 2, 7, 1)])
    objs = _df(spark, "objects", [("s", 5, 1, "dbo", "t", "U", False)])
    got = workload.duplicate_indexes(idx, cols, usage, objs, dbs).collect()
    assert sorted((r.index_name, r.exact_duplicate) for r in got) == [("ix2", "ix3"), ("ix2", "ix4"), ("ix3", "ix4")]
    assert {r.duplicate_seeks for r in got} == {0}


def test_identity_threshold_is_strict(spark):
    dbs = _df(spark, "databases", [("s", 5, "db", 0, "ONLINE", None, 1, "FULL", None, None, "CHECKSUM", 150,
                                    False, False, False, True, True)])
    objs = _df(spark, "objects", [("s", 5, 1, "dbo", "a", "U", False), ("s", 5, 2, "dbo", "b", "U", False)])
    ids = _df(spark, "identity_columns", [("s", 5, 1, "Id", "tinyint", 204), ("s", 5, 2, "Id", "tinyint", 205)])
    got = storage.identity_exhaustion(ids, objs, dbs).collect()
    assert [round(r.pct_used, 5) for r in got] == [80.39216]


def test_backup_never_and_copy_only(spark):
    dbs = _df(spark, "databases", [
        ("s", 5, "never", 0, "ONLINE", None, 3, "SIMPLE", None, None, "CHECKSUM", 150, False, False, False, True, True),
        ("s", 6, "Copy ", 0, "ONLINE", None, 1, "FULL", None, None, "CHECKSUM", 150, False, False, False, True, True),
    ])
    sets = _df(spark, "backup_sets", [
        ("s", "copy", "D", dt.datetime(2024, 1, 1), False, 1, "d1"),
        ("s", "COPY", "I", dt.datetime(2024, 1, 2), True, 2, "d2"),
    ])
    got = {(r.database_name, r.backup_class): (r.type, r.last_backup_time, r.physical_device_name)
           for r in backups.last_backup(dbs, sets).collect()}
    assert got == {("never", "D"): (None, dt.datetime(1900, 1, 1), None),
                   ("Copy ", "D"): ("I", dt.datetime(2024, 1, 2), None)}


def test_cluster_backup_takes_latest_replica(spark):
    dbs = _df(spark, "databases", [
        (s, 5, "app", 0, "ONLINE", None, 3, "SIMPLE", None, None, "CHECKSUM", 150, False, False, False, True, True)
        for s in ("n1", "n2")])
    sets = _df(spark, "backup_sets", [("n1", "app", "D", dt.datetime(2023, 12, 31), False, 1, "old"),
                                      ("n2", "app", "D", dt.datetime(2024, 1, 2), False, 9, "new")])
    nodes = spark.createDataFrame([("n1", "n2"), ("n2", "n1")], "server string, node string")
    got = {r.server: (r.last_backup_time, r.physical_device_name)
           for r in backups.cluster_last_backup(dbs, sets, nodes).collect()}
    assert got == {"n1": (dt.datetime(2024, 1, 2), "new"), "n2": (dt.datetime(2024, 1, 2), "new")}


def test_replica_sid_mismatch_both_sides(spark):
    logins = _df(spark, "server_principals", [
        ("n1", 20, "app", "0xaa", "S", "SQL_LOGIN", False, None),
        ("n2", 21, "app", "0xbb", "S", "SQL_LOGIN", False, None),
        ("n1", 22, "only_here", "0xcc", "S", "SQL_LOGIN", False, None),
    ])
    props = _df(spark, "server_properties", [("n1", "IsIntegratedSecurityOnly", "0"),
                                             ("n2", "IsIntegratedSecurityOnly", "0")])
    nodes = spark.createDataFrame([("n1", "n2"), ("n2", "n1"), ("n1", "n1")], "server string, node string")
    got = sorted((r.server, r.other_server) for r in accounts.replica_sid_mismatch(logins, props, nodes).collect())
    assert got == [("n1", "n2"), ("n2", "n1")]


def test_missing_default_database_ignores_null_and_case(spark):
    logins = _df(spark, "server_principals", [
        ("s", 20, "a", "0x1", "S", "SQL_LOGIN", False, None),
        ("s", 21, "b", "0x2", "S", "SQL_LOGIN", False, "SALES "),
        ("s", 22, "c", "0x3", "S", "SQL_LOGIN", False, "gone"),
    ])
    dbs = _df(spark, "databases", [("s", 5, "sales", 0, "ONLINE", None, 1, "FULL", None, None, "CHECKSUM", 150,
                                    False, False, False, True, True)])
    got = [r.login_name for r in accounts.missing_default_database(logins, dbs).collect()]
    assert got == ["c"]


def test_byte_and_clock_formatting(spark):
    df = spark.createDataFrame([(1_000_000_000, 2600)], "b long, mhz int")
    r = df.select(inventory.format_bytes(df.b).alias("m"), inventory.format_ghz(df.mhz).alias("g")).first()
    assert (r.m, r.g) == ("953 MB", "2.60 GHz")


def test_section_xml_values_and_names(spark):
    df = spark.createDataFrame([("s", True, "true", None, 1)], "server string, flag boolean, word string, "
                                                             "empty string, `a b` int")
    xml = reports.section_xml(df, "Sec").first().xml
    assert xml == "<Sec_Data><flag>1</flag><word>true</word><empty/><Column4>1</Column4></Sec_Data>"


def test_top_query_duration_and_text(spark):
    stats = _df(spark, "query_stats", [("s", "h", "p", 0, -1, 2, 0, 0, 0, 0, 5_900_000, dt.datetime(2024, 1, 1)),
                                       ("s", "h", "p", 4, 9, 1, 0, 0, 0, 0, 0, dt.datetime(2024, 1, 1))])
    texts = _df(spark, "sql_texts", [("s", "h", None, "abcdefgh")])
    dbs = _df(spark, "databases", [])
    rows = {(r.statement_start_offset, r.check_type): r for r in workload.top_queries(stats, texts, dbs).collect()}
    assert rows[(0, "CPU")].avg_duration == 2 and rows[(0, "CPU")].query_text == "abcdefgh"
    assert rows[(4, "CPU")].query_text == "cde"


def test_missing_index_score(spark):
    sugg = spark.createDataFrame(
        [("s", "p", 1, 1, "select", 9.9, "[d]", "[dbo]", "[t]", "[a]", None, None, 10, 100, 50,
          dt.datetime(2024, 1, 1))],
        "server string, plan_handle string, statement_id int, hint_no int, code string, impact double, "
        "database_name string, schema_name string, table_name string, equality_columns string, "
        "inequality_columns string, include_columns string, execution_count long, total_logical_reads long, "
        "total_worker_time long, last_execution_time timestamp_ntz")
    r = workload.missing_indexes(sugg).first()
    assert r.improvement_measure == 45000.0 and "([a])" in r.create_index_statement


def test_database_files_sizes(spark):
    dbs = _df(spark, "databases", [("s", 5, "db", 0, "ONLINE", None, 1, "FULL", None, None, "CHECKSUM", 150,
                                    False, False, False, True, True)])
    files = _df(spark, "master_files", [("s", 5, 1, "f", "D:\\f.mdf", "ROWS", 100, 10, True, -1, 1)])
    usage = _df(spark, "file_usage", [("s", 5, 1, 50)])
    fgs = _df(spark, "filegroups", [])
    r = storage.database_files(dbs, files, usage, fgs).first()
    assert (r.total_size, r.free_space, r.max_size, r.growth_units) == (0, 1, None, "10%")
