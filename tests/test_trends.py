"""Fleet-wide counts, job paths, recovery gaps, drift and statement shapes; small rows are invented for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from compare import assert_same

from fleetscope.functions import rules
from fleetscope.operators import backups, inventory, jobs, trends, workload
from fleetscope.plans import jobs as plans
from fleetscope.schemas import EXTRA_TABLES, TABLES

HEADERS = f"""(SELECT DISTINCT server, archive_no, line_no, log_date, regexp_extract(text, '{rules.ERROR_HEADER_REGEX}', 1) AS error,
  regexp_extract(text, '{rules.ERROR_HEADER_REGEX}', 2)::INT AS severity
  FROM error_log WHERE log_date IS NOT NULL AND regexp_matches(text, '{rules.ERROR_HEADER_REGEX}'))"""


@pytest.mark.parametrize("level,columns", [("total", []), ("datacenter", ["datacenter"]), ("host", ["datacenter", "host"]),
                                           ("server", ["datacenter", "host", "server"])])
def test_rollup_levels(spark, sf001, duck_sf001, level, columns):
    names = {"server": "server", "host": "split_part(server, '\\', 1)", "datacenter": "split_part(split_part(server, '\\', 1), '-', 1)"}
    groups = "".join(f", {names[c]} AS {c}" for c in columns)
    sql = f"""SELECT date_trunc('day', log_date) - to_days(((dayofweek(log_date) + 1) % 7)::INT) AS week_start{groups},
      count(*) AS error_count, count(*) FILTER (severity >= 17) AS severe_count, count(DISTINCT error) AS error_codes,
      count(DISTINCT h.server) AS servers FROM {HEADERS} h GROUP BY ALL""".replace("server AS server", "h.server AS server")
    found = plans.fleet_error_rollup_job(spark, sf001).filter(f"level = '{level}'")
    assert found.filter(" OR ".join(["1 = 0", *(f"{c} <> ''" for c in names if c not in columns)])).count() == 0
    assert_same(found, duck_sf001, sql, ["week_start", *columns, "error_count", "severe_count", "error_codes", "servers"])


def test_ranges_of_days_count_clients_once(spark, sf001, duck_sf001):
    found = {(r.first_day, r.last_day): r.clients for r in plans.client_sketches_job(spark, sf001).collect()}
    exact = duck_sf001.sql(r"""
      WITH c AS (SELECT DISTINCT log_date::DATE AS day, regexp_extract(text, '\[CLIENT: ([^\]]*)\]', 1) AS client
                 FROM error_log WHERE log_date IS NOT NULL AND regexp_matches(text, '\[CLIENT: [^\]]*\]')),
           d AS (SELECT DISTINCT day FROM c)
      SELECT a.day, b.day, count(DISTINCT client) FROM d a JOIN d b ON a.day <= b.day JOIN c ON c.day BETWEEN a.day AND b.day
      GROUP BY ALL""").fetchall()
    assert len(found) == len(exact) > 100
    assert max(abs(found[a, b] - n) / n for a, b, n in exact) < 0.05


def test_sketches_of_many_clients_stay_close(spark):
    t = dt.datetime(2027, 1, 1)
    log = spark.range(300_000).selectExpr("'s' AS server", "0 AS archive_no", "id AS line_no", f"TIMESTAMP_NTZ '{t}' AS log_date",
                                          "'x' AS process_info", "concat('a [CLIENT: ', id % 100000, ']') AS text")
    [row] = trends.client_error(log, trends.daily_clients(log)).collect()
    assert row.exact == 100_000 and row.error_pct < 2.5


def test_daily_activity_equals_sql_and_a_rerun_changes_nothing(spark, sf001, duck_sf001):
    duck_sf001.execute(f"CREATE OR REPLACE VIEW job_log AS SELECT * FROM read_parquet('{sf001}/job_log.parquet')")
    sql = f"""
      WITH e AS (
        SELECT server, log_date AS t, 'errors' AS k FROM {HEADERS}
        UNION ALL SELECT server, log_date, 'severe_errors' FROM {HEADERS} WHERE severity >= 17
        UNION ALL SELECT server, log_date, 'failed_logins' FROM (SELECT DISTINCT server, archive_no, line_no, log_date FROM error_log
          WHERE text LIKE 'Login failed for user %')
        UNION ALL SELECT server, start_time, CASE event_class WHEN 18 THEN 'restarts' ELSE 'growths' END
          FROM (SELECT DISTINCT * FROM trace_events WHERE event_class IN (18, 92, 93))
        UNION ALL SELECT server, backup_finish_date, 'backups' FROM (SELECT DISTINCT server, media_set_id, backup_finish_date FROM backup_sets)
        UNION ALL SELECT server, logged_at, unnest(CASE WHEN message LIKE 'The job failed%' THEN ['job_runs', 'failed_runs'] ELSE ['job_runs'] END)
          FROM (SELECT DISTINCT server, entry_id, logged_at, message FROM job_log WHERE kind = 'step' AND detail = '0')),
      d AS (SELECT server, t::DATE AS day, {', '.join(f"count(*) FILTER (k = '{c}') AS {c}" for c in trends.ACTIVITY)}
            FROM e WHERE t IS NOT NULL GROUP BY ALL)
      SELECT *, (SELECT sum(b.errors) FROM d b WHERE b.server = d.server AND b.day BETWEEN d.day - 6 AND d.day) AS errors_7_days FROM d"""
    for _ in range(2):
        assert_same(plans.server_daily_activity_job(spark, sf001), duck_sf001, sql)


def test_triage_ranks_share_a_place_on_ties(spark):
    t = dt.datetime(2027, 1, 1)
    servers = spark.createDataFrame([("a\\x",), ("b",), ("c",), ("d",), ("d",)], "server string")
    log = spark.createDataFrame([("b", 0, k, t, "x", "Error: 1, Severity: 20, State: 1.") for k in (1, 2, 2)] +
                                [("c", 0, 1, t, "x", "Error: 1, Severity: 16, State: 1.")], TABLES["error_log"])
    none, one = spark.createDataFrame([], "server string"), spark.createDataFrame([("a\\x",)], "server string")
    found = trends.fleet_triage(servers, log, dt.datetime(2027, 1, 2), stale_backups=one, failed_steps=none, failed_checks=none,
                                lost_defaults=none, full_disks=spark.createDataFrame([("a",), ("a",)], "host string"))
    assert {r.server: (r.priority, r.problem_kinds, r.severe_errors, r.full_disks) for r in found.collect()} == {
        "a\\x": (1, 2, 0, 2), "b": (2, 1, 2, 0), "c": (3, 0, 0, 0), "d": (3, 0, 0, 0)}


def walk(steps):
    """Positions and loops of steps given as {number: on-success target}."""
    order = sorted(steps)
    following = {s: (t if t in steps else None) if t else next((o for o in order if o > s), None) for s, t in steps.items()}
    positions, at = {}, order[0]
    while at is not None and at not in positions:
        positions[at], at = len(positions), following[at]
    loops = {}
    for s in order:
        at = following[s]
        for _ in order:
            at = following[at] if at is not None and at != s else at
        loops[s] = at == s
    return {(s, positions.get(s), loops[s]) for s in order}


def test_job_paths(spark):
    draw = random.Random(5)
    cases = [{1: 3, 2: 0, 3: 1, 4: 0}, {5: None}, {2: 2}] + [
        {s: draw.choice([0, None, *range(1, 9)]) for s in draw.sample(range(1, 9), draw.randint(1, 7))} for _ in range(60)]
    rows = [("s", str(k), "j", True, None, None, [(s, "n", "TSQL", None, t, 1, 0, 0) for s, t in case.items()], [], [], [])
            for k, case in enumerate([*cases, {}])]
    found = jobs.job_flow(spark.createDataFrame(rows, EXTRA_TABLES["jobs"])).collect()
    assert {(r.job_id, r.step_id, r.position, r.in_loop) for r in found} == {(str(k), *step) for k, c in enumerate(cases) for step in walk(c)}
    assert {(r.step_id, r.position, r.in_loop) for r in found if r.job_id == "0"} == {
        (1, 0, True), (2, None, False), (3, 1, True), (4, None, False)}


def test_restore_gaps(spark):
    def day(n, hour=0):
        return dt.datetime(2026, 12, 1, hour) + dt.timedelta(days=n)

    databases = [(name, number) for number, name in enumerate(["Full", "logs", "copy", "never", "old"], start=5)]
    rows = [("s", number, name, 0, "ONLINE", None, 1, "FULL", "0x01", "c", "CHECKSUM", 150, *[False] * 5) for name, number in databases]
    sets = [("full ", "D", day(3), False), ("full ", "D", day(3), False), ("FULL", "I", day(4, 12), False), ("full", "I", day(8), False),
            ("logs", "L", day(1), False), ("logs", "D", day(2), True), ("logs", "L", day(2), False), ("logs", "L", day(9), False),
            ("copy", "D", day(5), True), ("copy", "I", day(6), False), ("old", "D", day(-90), False), ("old", "X", day(5), False)]
    history = [("s", name, kind, at, copy, k, None) for k, (name, kind, at, copy) in enumerate(sets)]
    found = backups.restore_gaps(spark.createDataFrame(rows, TABLES["databases"]), spark.createDataFrame(history, TABLES["backup_sets"]),
                                 day(10), days=10)
    got = sorted((r.database_name, (r.gap_start - day(0)).days, (r.gap_end - day(0)).days, r.has_restore_point) for r in found.collect())
    assert got == [("Full", 0, 3, False), ("Full", 4, 8, True), ("Full", 8, 10, True), ("copy", 0, 5, False), ("copy", 5, 10, True),
                   ("logs", 0, 2, False), ("logs", 2, 9, True), ("never", 0, 10, False), ("old", 0, 10, True)]


def test_drift_takes_the_smallest_of_equally_common_values(spark):
    rows = [("a", "x", 1, 1), ("b", "x", 2, 2), ("c", "x", 2, 2), ("d", "x", 1, 1), ("a", "y", 5, 4), ("a", "z", 7, 7),
            ("a", "w", -3, -3), ("b", "w", -2, -2)]
    found = inventory.configuration_drift(spark.createDataFrame(rows, TABLES["configurations"]))
    assert sorted(tuple(r)[:2] + tuple(r)[3:] for r in found.collect()) == [
        ("a", "y", 4, 4, 1, True), ("b", "w", -2, -3, 1, False), ("b", "x", 2, 1, 2, False), ("c", "x", 2, 1, 2, False)]


def test_statement_shapes(spark):
    texts = {
        "SELECT * FROM T1 WHERE a = N'it''s -- x' AND b=12;": "select * from t1 where a = ? and b=?",
        " ;select/* 'no' */1.5e3, @p2, #t3,$4 -- end 'x\r\nFROM  Café9x WHERE é1 = 0x1F ; ": "select ?.?e3, @p2, #t3,$4 from café9x where é1 = ?x1f",
        "SELECT 'open": "select ?", "a /* open": "a", "''": "?", "": "", "x = '" + "long " * 50_000 + "'": "x = ?"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.s for r in rows.select("t", workload.statement_shape(rows.t).alias("s")).collect()} == texts


def test_shapes_share_all_time(spark, sf001):
    found = plans.workload_digest_job(spark, sf001).collect()
    assert sum(r.cpu_share for r in found) == pytest.approx(1) and max(Counter(r.shape for r in found).values()) == 1
