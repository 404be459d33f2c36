from fleetscope.operators import events_sql, workload_sql
from fleetscope.plans import jobs

from compare import assert_same


def test_os_event_summary(spark, sf001, duck_sf001):
    got = assert_same(jobs.os_event_summary_job(spark, sf001), duck_sf001, events_sql.OS_EVENT_SUMMARY_SQL)
    assert sum(got.values()) > 0


def test_os_event_search(spark, sf001, duck_sf001):
    got = assert_same(jobs.os_event_search_job(spark, sf001), duck_sf001, events_sql.OS_EVENT_SEARCH_SQL)
    assert sum(got.values()) > 0


def test_trace_growth_events(spark, sf001, duck_sf001):
    got = assert_same(jobs.trace_growth_events_job(spark, sf001), duck_sf001,
                      events_sql.TRACE_GROWTH_EVENTS_SQL)
    assert sum(got.values()) > 0


def test_server_configuration(spark, sf001, duck_sf001):
    assert_same(jobs.server_configuration_job(spark, sf001), duck_sf001,
                events_sql.SERVER_CONFIGURATION_SQL)


def test_wait_stats(spark, sf001, duck_sf001):
    got = assert_same(jobs.wait_stats_job(spark, sf001), duck_sf001, workload_sql.WAIT_STATS_SQL)
    assert sum(got.values()) > 0


def test_top_queries(spark, sf001, duck_sf001):
    got = assert_same(jobs.top_queries_job(spark, sf001), duck_sf001, workload_sql.TOP_QUERIES_SQL)
    assert sum(got.values()) > 0


def test_plan_suggestions_and_missing_indexes_run(spark, sf001):
    sugg = jobs.plan_suggestions_job(spark, sf001)
    rows = sugg.collect()
    assert rows and all(r.hint_no >= 1 and r.statement_id >= 1 for r in rows)
    top = jobs.missing_indexes_job(spark, sf001).collect()
    assert top and all(r.create_index_statement.startswith("CREATE INDEX") for r in top)


def _plan_rows_by_hand(duck):
    """Shred the plans with ElementTree as an independent check."""
    import xml.etree.ElementTree as ET

    plans = duck.sql("""
        SELECT p.server, p.plan_handle, p.query_plan FROM query_plans p
        WHERE p.query_plan IS NOT NULL
          AND EXISTS (SELECT 1 FROM query_stats s WHERE s.server = p.server AND s.plan_handle = p.plan_handle)
    """).fetchall()
    out = set()
    for server, handle, doc in plans:
        root = ET.fromstring(doc)
        for sid, stmt in enumerate(root.iter("StmtSimple"), start=1):
            hint_no = 0
            for group in stmt.iter("MissingIndexGroup"):
                for mi in group.iter("MissingIndex"):
                    hint_no += 1
                    lists = []
                    for usage in ("EQUALITY", "INEQUALITY", "INCLUDE"):
                        names = sorted({c.get("Name") for g in mi.iter("ColumnGroup") if g.get("Usage") == usage
                                        for c in g.iter("Column")})
                        lists.append(", ".join(names) if names else None)
                    out.add((server, handle, sid, hint_no, stmt.get("StatementText"), float(group.get("Impact")),
                             mi.get("Database"), mi.get("Schema"), mi.get("Table"), *lists))
    return out


def test_plan_suggestions_match_hand_shredding(spark, sf001, duck_sf001):
    cols = ["server", "plan_handle", "statement_id", "hint_no", "code", "impact", "database_name",
            "schema_name", "table_name", "equality_columns", "inequality_columns", "include_columns"]
    got = {tuple(r) for r in jobs.plan_suggestions_job(spark, sf001).select(*cols).collect()}
    want = _plan_rows_by_hand(duck_sf001)
    assert want and got == want
