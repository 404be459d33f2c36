from fleetscope.plans import jobs
from fleetscope.schemas import KEYS
from fleetscope.sources import load_sql
from fleetscope.streaming import weekly_sql

from compare import assert_same


def test_errorlog_load_is_idempotent(spark, sf001, duck_sf001):
    first = jobs.errorlog_load_job(spark, sf001)
    got = assert_same(first, duck_sf001, load_sql.ERRORLOG_LOAD_SQL)
    again = jobs.errorlog_load_job(spark, sf001)
    assert again.count() == sum(got.values())


def test_fleet_table_load_counts(spark, sf001, duck_sf001):
    report = jobs.fleet_table_load_job(spark, sf001)
    got = assert_same(report, duck_sf001, load_sql.fleet_table_load_sql(KEYS))
    assert len(got) == 12
    rerun = {r.table_name: r for r in jobs.fleet_table_load_job(spark, sf001).collect()}
    assert all(r.rows_read == r.rows_quarantined + r.duplicates_dropped + r.rows_written for r in rerun.values())


def test_errorlog_weekly_stream_equals_batch(spark, sf001, duck_sf001):
    got = assert_same(jobs.errorlog_weekly_stream_job(spark, sf001), duck_sf001,
                      weekly_sql.ERRORLOG_WEEKLY_STREAM_SQL)
    assert sum(got.values()) > 0
    # a restart over the same files counts nothing twice
    assert_same(jobs.errorlog_weekly_stream_job(spark, sf001), duck_sf001, weekly_sql.ERRORLOG_WEEKLY_STREAM_SQL)


def test_os_event_weekly_stream_equals_batch(spark, sf001, duck_sf001):
    assert_same(jobs.os_event_weekly_stream_job(spark, sf001), duck_sf001, weekly_sql.OS_EVENT_WEEKLY_STREAM_SQL)


def test_backup_latest_stream_equals_batch(spark, sf001, duck_sf001):
    assert_same(jobs.backup_latest_stream_job(spark, sf001), duck_sf001, weekly_sql.BACKUP_LATEST_STREAM_SQL)
