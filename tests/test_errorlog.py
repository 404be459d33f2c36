from fleetscope.operators import errorlog_sql
from fleetscope.plans import jobs

from compare import assert_same


def test_denoise_matches_sql(spark, sf001, duck_sf001):
    df = jobs.errorlog_denoise_job(spark, sf001)
    got = assert_same(df, duck_sf001, errorlog_sql.ERRORLOG_DENOISE_SQL)
    assert sum(got.values()) > 0


def test_attach_codes_matches_sql(spark, sf001, duck_sf001):
    df = jobs.errorlog_attach_codes_job(spark, sf001)
    assert_same(df, duck_sf001, errorlog_sql.ERRORLOG_ATTACH_CODES_SQL)


def test_summary_matches_sql(spark, sf001, duck_sf001):
    df = jobs.errorlog_summary_job(spark, sf001)
    got = assert_same(df, duck_sf001, errorlog_sql.ERRORLOG_SUMMARY_SQL)
    assert sum(got.values()) > 0


def test_memory_pressure_matches_sql(spark, sf001, duck_sf001):
    df = jobs.memory_pressure_job(spark, sf001)
    assert_same(df, duck_sf001, errorlog_sql.MEMORY_PRESSURE_SQL)


def test_login_failures_match_sql(spark, sf001, duck_sf001):
    df = jobs.login_failure_summary_job(spark, sf001)
    got = assert_same(df, duck_sf001, errorlog_sql.LOGIN_FAILURE_SUMMARY_SQL)
    assert sum(got.values()) > 0
