from fleetscope.operators import backups_sql
from fleetscope.plans import jobs

from compare import assert_same


def test_last_backup_matches_sql(spark, sf001, duck_sf001):
    got = assert_same(jobs.last_backup_job(spark, sf001), duck_sf001, backups_sql.LAST_BACKUP_SQL)
    assert any(r[3] is None for r in got)   # a database never backed up
    assert any(r[2] == "L" for r in got)


def test_missing_default_database_matches_sql(spark, sf001, duck_sf001):
    df = jobs.missing_default_database_job(spark, sf001)
    got = assert_same(df, duck_sf001, backups_sql.MISSING_DEFAULT_DATABASE_SQL,
                      ["server", "login_name", "login_type", "default_database"])
    assert sum(got.values()) > 0
    assert all(r.msg for r in df.collect())


def test_inventory_jobs_run(spark, sf001):
    settings = jobs.machine_settings_job(spark, sf001).collect()
    servers = {r.server for r in spark.read.parquet(f"{sf001}/server_properties.parquet").collect()}
    assert {r.server for r in settings} == servers
    props = jobs.node_properties_job(spark, sf001).collect()
    assert {r.property for r in props} >= {"Memory", "OS Version", "CPU Type"}
    software = jobs.software_detection_job(spark, sf001).collect()
    assert len(software) == 4 * len(servers)
    info = jobs.database_info_job(spark, sf001).collect()
    assert info and all(r.owner is None or r.owner for r in info)


def test_report_metadata_is_stable(spark, sf001):
    a = {r.server: r.id for r in jobs.report_metadata_job(spark, sf001).collect()}
    b = {r.server: r.id for r in jobs.report_metadata_job(spark, sf001).collect()}
    assert a == b and len(set(a.values())) == len(a)
