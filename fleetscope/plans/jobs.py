"""Runnable jobs: each reads the fleet tables under a folder and returns the
result of one diagnostic as a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet
file or folder per table (``<root>/<table>.parquet``). Jobs whose purpose
includes storing their result write it under ``spark.checkpoint.dir`` (see
``fleetscope.session.output_location``) and return the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import (accounts, backups, errorlog, events, hosts, incidents, inventory, jobs, timeline, trends,
                                  workload)
from fleetscope.functions.text import as_datetime, ts_literal
from fleetscope.plans import reports
from fleetscope.session import output_location
from fleetscope.checks import load_checks
from fleetscope.schemas import TABLES
from fleetscope.sources import load
from fleetscope.sources.tables import Tables
from fleetscope.streaming import weekly

# Report date of the weekly run: the end of the collection window.
DEFAULT_AS_OF = dt.datetime(2027, 1, 2)


def _servers(t: Tables) -> DataFrame:
    return t.server_properties.select("server").distinct()


def errorlog_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly error-log summary of every server, stored partitioned by server.

    Each ``as_of`` has a folder of its own, which a rerun replaces whole."""
    t = Tables(spark, root)
    summary = errorlog.errorlog_summary(t.error_log, as_of)
    path = f"{output_location(spark, 'errorlog_summary', root)}/{as_of:%Y%m%dT%H%M%S}"
    (summary.repartition("server").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("server").parquet(path))
    return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)


def errorlog_denoise_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return errorlog.errorlog_denoise(Tables(spark, root).error_log, as_of)


def errorlog_attach_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return errorlog.errorlog_attach_codes(Tables(spark, root).error_log)


def errorlog_entities_job(spark: SparkSession, root: str) -> DataFrame:
    log = Tables(spark, root).error_log.filter(F.col("text").isNotNull())
    return errorlog.errorlog_entities(log)


def errorlog_templates_job(spark: SparkSession, root: str) -> DataFrame:
    log = Tables(spark, root).error_log.filter(F.col("text").isNotNull())
    return errorlog.errorlog_templates(log)


def memory_pressure_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return errorlog.memory_pressure(t.error_log, _servers(t), as_of)


def login_failure_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return errorlog.login_failure_summary(Tables(spark, root).error_log, as_of)


def os_event_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return events.os_event_summary(Tables(spark, root).os_events, as_of)


def os_event_search_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return events.os_event_search(Tables(spark, root).os_events, as_of)


def trace_growth_events_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return events.trace_growth_events(t.trace_events, t.configurations, as_of)


def server_configuration_job(spark: SparkSession, root: str) -> DataFrame:
    """Configured and running value of every server setting."""
    return Tables(spark, root).configurations.select(
        "server", "name", F.col("value").alias("config_value"),
        F.col("value_in_use").alias("run_value"))


def wait_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return workload.wait_stats(Tables(spark, root).waits)


def top_queries_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workload.top_queries(t.query_stats, t.sql_texts, t.databases)


def plan_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workload.plan_suggestions(t.query_plans, t.query_stats)


def missing_indexes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workload.missing_indexes(workload.plan_suggestions(t.query_plans, t.query_stats))


def last_backup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backups.last_backup(t.databases, t.backup_sets)


def missing_default_database_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.missing_default_database(t.server_principals, t.databases)


def machine_settings_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.machine_settings(Tables(spark, root).server_properties)


def node_properties_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.node_properties(Tables(spark, root).server_properties)


def database_products_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.database_products(Tables(spark, root).databases)


def software_detection_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    products = inventory.database_products(t.databases)
    return inventory.software_detection(products, t.server_principals, _servers(t))


def database_info_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    products = inventory.database_products(t.databases)
    return inventory.database_info(t.databases, t.server_principals, products)


def report_metadata_job(spark: SparkSession, root: str, client_id: str = "fleet",
                        client: str = "fleet", as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.report_metadata(_servers(Tables(spark, root)), client_id, client, as_of)


def errorlog_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the error log (deduplicated, partitioned by day, quarantine for
    rows without a date); rerunning on the same input changes nothing."""
    path = output_location(spark, "errorlog_load", root)
    return load.errorlog_load(spark, Tables(spark, root).error_log, path)


def fleet_table_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load.fleet_table_load(spark, root, output_location(spark, "fleet_table_load", root))


def errorlog_weekly_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly.errorlog_weekly_stream(spark, root, output_location(spark, "errorlog_weekly_stream", root))


def os_event_weekly_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly.os_event_weekly_stream(spark, root, output_location(spark, "os_event_weekly_stream", root))


def backup_latest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly.backup_latest_stream(spark, root, output_location(spark, "backup_latest_stream", root))


def _per_instance(host_rows: DataFrame, servers: DataFrame) -> DataFrame:
    """Rows of a host for each of its instances, as ``server`` names them."""
    hosts = servers.select("server", F.split_part("server", F.lit("\\"), F.lit(1)).alias("host"))
    return hosts.join(host_rows, "host").drop("host")


def builtin_sections(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The report's built-in sections, keyed by section name."""
    t = Tables(spark, root)
    products = inventory.database_products(t.databases)
    return {
        "ErrorLog": errorlog.errorlog_summary(t.error_log, as_of),
        "MemoryIssue": errorlog.memory_pressure(t.error_log, _servers(t), as_of),
        "EventViewer": _per_instance(events.os_event_summary(t.os_events, as_of), _servers(t)),
        "DefaultTrace": events.trace_growth_events(t.trace_events, t.configurations, as_of),
        "SPCONFIGURE": server_configuration_job(spark, root),
        "WaitStats": workload.wait_stats(t.waits),
        "TopQueries": workload.top_queries(t.query_stats, t.sql_texts, t.databases),
        "MissingIndexes": workload.missing_indexes(workload.plan_suggestions(t.query_plans, t.query_stats)),
        "Backups": backups.last_backup(t.databases, t.backup_sets),
        "DataBaseInfo": inventory.database_info(t.databases, t.server_principals, products),
        "Software": inventory.software_detection(products, t.server_principals, _servers(t)),
        "MachineSettings": inventory.machine_settings(t.server_properties),
        "DatabaseDefaultLogin": accounts.missing_default_database(t.server_principals, t.databases),
    }


def section_xml_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The error-log section of every server rendered as XML rows."""
    t = Tables(spark, root)
    return reports.section_xml(errorlog.errorlog_summary(t.error_log, as_of), "ErrorLog", order=reports.SECTION_ORDER["ErrorLog"])


def collection_diagnostics_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.collection_diagnostics(Tables(spark, root).collection_runs)


def error_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.error_digest(Tables(spark, root).collection_runs)


def deadlock_count_job(spark: SparkSession, root: str) -> DataFrame:
    return hosts.deadlock_count(Tables(spark, root).host_snapshots)


def disk_volumes_job(spark: SparkSession, root: str) -> DataFrame:
    return hosts.disk_volumes(Tables(spark, root).host_snapshots)


def installed_programs_job(spark: SparkSession, root: str) -> DataFrame:
    return hosts.installed_programs(Tables(spark, root).host_snapshots)


def dir_listing_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return hosts.dir_listing_ingest(Tables(spark, root).host_snapshots)


def job_step_reachability_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_step_reachability(Tables(spark, root).jobs)


def job_last_start_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_last_start(Tables(spark, root).jobs)


def maintenance_plan_errors_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return jobs.maintenance_plan_errors(t.jobs, t.job_log)


def package_last_error_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return jobs.package_last_error(t.jobs, t.job_log)


def unused_jobs_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.unused_jobs(Tables(spark, root).jobs, as_of)


def failed_job_steps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return jobs.failed_job_steps(t.jobs, t.job_log)


def incident_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incidents.incident_timeline(t.error_log, t.os_events, t.trace_events)


def error_after_restart_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timeline.error_after_restart(t.error_log, t.trace_events)


def growth_during_slow_io_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timeline.growth_during_slow_io(t.trace_events, t.error_log)


def login_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    return timeline.login_bursts(Tables(spark, root).error_log)


def job_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_flow(Tables(spark, root).jobs)


def restore_gaps_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return backups.restore_gaps(t.databases, t.backup_sets, as_of)


def configuration_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.configuration_drift(Tables(spark, root).configurations)


def workload_digest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workload.workload_digest(t.query_stats, t.sql_texts)


def fleet_error_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.fleet_error_rollup(Tables(spark, root).error_log)


def client_sketches_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients of every range of days, from sketches stored by day.

    ``sketches`` below the job's folder is what later ranges need; ``accuracy``
    has each day's measured error."""
    log = Tables(spark, root).error_log
    path = output_location(spark, "client_sketches", root)
    daily = trends.daily_clients(log)
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{path}/sketches")
    stored = spark.read.schema(daily.schema).parquet(f"{path}/sketches")
    trends.client_error(log, stored).write.mode("overwrite").parquet(f"{path}/accuracy")
    return trends.clients_of_ranges(stored)


def server_daily_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily activity table, stored by day; a rerun replaces the days it has."""
    t = Tables(spark, root)
    activity = trends.server_daily_activity(t.error_log, t.trace_events, t.backup_sets, t.job_log)
    path = output_location(spark, "server_daily_activity", root)
    (activity.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return spark.read.schema(activity.schema).parquet(path).select(*activity.columns)


def fleet_triage_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every server with its open problems of six kinds, most troubled first by ``priority``."""
    t = Tables(spark, root)
    week = ts_literal(as_datetime(as_of) - dt.timedelta(days=7))
    return trends.fleet_triage(
        _servers(t), t.error_log, as_of,
        stale_backups=backups.last_backup(t.databases, t.backup_sets).filter(
            (F.col("backup_class") == "D") & (F.col("last_backup_time") < week)),
        # a job without alerts has one row per failed step
        failed_steps=jobs.failed_job_steps(t.jobs.withColumn("alerts", F.array().cast("array<string>")), t.job_log),
        failed_checks=reports.collection_diagnostics(t.collection_runs),
        lost_defaults=accounts.missing_default_database(t.server_principals, t.databases),
        full_disks=hosts.disk_volumes(t.host_snapshots).filter("free_pct < 10"))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: getattr(t, name) for name in TABLES}


def custom_sql_checks_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the user SQL checks in ``folder`` (default: the shipped examples)
    and return their sections as XML rows; failed checks are a section of
    the general server ``fleet``."""
    sections, failures = reports.run_sql_checks(spark, load_checks(folder), _tables(spark, root))
    sections["CheckErrors"] = failures
    parts = [reports.section_xml(df, name) for name, df in sections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def server_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One document per server from the built-in sections, stored as
    ``date=/server_key=`` text folders; returns the stored lines."""
    path = output_location(spark, "server_report", root)
    return reports.server_report(spark, builtin_sections(spark, root, as_of), _servers(Tables(spark, root)), path, as_of)


def weekly_fleet_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            folder: str | None = None) -> DataFrame:
    """The weekly run: built-in sections, user SQL checks and a section for
    checks that failed, written as one document per server."""
    sections = builtin_sections(spark, root, as_of)
    custom, failures = reports.run_sql_checks(spark, load_checks(folder), _tables(spark, root))
    sections.update(custom)
    path = output_location(spark, "weekly_fleet_report", root)
    servers = _servers(Tables(spark, root)).union(failures.select("server"))
    sections["CheckErrors"] = failures
    return reports.server_report(spark, sections, servers, path, as_of)
