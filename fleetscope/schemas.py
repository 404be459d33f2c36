"""Declared schemas of the telemetry tables.

Schemas are DDL strings (usable without a running session). Jobs read
with these schemas instead of inferring them, so a file with a
missing column still reads (as NULL) and a wrong type fails early.
``KEYS`` names the columns that identify a row of each table; rows equal in
their key are repeated collections of the same record.
"""

from __future__ import annotations



def _schema(ddl: str) -> str:
    return ddl


TABLES: dict[str, str] = {
    "error_log": _schema(
        "server string, archive_no int, line_no bigint, log_date timestamp_ntz, "
        "process_info string, text string"),
    "os_events": _schema(
        "host string, record_id bigint, log_name string, level int, entry_type string, "
        "time_generated timestamp_ntz, source string, message string"),
    "trace_events": _schema(
        "server string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "database_name string, event_class int"),
    "configurations": _schema("server string, name string, value bigint, value_in_use bigint"),
    "sql_texts": _schema("server string, sql_handle string, database_id int, text string"),
    "query_stats": _schema(
        "server string, sql_handle string, plan_handle string, statement_start_offset int, "
        "statement_end_offset int, execution_count bigint, total_physical_reads bigint, "
        "total_logical_reads bigint, total_logical_writes bigint, total_worker_time bigint, "
        "total_elapsed_time bigint, last_execution_time timestamp_ntz"),
    "query_plans": _schema("server string, plan_handle string, query_plan string"),
    "waits": _schema("server string, wait_type string, wait_time_ms bigint"),
    "databases": _schema(
        "server string, database_id int, name string, state int, state_desc string, "
        "source_database_id int, recovery_model int, recovery_model_desc string, "
        "owner_sid string, collation_name string, page_verify_option_desc string, "
        "compatibility_level int, is_read_only boolean, is_auto_close_on boolean, "
        "is_auto_shrink_on boolean, is_auto_create_stats_on boolean, "
        "is_auto_update_stats_on boolean"),
    "backup_sets": _schema(
        "server string, database_name string, type string, backup_finish_date timestamp_ntz, "
        "is_copy_only boolean, media_set_id bigint, physical_device_name string"),
    "server_principals": _schema(
        "server string, principal_id int, name string, sid string, type string, "
        "type_desc string, is_disabled boolean, default_database_name string"),
    "server_properties": _schema("server string, name string, value string"),
}

# Telemetry tables that are not collected by every deployment; jobs that need
# them take them as DataFrames.
EXTRA_TABLES: dict[str, str] = {
    "collection_runs": "server string, seq bigint, subject string, kind string, error string, duration int",
    "host_snapshots": (
        "host string, counters array<struct<server string, object_name string, counter_name string, "
        "instance_name string, cntr_value bigint>>, disks array<struct<caption string, drive_type int, "
        "size bigint, free_space bigint, volume_name string>>, "
        "output array<struct<command string, argument string, lines array<string>>>"),
    "jobs": (
        "server string, job_id string, name string, enabled boolean, description string, category string, "
        "steps array<struct<step_id int, step_name string, subsystem string, command string, "
        "on_success_step_id int, last_run_outcome int, last_run_date int, last_run_time int>>, "
        "activity array<struct<agent_start_date timestamp_ntz, run_requested_date timestamp_ntz, "
        "start_execution_date timestamp_ntz, stop_execution_date timestamp_ntz, last_executed_step_id int, "
        "last_executed_step_date timestamp_ntz, next_scheduled_run_date timestamp_ntz>>, "
        "alerts array<string>, schedules array<string>"),
    "job_log": (
        "server string, entry_id bigint, kind string, source string, detail string, "
        "logged_at timestamp_ntz, message string"),
    "replicas": _schema("server string, replica_server_name string"),
    "directory_accounts": _schema("sid string, account_name string"),
    "database_principals": _schema(
        "server string, database_name string, name string, sid string, type string, "
        "type_desc string, authentication_type_desc string"),
    "objects": _schema(
        "server string, database_id int, object_id bigint, schema_name string, name string, "
        "type string, is_ms_shipped boolean"),
    "indexes": _schema(
        "server string, database_id int, object_id bigint, index_id int, name string, "
        "type_desc string, is_unique boolean, is_disabled boolean"),
    "index_columns": _schema(
        "server string, database_id int, object_id bigint, index_id int, column_id int, key_no int"),
    "index_usage": _schema(
        "server string, database_id int, object_id bigint, index_id int, user_seeks bigint, "
        "user_scans bigint"),
    "partitions": _schema(
        "server string, database_id int, object_id bigint, index_id int, partition_id bigint, "
        "row_count bigint"),
    "allocation_units": _schema(
        "server string, database_id int, container_id bigint, total_pages bigint, used_pages bigint"),
    "master_files": _schema(
        "server string, database_id int, file_id int, name string, physical_name string, "
        "type_desc string, size bigint, growth bigint, is_percent_growth boolean, "
        "max_size bigint, data_space_id int"),
    "file_usage": _schema("server string, database_id int, file_id int, used_pages bigint"),
    "filegroups": _schema(
        "server string, database_id int, data_space_id int, name string, type_desc string, "
        "is_default boolean"),
    "suspect_pages": _schema(
        "server string, database_id int, file_id int, page_id bigint, event_type int, "
        "error_count int, last_update_date timestamp_ntz"),
    "boot_page_fields": _schema(
        "server string, database_id int, parent_object string, object string, field string, "
        "value string"),
    "identity_columns": _schema(
        "server string, database_id int, object_id bigint, name string, type_name string, "
        "last_value bigint"),
    "sequences": _schema(
        "server string, database_id int, name string, type string, type_name string, "
        "current_value decimal(38,0), maximum_value decimal(38,0)"),
    "log_fragments": _schema(
        "server string, database_id int, file_id int, file_size bigint, start_offset bigint, "
        "seq_no bigint, status bigint, parity bigint, create_lsn decimal(38,0)"),
    "os_files": _schema("host string, os_file string, dt_modified timestamp_ntz, size_mb bigint"),
    "hosts": _schema("host string, total_physical_memory bigint, os_caption string"),
    "processors": _schema(
        "host string, processor_no int, name string, current_clock_speed int, number_of_cores int"),
    "server_lists": _schema("collector_host string, json string"),
    "log_files": _schema("path string, content binary"),
}

# Identifying columns per table (beyond server / host where noted).
KEYS: dict[str, list[str]] = {
    "error_log": ["server", "archive_no", "line_no"],
    "os_events": ["host", "log_name", "record_id"],
    "trace_events": ["server"],
    "configurations": ["server", "name"],
    "sql_texts": ["server", "sql_handle"],
    "query_stats": ["server", "plan_handle", "statement_start_offset", "statement_end_offset"],
    "query_plans": ["server", "plan_handle"],
    "waits": ["server", "wait_type"],
    "databases": ["server", "database_id"],
    "backup_sets": ["server", "media_set_id"],
    "server_principals": ["server", "principal_id"],
    "server_properties": ["server"],
}
