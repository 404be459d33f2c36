"""Default rule lists: noise messages, benign waits and message patterns.

These values must match the long-established health-check conventions the
checks reproduce, so they are stated here as data, in their usual order.
Every operator takes its list as a parameter whose default is the list
below.
"""

from __future__ import annotations

# Error-log messages that are routine noise, compared exactly after trailing
# blanks are removed (20 texts).
NOISE_EXACT_TEXTS: tuple[str, ...] = (
    "(c) Microsoft Corporation.",
    "All rights reserved.",
    "Authentication mode is MIXED.",
    'SQL Trace ID 2 was started by login "sa".',
    "SQL Trace stopped. Trace ID = '2'. Login Name = 'sa'.",
    "The error log has been reinitialized. See the previous log for older entries.",
    "Default collation: Hebrew_CI_AS (us_english 1033)",
    "System Manufacturer: 'VMware, Inc.', System Model: 'VMware Virtual Platform'.",
    "Resource governor reconfiguration succeeded.",
    "Clearing tempdb database.",
    "Using conventional memory in the memory manager.",
    "The Service Broker endpoint is in disabled or stopped state.",
    "The maximum number of dedicated administrator connections for this instance is '1'",
    "The Database Mirroring endpoint is in disabled or stopped state.",
    'SQL Trace ID 1 was started by login "sa".',
    "Software Usage Metrics is disabled.",
    "Service Broker manager has started.",
    "A new instance of the full-text filter daemon host process has been successfully started.",
    "A self-generated certificate was successfully loaded for encryption., "
    "Server is listening on [ 'any' <ipv6> 1433]., Server is listening on [ 'any' <ipv4> 1433].",
    "Server local connection provider is ready to accept connection on "
    "[ \\\\.\\pipe\\SQLLocal\\MSSQLSERVER ]., Server local connection provider is ready to "
    "accept connection on [ \\\\.\\pipe\\sql\\query ].",
)

# SQL LIKE patterns (case-insensitive; % any run, _ any one character) of
# routine error-log noise (48 patterns). The memory patterns are among them.
NOISE_LIKE_PATTERNS: tuple[str, ...] = (
    "%without error%",
    "Starting up database%",
    "Server process ID is %",
    "BACKUP DATABASE%successfully%",
    "%transactions rolled back in database%",
    "Recovery completed for database %",
    "%No user action%",
    "%AppDomain%",
    "%found 0 errors%",
    "%RESTORE DATABASE successfully processed%",
    "%Setting database option%",
    "SQL Server blocked access to procedure%",
    "%index restored%",
    "Server is listening on%",
    "A self-generated certificate was successfully loaded for encryption%",
    "(c) Microsoft Corporation%",
    "Server local connection provider is ready to accept connection on%",
    "Dedicated admin connection support was established for listening locally on port%",
    "System Manufacturer%",
    "%was killed by hostname%",
    "%Authentication mode is%",
    "CLR version%",
    "Common language runtime (CLR) functionality initialized using CLR version%",
    "UTC adjustment%",
    "Default collation%",
    "Error: 701%",
    "%There is insufficient system memory in resource pool%",
    "Error: 17300%",
    "Error: 17312%",
    "%The error is printed in terse mode because there was error during formatting. "
    "Tracing, ETW, notifications etc are skipped.%",
    "A significant part of sql server process memory has been paged out. "
    "This may result in a performance degradation.%",
    "%Failed allocate pages%",
    "%OBJECTSTORE_LOCK_MANAGER%",
    "%MEMORYCLERK_SQLBUFFERPOOL%",
    "%Procedure Cache%",
    "%OBJECTSTORE_SECAUDIT_EVENT_BUFFER%",
    "%FAIL_PAGE_ALLOCATION%",
    "FILESTREAM: effective level%",
    "Microsoft SQL Server 20%",
    "Query Store settings initialized with enabled%",
    "Restore is complete on database%",
    "%is marked RESTORING and is in a state that does not allow recovery to be run.",
    "%with Resource Database.",
    "DBCC TRACEOFF 3604%",
    "DBCC TRACEON 3604%",
    "The activated proc%",
    "Configuration option%",
    "SQL Trace%",
)

# Process name whose lines are always noise.
NOISE_PROCESS = "Login"

# SQL LIKE patterns (case-insensitive) of memory-pressure messages (8 patterns).
MEMORY_LIKE_PATTERNS: tuple[str, ...] = (
    "Error: 701%",
    "Error: 17300%",
    "Error: 17312%",
    "%There is insufficient system memory in resource pool%",
    "%The error is printed in terse mode%",
    "A significant part of sql server process memory has been paged out%",
    "Failed allocate pages%",
    "%OBJECTSTORE_LOCK_MANAGER%",
)

# Wait types that are idle or background waits, excluded from wait
# statistics (67 types, exact match).
BENIGN_WAIT_TYPES: tuple[str, ...] = (
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "CHKPT", "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT",
    "CLR_SEMAPHORE", "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE", "DBMIRROR_WORKER_QUEUE",
    "DBMIRRORING_CMD", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE", "EXECSYNC", "FSAGENT",
    "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX", "HADR_CLUSAPI_CALL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE", "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
    "MEMORY_ALLOCATION_EXT", "ONDEMAND_TASK_QUEUE", "PREEMPTIVE_XE_GETTARGETSTATE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED", "PWAIT_DIRECTLOGCONSUMER_GETNEXT",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP", "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_SHUTDOWN_QUEUE",
    "REDO_THREAD_PENDING_WORK", "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH", "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY", "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT",
    "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES", "WAIT_FOR_RESULTS", "WAITFOR", "WAITFOR_TASKSHUTDOWN",
    "WAIT_XTP_RECOVERY", "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAIT_XTP_CKPT_CLOSE", "XE_DISPATCHER_JOIN", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)

# Header line of an error-log message: error number, severity and state.
ERROR_HEADER_REGEX = r"^Error:\s+(\d+),\s+Severity:\s+(\d+),\s+State:\s+(\d+)\."

# Rules that name the user a line is about: (pattern, capture group); the
# first matching rule wins.
USER_NAME_RULES: tuple[tuple[str, int], ...] = (
    (r"^Login failed for user '([\s\S]+)'\. Reason: Failed to open the explicitly specified "
     r"database '([\s\S]+)'\. \[CLIENT: ([\s\S]+)\]", 1),
    (r"^Login failed for user '([\s\S]+)'\. Reason: Failed to open the database '([\s\S]+)' "
     r"specified in the login properties\. \[CLIENT: ([\s\S]+)\]", 1),
    (r"^Login failed for user '([\s\S]+)'\. Reason: Password did not match that for the login "
     r"provided\. \[CLIENT: ([\s\S]+)\]", 1),
    (r"^The service account is '([\s\S]+)'\. This is an informational message; no user action "
     r"is required\.", 1),
    (r"^Login failed for user '([\s\S]+)'\. Reason: Could not find a login matching the name "
     r"provided\. \[CLIENT: ([\s\S]+)\]", 1),
    (r"^Login failed for user '([\s\S]+)'\. Reason: Access to server validation failed while "
     r"revalidating the login on the connection\. \[CLIENT: ([\s\S]+)\]", 1),
)

# Rules that name the database (or database id) a line is about:
# (test pattern, extraction pattern, capture group); the first rule whose
# test matches wins, and a failed extraction gives ''.
DATABASE_RULES: tuple[tuple[str, str, int], ...] = (
    (USER_NAME_RULES[0][0], USER_NAME_RULES[0][0], 2),
    (USER_NAME_RULES[1][0], USER_NAME_RULES[1][0], 2),
    (r"^Restore is complete on database '([\s\S]+)'.  The database is now available.",
     r"^Restore is complete on database '([\s\S]+)'.  The database is now available.", 1),
    (r"^\[INFO\] Database ID: \[(\d+)\]. Hardened root content for checkpoint timestamp",
     r"^\[INFO\] Database ID: \[(\d+)\]. Hardened root content for checkpoint timestamp", 1),
    (r"^\[INFO\] HkHostLogCheckpointRecord\(\): Database ID: \[(\d+)\]. Logged XTP checkpoint",
     r"^\[INFO\] HkHostLogCheckpointRecord\(\): Database ID: \[(\d+)\]. Logged XTP checkpoint", 1),
    (r"^\[INFO\] HkCheckpointCtxtImpl::StartOfflineCkpt\(\): Database ID: \[(\d+)\]",
     r"^\[INFO\] HkCheckpointCtxtImpl::StartOfflineCkpt\(\): Database ID: \[(\d+)\]", 1),
    (r"^AppDomain \d+ \(([\s\S]+)\.dbo\[runtime\]\.\d+\)",
     r"^AppDomain \d+ \(([\s\S]+)\.dbo\[runtime\]\.\d+\)", 1),
    (r"^SQL Server has encountered \d+ occurrence\(s\) of I/O requests taking longer than \d+ "
     r"seconds to complete on file",
     r"^SQL Server has encountered \d+ occurrence\(s\) of I/O requests taking longer than \d+ "
     r"seconds to complete on file \[[\s\S]*\] in database id (\d+)", 1),
    (r"^The database '([\s\S]+)' is marked RESTORING and is in a state that does not allow "
     r"recovery to be run\.",
     r"^The database '([\s\S]+)' is marked RESTORING and is in a state that does not allow "
     r"recovery to be run\.", 1),
    (r"^Database '([\s\S]+)' is in transition\. Try the statement later\.",
     r"^Database '([\s\S]+)' is in transition\. Try the statement later\.", 1),
)

# Rules that collapse variable messages into fixed texts: (pattern, text);
# the first matching rule wins, other lines keep their own text.
MESSAGE_TEMPLATE_RULES: tuple[tuple[str, str], ...] = (
    (r"^AppDomain \d+ \(([\s\S]+)\.dbo\[runtime\]\.\d+\)", "CLR User AppDomain"),
    (r"^\[INFO\] Database ID: \[(\d+)\]. Hardened root content for checkpoint timestamp",
     "Info: Logged XTP checkpoint"),
    (r"^\[INFO\] HkHostLogCheckpointRecord\(\): Database ID: \[(\d+)\]. Logged XTP checkpoint",
     "Info: Logged XTP checkpoint"),
    (r"^\[INFO\] HkCheckpointCtxtImpl::StartOfflineCkpt\(\): Database ID: \[(\d+)\]",
     "Info: Logged XTP checkpoint"),
    (r"Restore is complete on database", "Restore is complete on database"),
    (r"This is an informational message only\. No user action is required|^Setting database option"
     r"|^Starting up database|^Synchronize Database"
     r"|This is an informational message only; no user action is required",
     "This is an informational message only. No user action is required"),
    (r"^SQL Server has encountered \d+ occurrence\(s\) of I/O requests taking longer than \d+ "
     r"seconds to complete on file",
     "SQL Server has encountered occurrence(s) of I/O requests taking longer then it supposed"),
    (r"^The database '([\s\S]+)' is marked RESTORING and is in a state that does not allow "
     r"recovery to be run\.",
     "The database is marked RESTORING and is in a state that does not allow recovery to be run."),
)
