"""fleetscope: database-fleet health diagnostics as Spark jobs.

Every check of the fleet (error-log summaries, costly queries, missing and
duplicate indexes, backups, accounts, inventory, reports) is one distributed
DataFrame query over telemetry tables that hold all servers at once.
``server`` (or ``host``) is a column, never a loop variable.
"""

__version__ = "0.1.0"
