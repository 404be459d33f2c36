"""Windows event-log and default-trace analytics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import as_datetime, last_days, ts_literal

EVENT_KEY = ["host", "log_name", "record_id"]
EVENT_COLUMNS = ["host", "log_name", "record_id", "entry_type", "time_generated", "source", "message"]
SUMMARY_LOGS = ("Application", "System")
SUMMARY_LEVELS = (1, 2)
SUMMARY_SOURCE_WORDS = ("sql", "failovercluster")


def database_event_filter(logs: Sequence[str] = SUMMARY_LOGS,
                          levels: Sequence[int] = SUMMARY_LEVELS,
                          source_words: Sequence[str] = SUMMARY_SOURCE_WORDS):
    """Critical and error events of database and cluster sources."""
    src = F.lower(F.col("source"))
    by_source = F.lit(False)
    for word in source_words:
        by_source = by_source | src.contains(word.lower())
    return F.col("log_name").isin(list(logs)) & F.col("level").isin(list(levels)) & by_source


def event_message(source: str = "source", message: str = "message"):
    return F.concat(F.col(source), F.lit(" - "), F.coalesce(F.col(message), F.lit("")))


def os_event_summary(os_events: DataFrame, as_of, *, days: int = 7) -> DataFrame:
    """Per host, log and ``source - message``: distinct critical/error events
    of database and cluster sources since midnight ``days`` before as_of.

    Repeated records are removed on (host, log_name, record_id), a uniformly
    spread key; the count is then combined map-side.
    """
    end = as_datetime(as_of)
    start = dt.datetime.combine(end.date() - dt.timedelta(days=days), dt.time())
    rows = os_events.filter(
        database_event_filter()
        & (F.col("time_generated") >= ts_literal(start))
        & (F.col("time_generated") <= ts_literal(end)))
    return (rows.dropDuplicates(EVENT_KEY)
            .groupBy("host", F.col("log_name").alias("log_type"), event_message().alias("event_msg"))
            .agg(F.count(F.lit(1)).alias("event_count")))


LEVEL_ALIASES = {
    "critical": 1, "c": 1,
    "error": 2, "e": 2,
    "warning": 3, "w": 3,
    "information": 4, "info": 4, "i": 4,
}
DEFAULT_SEARCH_LEVELS = (1, 2, 3)
DEFAULT_SEARCH_LOGS = ("System", "Application")
DEFAULT_SEARCH_PROVIDERS = ("SQL", "FailoverClustering", "Report Server")


def resolve_levels(level) -> list[int]:
    """Levels to search: default 1-3; a number 0-5 (others match nothing);
    an alias such as ``error`` or ``w`` (case-insensitive). Unknown text
    raises ``ValueError``."""
    if level is None:
        return list(DEFAULT_SEARCH_LEVELS)
    if isinstance(level, int):
        return [level] if 0 <= level <= 5 else []
    text = str(level).strip()
    if text.lstrip("-").isdigit():
        number = int(text)
        return [number] if 0 <= number <= 5 else []
    if text.lower() in LEVEL_ALIASES:
        return [LEVEL_ALIASES[text.lower()]]
    raise ValueError(f"unknown event level {level!r}")


def os_event_search(os_events: DataFrame, as_of, *, after=None, before=None, level=None,
                    logs: Sequence[str] = DEFAULT_SEARCH_LOGS,
                    providers: Sequence[str] = DEFAULT_SEARCH_PROVIDERS) -> DataFrame:
    """Event records in ``[after, before]`` (default the week before as_of)
    with the given levels, logs and providers (sources containing any
    provider text, case-insensitive). One row per distinct record."""
    end = as_datetime(before if before is not None else as_of)
    start = as_datetime(after) if after is not None else as_datetime(as_of) - dt.timedelta(days=7)
    levels = resolve_levels(level)
    src = F.lower(F.col("source"))
    by_provider = F.lit(False)
    for p in providers:
        by_provider = by_provider | src.contains(p.lower())
    cond = (F.col("time_generated").between(ts_literal(start), ts_literal(end))
            & F.col("level").isin(levels) if levels else F.lit(False))
    cond = cond & F.col("log_name").isin(list(logs)) & by_provider
    return os_events.filter(cond).dropDuplicates(EVENT_KEY).select(*EVENT_COLUMNS)


GROWTH_EVENT_CLASSES = (18, 92, 93, 94, 95)
TRACE_SETTING = "default trace enabled"


def trace_growth_events(trace_events: DataFrame, configurations: DataFrame, as_of, *,
                        days: int = 7, classes: Sequence[int] = GROWTH_EVENT_CLASSES) -> DataFrame:
    """Last week's start/stop and file grow/shrink events of servers whose
    default trace is running, plus one coverage row per such server
    (earliest event of any class that week, as_of, NULL, class 1)."""
    enabled = (configurations
               .filter((F.col("name") == F.lit(TRACE_SETTING)) & (F.col("value_in_use") == 1))
               .select("server").distinct())
    week = (trace_events.filter(last_days(F.col("start_time"), as_of, days))
            .join(enabled, "server", "left_semi"))
    cols = ["server", "start_time", "end_time", "database_name", "event_class"]
    events = week.filter(F.col("event_class").isin(list(classes))).select(*cols)
    first = week.groupBy("server").agg(F.min("start_time").alias("start_time"))
    coverage = enabled.join(first, "server", "left").select(
        "server", "start_time", ts_literal(as_of).alias("end_time"),
        F.lit(None).cast("string").alias("database_name"), F.lit(1).alias("event_class"))
    return events.unionByName(coverage)
