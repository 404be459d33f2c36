"""What stood before, during or around an event: as-of, interval and sliding-window
questions over a server's timeline.

They are answered with running totals instead of joins between events, so a long
interval or a storm of lines makes no pairs. Running totals are taken per server and
day, and one summary row per day carries over what came before; no busy server goes
through one task.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.functions.text import matches
from fleetscope.operators.errorlog import CLIENT_REGEX, LOG_KEY, LOGIN_FAILED_PREFIX, LOGIN_USER_REGEX

SLOW_IO_TEXT = "I/O requests taking longer than 15 seconds"
OCCURRENCES_REGEX = r"has encountered (\d+) occurrence\(s\)"


def error_headers(error_log: DataFrame) -> DataFrame:
    """Error headers with a date, each line once: ``server, archive_no, line_no, log_date, error, severity``."""
    text, header = F.col("text"), rules.ERROR_HEADER_REGEX
    return (error_log.filter(F.col("log_date").isNotNull() & matches(text, header))
            .select(*LOG_KEY, "log_date", F.regexp_extract(text, header, 1).alias("error"),
                    F.regexp_extract(text, header, 2).alias("severity")).distinct())


def is_severe(severity: Column, least: int = 17) -> Column:
    """Whether a severity as written is at least ``least``."""
    return F.coalesce(severity.try_cast("decimal(38,0)") >= least, F.lit(False))


def running(rows: DataFrame, at: str, order: list[Column], totals: dict[str, tuple[str, Column, int]]) -> DataFrame:
    """Add running totals over each server's rows in the order of time ``at`` and then ``order``.

    A total is a name with ``max`` or ``sum``, a column, and the last row it takes in:
    0 for the row itself, -1 for the one before it. Rows need a server and a time.
    """
    rows = rows.withColumn("on_day", F.to_date(at))
    combine = {"max": lambda a, b: F.greatest(a, b), "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}
    inside = Window.partitionBy("server", "on_day").orderBy(at, *order)
    earlier = Window.partitionBy("server").orderBy("on_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("server", "on_day").agg(*[getattr(F, kind)(c).alias(f"{n}_day") for n, (kind, c, _) in totals.items()])
    days = days.select("server", "on_day", *[getattr(F, kind)(f"{n}_day").over(earlier).alias(f"{n}_carried")
                                             for n, (kind, *_) in totals.items()])
    for name, (kind, column, last) in totals.items():
        rows = rows.withColumn(name, getattr(F, kind)(column).over(inside.rowsBetween(Window.unboundedPreceding, last)))
    joined = rows.join(days, ["server", "on_day"])
    for name, (kind, *_) in totals.items():
        joined = joined.withColumn(name, combine[kind](F.col(name), F.col(f"{name}_carried")))
    return joined.drop("on_day", *[f"{n}_carried" for n in totals])


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one moment without zone to a later one, rounded down."""
    parts = F.datediff(end, start) * 86_400 + (F.hour(end) - F.hour(start)) * 3_600 + (F.minute(end) - F.minute(start)) * 60
    return (parts + F.floor(F.extract(F.lit("SECOND"), end) - F.extract(F.lit("SECOND"), start))).cast("long")


def error_after_restart(error_log: DataFrame, trace_events: DataFrame, *, min_severity: int = 17) -> DataFrame:
    """Each severe error with its server's latest restart up to then and the
    whole seconds since; both NULL if there was none. A restart at the same
    moment counts as before the error."""
    errors = error_headers(error_log).filter(is_severe(F.col("severity"), min_severity))
    restarts = trace_events.filter("event_class = 18").select("server", F.col("start_time").alias("log_date"),
                                                              F.col("start_time").alias("restart")).distinct()
    both = errors.withColumn("is_error", F.lit(True)).unionByName(restarts, allowMissingColumns=True)
    placed = running(both, "log_date", [F.col("is_error").asc_nulls_first()], {"restarted_at": ("max", F.col("restart"), 0)})
    return placed.filter("is_error").select(*LOG_KEY, "log_date", "error", "severity", "restarted_at",
                                            seconds_between(F.col("restarted_at"), F.col("log_date")).alias("seconds_since"))


def growth_during_slow_io(trace_events: DataFrame, error_log: DataFrame, *,
                          margin: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """File growths with slow-I/O reports of their server from ``margin``
    before their start to ``margin`` after their end, with the number of
    ``reports`` and of the ``requests`` they tell of.

    Reports within an interval are those up to its end less those before its
    start, so a growth costs two rows however long it lasts.
    """
    columns = ["server", "start_time", "end_time", "database_name", "event_class"]
    growths = trace_events.filter(F.col("event_class").isin(92, 93)).select(*columns).distinct()
    around = F.lit(margin)
    end = F.when(F.col("end_time") >= F.col("start_time"), F.col("end_time")).otherwise(F.col("start_time"))
    edges = growths.select(*columns, F.explode(F.array(
        F.struct((F.col("start_time") - around).alias("at"), F.lit(-1).alias("side")),
        F.struct((end + around).alias("at"), F.lit(1).alias("side")))).alias("edge")).select(*columns, "edge.*")
    found = error_log.filter(F.col("log_date").isNotNull() & F.lower("text").contains(SLOW_IO_TEXT.lower()))
    number = F.coalesce(F.regexp_extract("text", OCCURRENCES_REGEX, 1).try_cast("long"), F.lit(0))
    reports = found.select(*LOG_KEY, F.col("log_date").alias("at"), number.alias("number")).distinct().select(
        "server", "at", F.lit(0).alias("side"), "number")
    # at one moment: starts, then reports, then ends
    placed = running(edges.unionByName(reports, allowMissingColumns=True), "at", [F.col("side")],
                     {"reports": ("sum", F.when(F.col("side") == 0, 1), 0), "requests": ("sum", F.col("number"), 0)})
    return (placed.filter("side <> 0").groupBy(*columns)
            .agg(*[F.sum(F.col(c) * F.col("side")).cast("long").alias(c) for c in ("reports", "requests")])
            .filter("reports > 0"))


def burst_starts(moments: DataFrame, span: dt.timedelta, min_logins: int) -> DataFrame:
    """Moments from which on at least ``min_logins`` users fail within ``span``.

    ``moments`` has distinct ``server, at, user_name``; one without a name may begin a period as well. Time is cut into slots of
    length ``span``, and a slot also gets the first ``min_logins`` users of the next one.
    """
    length = span // dt.timedelta(microseconds=1)
    slots = moments.withColumn("slot", F.window("at", f"{length} microseconds")["start"])
    first = slots.filter("user_name IS NOT NULL").groupBy("server", "slot", "user_name").agg(F.min("at").alias("at"))
    rank = F.row_number().over(Window.partitionBy("server", "slot").orderBy("at", "user_name"))
    ahead = first.withColumn("nth", rank).filter(F.col("nth") <= min_logins).select(
        "server", "at", "user_name", (F.col("slot") - F.lit(span)).alias("slot"), F.lit(False).alias("own"))

    def starts(slot: pa.Table) -> pa.Table:
        """Go back in time with the ``min_logins`` users who fail next."""
        slot = slot.sort_by([("at", "descending")])
        times = slot["at"].cast(pa.int64()).to_pylist()
        users, own = slot["user_name"].to_pylist(), slot["own"].to_pylist()
        coming, found = [], []
        for k, (time, user) in enumerate(zip(times, users)):
            if user is not None:
                coming = [(time, user), *(c for c in coming if c[1] != user)][:min_logins]
            whole = k + 1 == len(times) or times[k + 1] != time  # all users of this moment are in
            if own[k] and whole and len(coming) == min_logins and coming[-1][0] <= time + length:
                found.append(k)
        return slot.take(pa.array(found, pa.int64())).select(["server", "at"])

    both = slots.withColumn("own", F.lit(True)).unionByName(ahead)
    return both.groupBy("server", "slot").applyInArrow(starts, "server string, at timestamp_ntz")


def login_bursts(error_log: DataFrame, *, span: dt.timedelta = dt.timedelta(minutes=10), min_logins: int = 3) -> DataFrame:
    """Spells in which logins of at least ``min_logins`` users fail within
    ``span`` on one server.

    Such periods may start at any moment; those that share a failure are one
    burst. Returns its first and last failure, the number of ``failures`` and
    of distinct ``logins`` and ``clients``.
    """
    text = F.col("text")
    fails = error_log.filter(F.col("log_date").isNotNull() & text.startswith(LOGIN_FAILED_PREFIX)).select(
        *LOG_KEY, F.col("log_date").alias("at"),
        F.when(text.rlike(LOGIN_USER_REGEX), F.regexp_extract(text, LOGIN_USER_REGEX, 1)).alias("user_name"),
        F.when(text.rlike(CLIENT_REGEX), F.regexp_extract(text, CLIENT_REGEX, 1)).alias("client")).distinct()
    moments = fails.select("server", "at", "user_name").distinct()
    starts = burst_starts(moments, span, min_logins).distinct().withColumn("begins", F.col("at"))
    order = [F.col("archive_no"), F.col("line_no")]
    begun = running(fails.join(starts, ["server", "at"], "left"), "at", order,
                    {"latest": ("max", F.col("begins"), 0), "before": ("max", F.col("begins"), -1)})
    inside = begun.filter(F.col("latest") + F.lit(span) >= F.col("at"))
    # a failure that no period shares with an earlier one opens a burst
    opens = F.when(F.col("before").isNull() | (F.col("before") + F.lit(span) < F.col("at")), F.col("at"))
    bursts = running(inside.withColumn("opens", opens), "at", order, {"started_at": ("max", F.col("opens"), 0)})
    return bursts.groupBy("server", "started_at").agg(
        F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("failures"),
        F.countDistinct("user_name").alias("logins"), F.countDistinct("client").alias("clients"))
