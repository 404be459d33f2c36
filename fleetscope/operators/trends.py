"""Counts over the whole fleet and over time: weekly roll-ups, daily activity, distinct clients and open problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import last_days, week_start
from fleetscope.operators.errorlog import CLIENT_REGEX, LOG_KEY, LOGIN_FAILED_PREFIX
from fleetscope.operators.timeline import error_headers, is_severe

#: Sketches keep 2 to this power registers, for a standard error of about 0.6 percent.
SKETCH_POWER = 15


def host_of(server: Column) -> Column:
    """The text before the first backslash, or all of it."""
    return F.split_part(server, F.lit("\\"), F.lit(1))


def fleet_error_rollup(error_log: DataFrame) -> DataFrame:
    """Weekly errors of the fleet, each datacenter, host and server, in one pass.

    Errors are counted per server and number first, so that the grouping sets
    multiply few rows.
    """
    errors = error_headers(error_log).withColumn("host", host_of(F.col("server")))
    levels = ["datacenter", "host", "server"]
    counted = errors.groupBy(week_start(F.col("log_date")).alias("week_start"),
                             F.split_part("host", F.lit("-"), F.lit(1)).alias("datacenter"), "host", "server", "error").agg(
        F.count(F.lit(1)).alias("errors"), F.count_if(is_severe(F.col("severity"))).alias("severe"))
    sets = [["week_start", *levels[:k]] for k in range(4)]
    rolled = counted.groupingSets([[F.col(c) for c in s] for s in sets], "week_start", *levels).agg(
        F.grouping_id().alias("left_out"), F.sum("errors").alias("error_count"), F.sum("severe").alias("severe_count"),
        F.countDistinct("error").alias("error_codes"), F.countDistinct("server").alias("servers"))
    level = F.element_at(F.create_map(*[F.lit(v) for pair in ((7, "total"), (3, "datacenter"), (1, "host"), (0, "server")) for v in pair]),
                         F.col("left_out").cast("int"))
    return rolled.select("week_start", level.alias("level"), *[F.coalesce(c, F.lit("")).alias(c) for c in levels],
                         "error_count", "severe_count", "error_codes", "servers")


def daily_clients(error_log: DataFrame) -> DataFrame:
    """One mergeable sketch per day of the clients that the log names."""
    client = F.regexp_extract("text", CLIENT_REGEX, 1)
    return (error_log.filter(F.col("log_date").isNotNull() & F.col("text").rlike(CLIENT_REGEX))
            .groupBy(F.to_date("log_date").alias("day")).agg(F.hll_sketch_agg(client, SKETCH_POWER).alias("sketch")))


def clients_of_ranges(sketches: DataFrame) -> DataFrame:
    """Distinct clients of every range of days from their stored sketches alone.

    For each first day the later ones are merged one after the other, so a range
    costs one merge whatever its length.
    """
    firsts = sketches.select(F.col("day").alias("first_day"))
    pairs = firsts.join(sketches, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return pairs.select("first_day", F.col("day").alias("last_day"),
                        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("clients"))


def client_error(error_log: DataFrame, sketches: DataFrame) -> DataFrame:
    """How far each day's estimate is off its exact number of clients, in percent."""
    client = F.regexp_extract("text", CLIENT_REGEX, 1)
    exact = (error_log.filter(F.col("log_date").isNotNull() & F.col("text").rlike(CLIENT_REGEX))
             .groupBy(F.to_date("log_date").alias("day")).agg(F.countDistinct(client).alias("exact")))
    estimate = F.hll_sketch_estimate("sketch")
    return exact.join(sketches, "day").select("day", "exact", estimate.alias("estimate"),
                                              (F.abs(estimate - F.col("exact")) * 100 / F.col("exact")).alias("error_pct"))


ACTIVITY = ["errors", "severe_errors", "failed_logins", "growths", "restarts", "backups", "job_runs", "failed_runs"]


def server_daily_activity(error_log: DataFrame, trace_events: DataFrame, backup_sets: DataFrame, job_log: DataFrame) -> DataFrame:
    """Daily counts of what happened on each server, and its errors of seven days.

    Every source is counted per server and day before the counts meet.
    """
    def daily(rows: DataFrame, at: str, **counts: Column) -> DataFrame:
        return rows.groupBy("server", F.to_date(at).alias("day")).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])

    dated = error_log.filter(F.col("log_date").isNotNull() & F.col("text").startswith(LOGIN_FAILED_PREFIX))
    runs = job_log.filter("kind = 'step' AND detail = '0'").dropDuplicates(["server", "entry_id"])
    yes = F.lit(True)
    parts = [
        daily(error_headers(error_log), "log_date", errors=yes, severe_errors=is_severe(F.col("severity"))),
        daily(dated.select(*LOG_KEY, "log_date").distinct(), "log_date", failed_logins=yes),
        daily(trace_events.filter(F.col("event_class").isin(18, 92, 93)).distinct(), "start_time",
              growths=F.col("event_class") != 18, restarts=F.col("event_class") == 18),
        daily(backup_sets.select("server", "media_set_id", "backup_finish_date").dropDuplicates(["server", "media_set_id"]),
              "backup_finish_date", backups=yes),
        daily(runs, "logged_at", job_runs=yes, failed_runs=F.coalesce(F.col("message").startswith("The job failed"), F.lit(False))),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    summed = (together.filter("day IS NOT NULL").groupBy("server", "day")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ACTIVITY]))
    week = Window.partitionBy("server").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return summed.withColumn("errors_7_days", F.sum("errors").over(week))


def fleet_triage(servers: DataFrame, error_log: DataFrame, as_of, *, stale_backups: DataFrame, failed_steps: DataFrame,
                 failed_checks: DataFrame, lost_defaults: DataFrame, full_disks: DataFrame) -> DataFrame:
    """Open problems of each server by kind, and its place among the most troubled.

    ``servers`` has one column. The other tables are results of the diagnostics
    with one row per problem and a ``server``; ``full_disks`` has the ``host``.
    """
    severe = error_headers(error_log).filter(last_days(F.col("log_date"), as_of) & is_severe(F.col("severity")))
    kinds = {"stale_backups": stale_backups, "failed_steps": failed_steps, "failed_checks": failed_checks,
             "lost_defaults": lost_defaults, "severe_errors": severe, "full_disks": full_disks}
    table = servers.distinct().withColumn("host", host_of(F.col("server")))
    for name, problems in kinds.items():
        key = "host" if name == "full_disks" else "server"
        table = table.join(problems.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, "left")
    table = table.select("server", *[F.coalesce(name, F.lit(0)).alias(name) for name in kinds])
    table = table.withColumn("problem_kinds", sum((F.col(name) > 0).cast("int") for name in kinds))
    # ranks of the few distinct pairs instead of one window over all servers
    ranks = table.groupBy("problem_kinds", "severe_errors").agg(F.count(F.lit(1)).alias("servers"))
    ahead = Window.orderBy(F.desc("problem_kinds"), F.desc("severe_errors")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranks.select("problem_kinds", "severe_errors", (F.coalesce(F.sum("servers").over(ahead), F.lit(0)) + 1).alias("priority"))
    return table.join(ranks, ["problem_kinds", "severe_errors"]).select("server", "priority", "problem_kinds", *kinds)
