"""Agent-job diagnostics over exported jobs and what they logged.

A row of ``jobs`` carries its own steps, activity, alerts and schedules, so
most checks look at one row at a time and need no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import as_datetime, ts_literal

JOB_KEY = ["server", "job_id"]


def agent_datetime(date: Column, time: Column) -> Column:
    """Integer-coded date (yyyymmdd) and time (hhmmss) as a timestamp;
    midnight is a valid time, an impossible date or time gives NULL."""
    def digits(number: Column, drop: int) -> Column:
        return F.floor(number / drop).cast("int")
    stamp = F.try_make_timestamp_ntz(digits(date, 10000), digits(date, 100) % 100, date % 100,
                                     digits(time, 10000), digits(time, 100) % 100, time % 100)
    return F.when(time % 100 < 60, stamp)


def _run_time(step: Column) -> Column:
    return agent_datetime(step["last_run_date"], step["last_run_time"])


def _nominated() -> Column:
    """Step numbers that the job's steps lead to: each step nominates the
    on-success target of the step before it, or itself without one."""
    ordered = F.array_sort(F.transform("steps", lambda s: F.named_struct(
        F.lit("id"), s["step_id"], F.lit("target"), s["on_success_step_id"])))
    targets = F.transform(ordered, lambda s: s["target"])
    return F.transform(ordered, lambda s, i: F.coalesce(F.nullif(F.get(targets, i - 1), F.lit(0)), s["id"]))


def job_step_reachability(jobs: DataFrame) -> DataFrame:
    """Whether any step of the job leads to a step; one hop only."""
    steps = jobs.select(*JOB_KEY, _nominated().alias("nominated"), F.explode("steps.step_id").alias("step_id"))
    return steps.select(*JOB_KEY, "step_id", F.array_contains("nominated", F.col("step_id")).alias("is_reachable"))


def job_flow(jobs: DataFrame) -> DataFrame:
    """Where each step stands on the path that a job takes when all steps succeed.

    A step goes on to its on-success target, or without one to the next higher
    step. ``position`` counts the moves from the lowest step, NULL if the path
    never comes there; ``in_loop`` tells whether going on from a step leads back
    to it. A job's steps are one short array, so following them needs no shuffle.
    """
    ordered = F.array_sort(F.transform("steps", lambda s: F.struct(s["step_id"].alias("id"), s["on_success_step_id"].alias("target"))))
    rows = jobs.filter(F.size("steps") > 0).select(*JOB_KEY, ordered.alias("steps")).withColumn("ids", F.col("steps.id"))
    # places in the array, from 1; 0 is the end of the job
    above = F.transform("steps", lambda s, i: F.when(F.coalesce(s["target"], F.lit(0)) != 0, F.array_position("ids", s["target"]))
                        .when(i + 1 < F.size("steps"), i + 2).otherwise(0).cast("int"))
    rows = rows.withColumn("following", above).withColumn("moves", F.sequence(F.lit(1), F.size("steps")))

    def follow(place: Column) -> Column:
        return F.when(place > 0, F.get("following", place - 1)).otherwise(0)

    path = F.reduce("moves", F.array(F.lit(1)), lambda path, _: F.when(
        (follow(F.element_at(path, -1)) == 0) | F.array_contains(path, follow(F.element_at(path, -1))), path)
        .otherwise(F.concat(path, F.array(follow(F.element_at(path, -1))))))
    steps = rows.withColumn("path", path).select("*", F.posexplode("ids").alias("place", "step_id")).withColumn("place", F.col("place") + 1)
    walk = F.reduce("moves", F.struct(F.col("place").alias("at"), F.lit(False).alias("back")), lambda s, _: F.struct(
        follow(s["at"]).alias("at"), (s["back"] | (follow(s["at"]) == F.col("place"))).alias("back")))
    return steps.select(*JOB_KEY, "step_id", F.nullif(F.array_position("path", F.col("place")), F.lit(0)).cast("int").alias("position"),
                        walk["back"].alias("in_loop")).withColumn("position", F.col("position") - 1)


def _with_starts(jobs: DataFrame) -> DataFrame:
    """Jobs with ``start_time``, ``run_requested_date`` and ``is_running``.

    A job runs if its activity in the server's newest agent session has a start,
    no stop and a next step. It started when its first step last ran; while it
    runs, that is the first step whose run is not the running one.
    """
    session = jobs.groupBy("server").agg(F.max(F.array_max("activity.agent_start_date")).alias("session"))
    running = F.filter("activity", lambda a: (
        (a["agent_start_date"] == F.col("session")) & a["start_execution_date"].isNotNull() & a["stop_execution_date"].isNull()
        & F.array_contains("steps.step_id", F.coalesce(a["last_executed_step_id"], F.lit(0)) + 1)))
    runs = F.array_sort(F.transform("steps", lambda s: F.named_struct(F.lit("id"), s["step_id"], F.lit("at"), _run_time(s))))
    earlier = F.filter("runs", lambda r: F.col("running_since").isNull() | (r["at"] != F.col("running_since")))
    return (jobs.join(session, "server", "left")
            .withColumn("running_since", F.get(running, F.lit(0))["start_execution_date"])
            .withColumn("runs", runs)
            .withColumn("start_time", F.get(earlier, F.lit(0))["at"])
            .withColumn("run_requested_date", F.array_max("activity.run_requested_date"))
            .withColumn("is_running", F.col("running_since").isNotNull())
            .drop("session", "running_since", "runs"))


def job_last_start(jobs: DataFrame) -> DataFrame:
    """When each job with steps last started and was last requested, and whether it runs now."""
    found = _with_starts(jobs).filter(F.size("steps") > 0)
    return found.select(*JOB_KEY, "start_time", "run_requested_date", "is_running")


def maintenance_plan_errors(jobs: DataFrame, job_log: DataFrame) -> DataFrame:
    """Per job, the messages of the newest run of each subplan of every plan
    whose name starts the job's name, in order of writing.

    Jobs meet plans by equality with each prefix of their name, so that a
    server with many jobs and plans is not compared pair by pair.
    """
    subplan = ["server", "source", "detail"]
    lines = job_log.filter("kind = 'plan'").select(*subplan, "logged_at", "entry_id", "message").dropDuplicates(["server", "entry_id"])
    newest = lines.groupBy(*subplan).agg(F.max("logged_at").alias("logged_at"))
    plans = (lines.filter("message != ''").join(newest, [*subplan, "logged_at"], "left_semi")
             .groupBy("server", F.lower("source").alias("prefix"))
             .agg(F.collect_list(F.struct("entry_id", "message")).alias("errors")))
    prefixes = F.transform(F.sequence(F.lit(0), F.length("name")), lambda n: F.lower(F.substring("name", F.lit(1), n)))
    named = jobs.select(*JOB_KEY, F.explode(F.array_distinct(prefixes)).alias("prefix"))
    ordered = F.array_sort(F.flatten(F.collect_list("errors")))
    return named.join(plans, ["server", "prefix"]).groupBy(*JOB_KEY).agg(
        F.array_join(F.transform(ordered, lambda e: e["message"]), "").alias("error_text"))


def package_last_error(jobs: DataFrame, job_log: DataFrame) -> DataFrame:
    """Per step that runs an integration package: the package's latest error message."""
    before = F.regexp_extract("step.command", r"(?is)^(.*?)\.dtsx", 1)
    steps = (jobs.select(*JOB_KEY, F.explode("steps").alias("step")).filter(F.col("step.command").rlike(r"(?i)\.dtsx"))
             .select(*JOB_KEY, "step.step_id", F.concat(F.substring_index(before, "\\", -1), F.lit(".dtsx")).alias("package_name"))
             .withColumn("package", F.lower("package_name")))
    last = (job_log.filter("kind = 'package' and detail = 'OnError'")
            .groupBy("server", F.lower("source").alias("package")).agg(F.max_by("message", "entry_id").alias("message")))
    return steps.join(last, ["server", "package"], "left").select(*JOB_KEY, "step_id", "package_name", "message")


KEEP_MARKER = "DO NOT DELETE"


def unused_jobs(jobs: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Jobs with no alert and no ``DO NOT DELETE`` note whose last run
    (1900-01-01 if never) is more than ``months`` month boundaries before
    as_of, or whose next scheduled run is already past."""
    end = as_datetime(as_of)
    ran = F.coalesce("last_run", ts_literal(dt.datetime(1900, 1, 1)))
    age = (end.year * 12 + end.month) - (F.year(ran) * 12 + F.month(ran))
    kept = jobs.filter((F.size("alerts") == 0) & (F.size("activity") > 0) & F.col("category").isNotNull()
                       & ~F.upper("description").contains(KEEP_MARKER))
    return kept.select(
        *JOB_KEY, F.col("name").alias("job_name"),
        F.when(F.col("enabled"), "Enabled").otherwise("Disabled ***").alias("status"),
        F.array_max("activity.last_executed_step_date").alias("last_run"),
        F.array_max("activity.next_scheduled_run_date").alias("next_run"),
        "description", F.col("category").alias("job_category"),
    ).filter((age > months) | (F.col("next_run") < ts_literal(end)))


MAINTENANCE_SUBSYSTEM = "Maintenance Plans(SSIS)"
# Display names of job-step subsystems (12 codes).
SUBSYSTEM_LABELS = {
    "ActiveScripting": "ActiveX Script",
    "CmdExec": "Operating system (CmdExec)",
    "PowerShell": "PowerShell",
    "Distribution": "Replication Distributor",
    "Merge": "Replication Merge",
    "QueueReader": "Replication Queue Reader",
    "Snapshot": "Replication Snapshot",
    "LogReader": "Replication Transaction-Log Reader",
    "ANALYSISCOMMAND": "SQL Server Analysis Services Command",
    "ANALYSISQUERY": "SQL Server Analysis Services Query",
    "SSIS": "SQL Server Integration Services Package",
    "TSQL": "Transact-SQL script (T-SQL)",
}
OUTCOME_LABELS = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled"}


def _labelled(col: Column, labels: dict, default: Column) -> Column:
    pairs = [F.lit(x) for pair in labels.items() for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), default)


def failed_job_steps(jobs: DataFrame, job_log: DataFrame) -> DataFrame:
    """Steps of enabled jobs whose outcome says Failed or Error, with message
    and caller; one row for each alert of the job, or one without alerts."""
    steps = (_with_starts(jobs).filter("enabled").withColumn("nominated", _nominated())
             .join(maintenance_plan_errors(jobs, job_log), JOB_KEY, "left")
             .withColumn("step", F.explode("steps")))
    maintenance = F.coalesce(F.col("step.command").contains('"Maintenance Plans\\'), F.lit(False))
    reachable = F.array_contains("nominated", F.col("step.step_id"))
    steps = steps.select(
        *JOB_KEY, F.col("name").alias("job_name"), "step.step_id", "step.step_name", "error_text", "start_time",
        "description", "alerts", "schedules", maintenance.alias("maintenance"), reachable.alias("reachable"),
        F.col("step.subsystem").alias("code"), _run_time(F.col("step")).alias("ran_at"),
        F.when(maintenance, MAINTENANCE_SUBSYSTEM)
        .otherwise(_labelled(F.col("step.subsystem"), SUBSYSTEM_LABELS, F.col("step.subsystem"))).alias("subsystem"),
        F.when(~reachable, "Disabled")
        .otherwise(_labelled(F.col("step.last_run_outcome"), OUTCOME_LABELS, F.lit("Unknown"))).alias("base"),
        F.coalesce("start_time", "run_requested_date").alias("since"))
    current = F.coalesce(F.col("ran_at") >= F.col("since"), F.lit(False))
    steps = steps.withColumn("current", current).withColumn(
        "outcome", F.when(F.col("maintenance") & F.col("error_text").isNotNull(), F.concat("base", F.lit(" + Minor Errors")))
        .when(~F.col("reachable") | F.col("current"), F.col("base")).otherwise("Did not run"),
    ).filter(F.col("outcome").contains("Failed") | F.col("outcome").contains("Error"))

    history = (job_log.filter("kind = 'step'")
               .groupBy("server", F.col("source").alias("job_id"), F.col("detail").try_cast("int").alias("step_id"),
                        F.col("logged_at").alias("ran_at"))
               .agg(F.max_by("message", "entry_id").alias("history")))
    steps = steps.join(history, [*JOB_KEY, "step_id", "ran_at"], "left")
    told = F.when(F.col("maintenance"), F.coalesce("error_text", "history")).when(
        (F.col("base") == "Failed") & F.col("code").isin("SSIS", "TSQL"), F.col("history"))
    caller = F.concat_ws(
        "", F.when(F.lower("description").contains("report server"), "Report Server, "),
        F.concat(F.lit("Alert - "), "alert", F.lit(", ")), F.concat(F.lit("Schedule - "), F.array_min("schedules")))
    return steps.withColumn("alert", F.explode_outer("alerts")).select(
        "server", "job_name", "step_id", "step_name", "outcome",
        F.when(F.col("current") & F.col("reachable"), F.col("ran_at")).alias("last_run_datetime"), "subsystem",
        F.when(F.col("ran_at") >= F.col("start_time"), told).alias("message"), caller.alias("caller"))
