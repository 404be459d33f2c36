"""Error-log analytics: noise removal, error codes, entities, templates,
weekly summary, memory pressure and login failures.

Input rows follow ``schemas.TABLES['error_log']``. A header line
``Error: n, Severity: n, State: n.`` introduces the message logged at the
same time by the same process; the operators attach its codes with an
aggregate plus an equi-join on (server, log_date, process_info), so a
server that logs a storm of lines is spread by timestamp and never forms
one hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.functions.text import last_days, like_any, matches, null_safe_keys, sorted_join

LOG_COLUMNS = ["server", "archive_no", "line_no", "log_date", "process_info", "text"]
LOG_KEY = ["server", "archive_no", "line_no"]
HEADER_KEY = ["server", "log_date", "process_info"]


def dedupe_lines(log: DataFrame) -> DataFrame:
    """One row per (server, archive_no, line_no). Repeated collections of a
    line are identical rows, so removing whole-row copies is the same and
    runs as a hash aggregate (a keyed ``first()`` over strings would need a
    sort). The line key makes the shuffle evenly spread."""
    return log.select(*LOG_COLUMNS).distinct()


def errorlog_denoise(log: DataFrame, as_of, *,
                     exact_texts: Sequence[str] = rules.NOISE_EXACT_TEXTS,
                     like_patterns: Sequence[str] = rules.NOISE_LIKE_PATTERNS,
                     noise_process: str = rules.NOISE_PROCESS,
                     days: int = 7) -> DataFrame:
    """Last week's lines that are not routine noise, columns unchanged.

    Drops NULL dates and texts, lines outside ``(as_of - days, as_of]``,
    lines of process ``noise_process``, exact noise texts and case-insensitive
    LIKE matches, both without the text's trailing blanks. Repeated rows stay
    repeated.
    """
    exact = sorted({t.rstrip(" ") for t in exact_texts})
    lowered = F.lower(F.rtrim(F.col("text")))
    keep = (
        last_days(F.col("log_date"), as_of, days)
        & F.col("text").isNotNull()
        & ~F.coalesce(F.col("process_info") == F.lit(noise_process), F.lit(False))
        & ~F.rtrim(F.col("text")).isin(exact)
        & ~like_any(lowered, like_patterns)
    )
    return log.filter(keep).select(*LOG_COLUMNS)


def _header_codes(log: DataFrame, *, error: str | None = None) -> DataFrame:
    """Per (server, log_date, process_info): codes of the header line with the
    lowest line_no. Reduced with a partial (map-side) aggregate."""
    hdr = rules.ERROR_HEADER_REGEX
    heads = log.filter(matches(F.col("text"), hdr)).select(
        *HEADER_KEY,
        F.struct(
            F.col("line_no"), F.col("archive_no"),
            F.regexp_extract("text", hdr, 1).alias("error"),
            F.regexp_extract("text", hdr, 2).alias("severity"),
            F.regexp_extract("text", hdr, 3).alias("state"),
        ).alias("h"),
    )
    if error is not None:
        heads = heads.filter(F.col("h.error") == F.lit(error))
    return heads.groupBy(*HEADER_KEY).agg(F.min("h").alias("h"))


def errorlog_attach_codes(log: DataFrame) -> DataFrame:
    """Message lines with the error, severity and state of their header.

    Header lines leave the output; a line without a header gets ''.
    Matching is on server, log_date and process_info with NULL-safe
    equality. Lines with NULL text are dropped; repeated rows stay repeated.
    """
    log = log.select(*LOG_COLUMNS).filter(F.col("text").isNotNull())
    heads = _header_codes(log)
    msgs = log.filter(~matches(F.col("text"), rules.ERROR_HEADER_REGEX))
    joined = msgs.alias("m").join(heads.alias("h"), null_safe_keys("m", "h", HEADER_KEY), "left")
    return joined.select(
        *[F.col(f"m.{c}").alias(c) for c in LOG_COLUMNS],
        F.coalesce(F.col("h.h.error"), F.lit("")).alias("error"),
        F.coalesce(F.col("h.h.severity"), F.lit("")).alias("severity"),
        F.coalesce(F.col("h.h.state"), F.lit("")).alias("state"),
    )


def user_name_expr(text_col: str = "text",
                   user_rules: Sequence[tuple[str, int]] = rules.USER_NAME_RULES):
    text = F.col(text_col)
    expr = None
    for pattern, group in user_rules:
        value = F.regexp_extract(text, pattern, group)
        test = matches(text, pattern)
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return expr.otherwise(F.lit(""))


def database_name_expr(text_col: str = "text",
                       db_rules: Sequence[tuple[str, str, int]] = rules.DATABASE_RULES):
    text = F.col(text_col)
    expr = None
    for test, extract, group in db_rules:
        value = F.regexp_extract(text, extract, group)
        hit = matches(text, test)
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    return expr.otherwise(F.lit(""))


def message_template_expr(text_col: str = "text",
                          template_rules: Sequence[tuple[str, str]] = rules.MESSAGE_TEMPLATE_RULES):
    text = F.col(text_col)
    expr = None
    for pattern, message in template_rules:
        hit = matches(text, pattern)
        expr = F.when(hit, F.lit(message)) if expr is None else expr.when(hit, F.lit(message))
    return expr.otherwise(text)


def errorlog_entities(log: DataFrame) -> DataFrame:
    """Lines plus ``user_name`` and ``database_name`` (a name or a numeric
    database id) from the first matching rule, else ''. Case-sensitive."""
    return log.withColumn("user_name", user_name_expr()).withColumn(
        "database_name", database_name_expr())


def errorlog_templates(log: DataFrame) -> DataFrame:
    """Lines plus ``message``: one of six fixed texts for messages with
    variable parts (first matching rule), else the text itself."""
    return log.withColumn("message", message_template_expr())


def summarize_enriched(enriched: DataFrame) -> DataFrame:
    """Group enriched lines by server, message and codes."""
    def non_empty(c: str):
        return F.when(F.col(c) != F.lit(""), F.col(c))

    return enriched.groupBy("server", "message", "error", "severity", "state").agg(
        sorted_join(F.collect_set(non_empty("user_name"))).alias("user_names"),
        sorted_join(F.collect_set(non_empty("database_name"))).alias("databases"),
        F.max("process_info").alias("process_info"),
        F.count(F.lit(1)).alias("count"),
        F.max("text").alias("original_message"),
    )


def errorlog_summary(log: DataFrame, as_of, *,
                     exact_texts: Sequence[str] = rules.NOISE_EXACT_TEXTS,
                     like_patterns: Sequence[str] = rules.NOISE_LIKE_PATTERNS,
                     days: int = 7) -> DataFrame:
    """The weekly error-log summary of every server.

    Pipeline: last week's lines, repeated lines once, noise removed, header
    codes attached, users and databases extracted, messages templated, then
    one row per (server, message, error, severity, state) with the line
    count, max process, ', '-joined sorted distinct users and databases and
    the max raw text. Counts and maxima are combined map-side before the
    final shuffle, so a noisy server does not make a hot reducer.
    """
    week = log.filter(last_days(F.col("log_date"), as_of, days) & F.col("text").isNotNull())
    clean = errorlog_denoise(dedupe_lines(week), as_of, exact_texts=exact_texts,
                             like_patterns=like_patterns, days=days)
    coded = errorlog_attach_codes(clean)
    enriched = errorlog_templates(errorlog_entities(coded))
    return summarize_enriched(enriched).select(
        "server", "message", "error", "severity", "state", "user_names", "databases",
        "process_info", "count", "original_message")


def memory_pressure(log: DataFrame, servers: DataFrame, as_of, *,
                    patterns: Sequence[str] = rules.MEMORY_LIKE_PATTERNS,
                    days: int = 7, prefix_len: int = 40) -> DataFrame:
    """Per server, the largest group of last week's memory-error lines.

    Lines (noise filter not applied, repeated lines once) are grouped by
    their first ``prefix_len`` characters; the biggest group is reported as
    ``max_count`` and a sentence. Every server of ``servers`` gets a row;
    one without memory errors has NULLs.
    """
    lines = log.filter(
        last_days(F.col("log_date"), as_of, days)
        & like_any(F.lower(F.col("text")), patterns)
    )
    groups = (dedupe_lines(lines)
              .groupBy("server", F.substring("text", 1, prefix_len).alias("prefix"))
              .agg(F.count(F.lit(1)).alias("n")))
    top = groups.groupBy("server").agg(F.max(F.struct("n", "prefix")).alias("top"))
    sentence = F.format_string(
        "There are %d memory pressure alerts in the error log starting '%s'.",
        F.col("top.n"), F.col("top.prefix"))
    return (servers.select("server").distinct()
            .join(top, "server", "left")
            .select("server", F.col("top.n").alias("max_count"),
                    F.when(F.col("top").isNotNull(), sentence).alias("memory_issue")))


LOGIN_FAILED_PREFIX = "Login failed for user "
LOGIN_USER_REGEX = r"^Login failed for user '([\s\S]*?)'\. Reason"
CLIENT_REGEX = r"\[CLIENT: ([\s\S]*?)\]"


def login_failure_summary(log: DataFrame, as_of, *, days: int = 7) -> DataFrame:
    """Per server, login and reason state: last week's failed logins.

    The state comes from the ``Error: 18456`` header with the lowest line_no
    logged at the same time by the same process, else ''. ``clients``
    counts distinct client addresses.
    """
    week = log.filter(last_days(F.col("log_date"), as_of, days) & F.col("text").isNotNull())
    heads = _header_codes(week.filter(F.col("text").startswith("Error: 18456, Severity: 14,")), error="18456")
    fails = dedupe_lines(week.filter(F.col("text").startswith(LOGIN_FAILED_PREFIX)))
    joined = fails.alias("m").join(heads.alias("h"), null_safe_keys("m", "h", HEADER_KEY), "left")
    text = F.col("m.text")
    rows = joined.select(
        F.col("m.server").alias("server"),
        F.when(text.rlike(LOGIN_USER_REGEX), F.regexp_extract(text, LOGIN_USER_REGEX, 1)).alias("user_name"),
        F.coalesce(F.col("h.h.state"), F.lit("")).alias("state"),
        F.when(text.rlike(CLIENT_REGEX), F.regexp_extract(text, CLIENT_REGEX, 1)).alias("client"),
        F.col("m.log_date").alias("log_date"),
    )
    return rows.groupBy("server", "user_name", "state").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("client").alias("clients"),
        F.min("log_date").alias("first_seen"),
        F.max("log_date").alias("last_seen"),
    )
