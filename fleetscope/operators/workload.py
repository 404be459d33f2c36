"""Workload and index analytics: waits, costly statements, missing,
duplicate and heap indexes.

Top-k per server is ``row_number() <= k`` over a window partitioned by
server; Catalyst turns that into a per-partition group limit before the
shuffle, so only k rows per server and input partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.functions.text import sorted_join


def top_k_per(df: DataFrame, partition: Sequence[str], order: Sequence, k: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def wait_stats(waits: DataFrame, *, k: int = 100,
               benign: Sequence[str] = rules.BENIGN_WAIT_TYPES, min_ms: int = 1000) -> DataFrame:
    """Per server, the k largest non-benign waits above ``min_ms``, in whole
    seconds (ties by wait type)."""
    rows = waits.filter(~F.col("wait_type").isin(list(benign)) & (F.col("wait_time_ms") > min_ms))
    top = top_k_per(rows, ["server"], [F.col("wait_time_ms").desc(), F.col("wait_type").asc()], k)
    return top.select("server", "wait_type", (F.col("wait_time_ms") / 1000).cast("long").alias("wait_time"))


STAT_KEY = ["server", "plan_handle", "statement_start_offset", "statement_end_offset"]


def _per_execution(total: str):
    return F.when(F.col("execution_count") != 0, F.expr(f"{total} div execution_count"))


def statement_text(text: str = "text", start: str = "statement_start_offset",
                   end: str = "statement_end_offset"):
    """The statement cut from its batch by byte offsets (2 bytes per
    character, end -1 = to the end); an empty cut gives the whole batch."""
    t, s, e = F.col(text), F.col(start), F.col(end)
    pos = F.expr(f"{start} div 2 + 1")
    cut = F.when(e == -1, t.substr(pos, F.length(t) + 1)).otherwise(
        t.substr(pos, F.expr(f"({end} - {start}) div 2 + 1")))
    return F.when(t.isNull(), F.lit(None)).when(cut == F.lit(""), t).otherwise(cut)


def top_queries(query_stats: DataFrame, sql_texts: DataFrame, databases: DataFrame, *,
                k: int = 10) -> DataFrame:
    """Per server, the k costliest statements per execution for each of I/O
    (physical reads + logical writes), Mem (logical reads) and CPU (worker
    time), with the statement text and database name."""
    stats = query_stats.dropDuplicates(STAT_KEY)
    metrics = stats.select(
        "server", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
        "execution_count", "last_execution_time",
        F.when(F.col("execution_count") != 0,
               F.expr("(total_elapsed_time div 1000000) div execution_count")).alias("avg_duration"),
        F.explode(F.array(
            F.struct(F.lit("I/O").alias("check_type"),
                     _per_execution("(total_physical_reads + total_logical_writes)").alias("avg_metric")),
            F.struct(F.lit("Mem").alias("check_type"),
                     _per_execution("total_logical_reads").alias("avg_metric")),
            F.struct(F.lit("CPU").alias("check_type"),
                     _per_execution("total_worker_time").alias("avg_metric")),
        )).alias("m"),
    ).select("*", "m.check_type", "m.avg_metric").drop("m")
    top = top_k_per(metrics, ["server", "check_type"],
                    [F.col("avg_metric").desc_nulls_last(), F.col("plan_handle"),
                     F.col("statement_start_offset")], k)
    texts = sql_texts.select("server", "sql_handle", "database_id", "text")
    names = databases.select("server", "database_id", F.col("name").alias("database_name"))
    joined = top.join(texts, ["server", "sql_handle"], "left").join(names, ["server", "database_id"], "left")
    return joined.select(
        "server", "check_type", "plan_handle", "statement_start_offset", "execution_count",
        "avg_metric", "last_execution_time", "avg_duration",
        statement_text().alias("query_text"), "database_name")


_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# Comments and quoted strings; an unclosed one runs to the end of the text.
LITERAL_REGEX = r"/\*[\s\S]*?(?:\*/|\z)|--[^\r\n]*|[Nn]?'(?:[^']++|'')*+(?:'|\z)"


def statement_shape(text: Column) -> Column:
    """A statement without what differs between its uses: comments, literals, case and spacing."""
    found = F.regexp_extract_all(text, F.lit(LITERAL_REGEX), 0)
    instead = F.transform(found, lambda t: F.when(t.startswith("/*") | t.startswith("--"), " ").otherwise("?"))
    plain = F.array_join(F.zip_with(F.split(text, LITERAL_REGEX), instead, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    plain = F.regexp_replace(plain, r"(?<![\p{L}_@#$0-9])[0-9]+", "?")
    return F.trim(F.regexp_replace(F.lower(plain), r"[ \t\r\n]+", " "), F.lit(" ;"))


def workload_digest(query_stats: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """What statements of one shape cost together on the whole fleet."""
    stats = query_stats.dropDuplicates(STAT_KEY)
    texts = stats.join(sql_texts.select("server", "sql_handle", "text"), ["server", "sql_handle"], "left")
    costs = {"executions": "execution_count", "cpu_time": "total_worker_time", "logical_reads": "total_logical_reads",
             "elapsed_time": "total_elapsed_time"}
    shapes = texts.groupBy(statement_shape(F.coalesce(statement_text(), F.lit(""))).alias("shape")).agg(
        F.countDistinct("server").alias("servers"), F.count(F.lit(1)).alias("statements"),
        *[F.sum(c).alias(name) for name, c in costs.items()])
    every = stats.agg(F.sum("total_worker_time")).scalar()
    return shapes.withColumn("cpu_share", F.try_divide(F.col("cpu_time").cast("double"), every))


# Statements, groups of hints and whole hints, in document order; comments and raw text hide none.
PLAN_TAG_REGEX = (
    r"(<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>|</StmtSimple\s*>"
    rf"|<(?:StmtSimple|MissingIndexGroup)\b{_ATTRIBUTES}>"
    rf"|<MissingIndex\b{_ATTRIBUTES}(?:(?<=/)>|>[\s\S]*?</MissingIndex\s*>))")

# Walks over the tags with a stack of open statements. A hint belongs to the innermost one.
_OWNED_HINTS = """aggregate(tags,
  CAST((0, array(), '', array()) AS STRUCT<seen: INT, open: ARRAY<STRUCT<id: INT, tag: STRING>>, `group`: STRING,
    hints: ARRAY<STRUCT<statement_id: INT, hint_no: INT, xml: STRING>>>),
  (s, tag) -> CASE
    WHEN startswith(tag, '<StmtSimple') THEN named_struct('seen', s.seen + 1,
      'open', IF(endswith(tag, '/>'), s.open, concat(s.open, array(named_struct('id', s.seen + 1, 'tag', tag)))),
      'group', s.`group`, 'hints', s.hints)
    WHEN startswith(tag, '</StmtSimple') THEN named_struct('seen', s.seen,
      'open', slice(s.open, 1, greatest(size(s.open) - 1, 0)), 'group', s.`group`, 'hints', s.hints)
    WHEN startswith(tag, '<MissingIndexGroup') THEN named_struct('seen', s.seen, 'open', s.open, 'group', tag, 'hints', s.hints)
    WHEN startswith(tag, '<MissingIndex') AND size(s.open) > 0 THEN named_struct('seen', s.seen, 'open', s.open,
      'group', s.`group`, 'hints', concat(s.hints, array(named_struct(
        'statement_id', element_at(s.open, -1).id,
        'hint_no', size(filter(s.hints, h -> h.statement_id = element_at(s.open, -1).id)) + 1,
        'xml', concat('<Hint>', regexp_replace(element_at(s.open, -1).tag, '>$', '/>'),
                      regexp_replace(s.`group`, '/?>$', '/>'), tag, '</Hint>')))))
    ELSE s END,
  s -> s.hints)"""

HINT_SCHEMA = (
    "`StmtSimple` STRUCT<`_StatementText`: STRING>, `MissingIndexGroup` STRUCT<`_Impact`: DOUBLE>, "
    "`MissingIndex` STRUCT<`_Database`: STRING, `_Schema`: STRING, `_Table`: STRING, "
    "`ColumnGroup`: ARRAY<STRUCT<`_Usage`: STRING, `Column`: ARRAY<STRUCT<`_Name`: STRING>>>>>"
)


def _usage_columns(usage: str):
    names = F.flatten(F.transform(
        F.filter(F.col("x.MissingIndex.ColumnGroup"), lambda g: g["_Usage"] == F.lit(usage)),
        lambda g: F.transform(g["Column"], lambda c: c["_Name"])))
    names = F.filter(names, lambda n: n.isNotNull())
    return F.when(F.size(names) > 0, sorted_join(names))


def plan_suggestions(query_plans: DataFrame, query_stats: DataFrame) -> DataFrame:
    """One row per statement and missing-index hint of the cached plans that
    have statistics, with the column lists per usage and the plan's summed
    execution statistics.

    Documents without a hint are skipped by a cheap ``contains`` before any
    parsing. Statements may stand inside statements: they are numbered in
    document order, and a hint counts for the innermost one around it. Each
    hint is parsed with ``from_xml`` together with its statement's and its
    group's opening tags.
    """
    stats = (query_stats.dropDuplicates(STAT_KEY)
             .groupBy("server", "plan_handle")
             .agg(F.sum("execution_count").alias("execution_count"),
                  F.sum("total_logical_reads").alias("total_logical_reads"),
                  F.sum("total_worker_time").alias("total_worker_time"),
                  F.max("last_execution_time").alias("last_execution_time")))
    plans = query_plans.filter(
        F.col("query_plan").isNotNull() & F.col("query_plan").contains("<MissingIndexGroup"))
    tags = plans.select("server", "plan_handle", F.regexp_extract_all("query_plan", F.lit(PLAN_TAG_REGEX), 1).alias("tags"))
    hints = tags.select("server", "plan_handle", F.explode(F.expr(_OWNED_HINTS)).alias("h")).select(
        "server", "plan_handle", "h.statement_id", "h.hint_no", F.from_xml("h.xml", HINT_SCHEMA).alias("x"))
    rows = hints.select(
        "server", "plan_handle", "statement_id", "hint_no",
        F.col("x.StmtSimple._StatementText").alias("code"),
        F.col("x.MissingIndexGroup._Impact").alias("impact"),
        F.col("x.MissingIndex._Database").alias("database_name"),
        F.col("x.MissingIndex._Schema").alias("schema_name"),
        F.col("x.MissingIndex._Table").alias("table_name"),
        _usage_columns("EQUALITY").alias("equality_columns"),
        _usage_columns("INEQUALITY").alias("inequality_columns"),
        _usage_columns("INCLUDE").alias("include_columns"),
    )
    return rows.join(stats, ["server", "plan_handle"], "inner").select(
        "server", "plan_handle", "statement_id", "hint_no",
        "code", "impact", "database_name", "schema_name", "table_name", "equality_columns",
        "inequality_columns", "include_columns", "execution_count", "total_logical_reads",
        "total_worker_time", "last_execution_time")


def _bare(col):
    return F.regexp_replace(col, r"[\[\]]", "")


def missing_indexes(suggestions: DataFrame, *, k: int = 20) -> DataFrame:
    """Per server, the k highest-scoring missing-index suggestions.

    score = executions * 0.1 * logical reads * worker time * trunc(impact),
    computed exactly up to 38 digits and as a double beyond, which ranks
    first. Suggestions are grouped by
    table, column lists and score; the statement names its index after the
    table and key columns.
    """
    dec = "decimal(38,0)"
    factors = [F.col("execution_count"), F.col("total_logical_reads"), F.col("total_worker_time"), F.floor("impact")]
    exact, size = factors[0].cast(dec), factors[0].cast("double")
    for factor in factors[1:]:
        exact, size = F.try_multiply(exact, factor.cast(dec)).try_cast(dec), size * factor.cast("double")
    # ten times the score; NULL beyond 38 digits, where the double takes over
    score, rough = exact, F.when(exact.isNull(), size)
    lists = ["equality_columns", "inequality_columns", "include_columns"]
    grouped = (suggestions.withColumn("score", score).withColumn("rough", rough)
               .groupBy("server", "database_name", "schema_name", "table_name", *lists, "score", "rough")
               .agg(F.sum("execution_count").alias("execution_count"),
                    F.sum("total_logical_reads").alias("total_logical_reads"),
                    F.sum("total_worker_time").alias("total_cpu_time"),
                    F.max("code").alias("code"),
                    F.max("last_execution_time").alias("execution_time")))
    grouped = grouped.withColumn(
        "object_name", F.concat_ws(".", "database_name", "schema_name", "table_name"))
    top = top_k_per(grouped, ["server"],
                    [F.col("rough").desc_nulls_last(), F.col("score").desc(), F.col("object_name")] + [F.col(c).asc_nulls_first() for c in lists], k)
    keys = F.coalesce(F.col("equality_columns"), F.col("inequality_columns"))
    index_name = F.concat(
        F.lit("[IX_"), _bare(F.col("table_name")), F.lit("_"),
        F.regexp_replace(_bare(keys), r",\s*", "_"), F.lit("]"))
    statement = F.concat(
        F.lit("CREATE INDEX "), index_name, F.lit(" ON "), F.col("object_name"),
        F.lit(" ("), keys, F.lit(")"),
        F.when(F.col("include_columns").isNotNull(),
               F.concat(F.lit(" INCLUDE ("), F.col("include_columns"), F.lit(")"))).otherwise(F.lit("")))
    return top.select(
        "server", "object_name", "database_name",
        (F.coalesce(F.col("score").cast("double"), "rough") / 10).alias("improvement_measure"),
        *lists, statement.alias("create_index_statement"), "code", "execution_count",
        "total_logical_reads", "total_cpu_time", "execution_time")


def _index_signature(index_columns: DataFrame) -> DataFrame:
    """Ordered key columns and the included set of each index."""
    return index_columns.groupBy("server", "database_id", "object_id", "index_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("key_no") > 0, F.struct("key_no", "column_id"))))
        .alias("keys"),
        F.array_sort(F.collect_set(F.when(F.col("key_no") == 0, F.col("column_id")))).alias("included"),
    )


def duplicate_indexes(indexes: DataFrame, index_columns: DataFrame, index_usage: DataFrame,
                      objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Pairs of enabled indexes on one table with the same ordered keys,
    included columns, type and uniqueness (lower index id first), with both
    indexes' seeks and scans. Online user databases only; indexes without
    columns are skipped."""
    dbs = databases.filter((F.col("database_id") > 4) & (F.col("state") == 0)).select(
        "server", "database_id", F.col("name").alias("database_name"))
    sig = _index_signature(index_columns).withColumn(
        "keys", F.transform("keys", lambda s: s["column_id"]))
    idx = (indexes.filter(~F.col("is_disabled"))
           .join(sig, ["server", "database_id", "object_id", "index_id"])
           .filter(F.size("keys") > 0)
           .join(index_usage.select("server", "database_id", "object_id", "index_id", "user_seeks", "user_scans"),
                 ["server", "database_id", "object_id", "index_id"], "left")
           .select("server", "database_id", "object_id", "index_id", "name", "type_desc", "is_unique",
                   "keys", "included",
                   F.coalesce("user_seeks", F.lit(0)).alias("seeks"),
                   F.coalesce("user_scans", F.lit(0)).alias("scans")))
    match = ["server", "database_id", "object_id", "type_desc", "is_unique", "keys", "included"]
    a, b = idx.alias("a"), idx.alias("b")
    cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in match] + [F.col("a.index_id") < F.col("b.index_id")]
    pairs = a.join(b, cond).select(
        F.col("a.server").alias("server"), F.col("a.database_id").alias("database_id"),
        F.col("a.object_id").alias("object_id"),
        F.col("a.name").alias("index_name"), F.col("b.name").alias("exact_duplicate"),
        F.col("a.seeks").alias("index_seeks"), F.col("a.scans").alias("index_scans"),
        F.col("b.seeks").alias("duplicate_seeks"), F.col("b.scans").alias("duplicate_scans"))
    tables = objects.select("server", "database_id", "object_id", F.col("name").alias("table_name"))
    return (pairs.join(dbs, ["server", "database_id"]).join(tables, ["server", "database_id", "object_id"])
            .select("server", "database_name", "table_name", "index_name", "exact_duplicate",
                    "index_seeks", "index_scans", "duplicate_seeks", "duplicate_scans"))


def heap_tables(indexes: DataFrame, objects: DataFrame, partitions: DataFrame,
                allocation_units: DataFrame, databases: DataFrame, *,
                excluded_databases: Sequence[str] = ("master", "tempdb", "model", "msdb",
                                                      "distribution", "ReportServer",
                                                      "ReportServerTempDB")) -> DataFrame:
    """User tables without a clustered index in user databases: rows and
    total, used and unused GB (pages * 8 / 1024^2, 2 places); rounded total
    above 0; most rows first."""
    dbs = databases.filter((F.col("database_id") > 4)
                           & ~F.lower(F.col("name")).isin([d.lower() for d in excluded_databases])
                           ).select("server", "database_id", F.col("name").alias("database_name"))
    heaps = (indexes.filter(F.col("index_id") == 0).select("server", "database_id", "object_id")
             .join(objects.filter((F.col("type") == "U") & ~F.col("is_ms_shipped"))
                   .select("server", "database_id", "object_id", "schema_name", F.col("name").alias("table_name")),
                   ["server", "database_id", "object_id"]))
    parts = partitions.filter(F.col("index_id") == 0)
    rows = parts.groupBy("server", "database_id", "object_id").agg(F.sum("row_count").alias("row_count"))
    space = (parts.join(allocation_units, (parts.server == allocation_units.server)
                        & (parts.database_id == allocation_units.database_id)
                        & (parts.partition_id == allocation_units.container_id))
             .groupBy(parts.server, parts.database_id, parts.object_id)
             .agg(F.sum("total_pages").alias("total_pages"), F.sum("used_pages").alias("used_pages")))
    def gb(c: str):
        return F.round(F.col(c).cast("decimal(38,2)") * 8 / (1024 * 1024), 2)

    out = (heaps.join(dbs, ["server", "database_id"]).join(rows, ["server", "database_id", "object_id"])
           .join(space, ["server", "database_id", "object_id"], "left")
           .select("server", "database_name", "schema_name", "table_name", "row_count",
                   gb("total_pages").cast("decimal(36,2)").alias("total_gb"),
                   gb("used_pages").cast("decimal(36,2)").alias("used_gb"),
                   F.round((F.col("total_pages") - F.col("used_pages")).cast("decimal(38,2)") * 8 / (1024 * 1024), 2)
                   .cast("decimal(36,2)").alias("unused_gb")))
    return out.filter(F.col("total_gb") > 0).orderBy(F.col("row_count").desc(), "server", "database_name",
                                                      "schema_name", "table_name")
