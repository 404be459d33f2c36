"""Report assembly: header rows, XML sections, one document per server,
user-written SQL checks and collection diagnostics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope import __version__
from fleetscope.functions.text import ts_literal


def report_metadata(servers: DataFrame, client_id: str, client: str, as_of) -> DataFrame:
    """One header row per server. The id is a hash of client, server and
    report date, so reruns agree and servers differ."""
    date = ts_literal(as_of)
    return servers.select("server").distinct().select(
        F.md5(F.concat_ws("|", F.lit(client), F.col("server"), date.cast("string"))).alias("id"),
        F.lit(client_id).alias("client_id"), F.lit(client).alias("client"), date.alias("date"),
        "server", F.lit(__version__).alias("client_version"))


_TAG_OK = re.compile(r"^[A-Za-z_][A-Za-z0-9_.-]*$")


def xml_tags(columns: list[str]) -> list[str]:
    """Element names for columns: legal names kept, others numbered by
    position (``Column3``)."""
    return [c if c and _TAG_OK.match(c) and not c.lower().startswith("xml") else f"Column{i + 1}"
            for i, c in enumerate(columns)]


def _xml_text(col):
    """Escape text for element content and drop characters XML forbids."""
    text = F.regexp_replace(col, r"[\x00-\x08\x0B\x0C\x0E-\x1F]", "")
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(raw), F.lit(ent))
    return text


# Ranked sections and the column by which their rows descend within a server.
SECTION_ORDER = {
    "ErrorLog": "count",
    "WaitStats": "wait_time",
    "TopQueries": "avg_metric",
    "MissingIndexes": "improvement_measure",
}
# Stands for the whole fleet where a server is named.
FLEET = "fleet"


def section_xml(df: DataFrame, name: str, server_col: str = "server", order: str | None = None) -> DataFrame:
    """Rows of one section as ``<name_Data>`` elements with one child per
    column: booleans as 1/0, NULL as an empty element, illegal column names
    replaced by positional tags. Returns ``server, section, ord, xml``;
    ``ord`` orders the rows within the server's section: from the largest
    value of the column ``order`` down, or else by content."""
    cols = [c for c in df.columns if c != server_col]
    tags = xml_tags(cols)
    types = dict(df.dtypes)
    parts = []
    for c, tag in zip(cols, tags):
        v = F.col(f"`{c}`")
        if types[c] == "boolean":
            text = F.when(v, F.lit("1")).when(~v, F.lit("0"))
        else:
            text = _xml_text(v.cast("string"))
        parts.append(F.when(text.isNull(), F.lit(f"<{tag}/>"))
                     .otherwise(F.concat(F.lit(f"<{tag}>"), text, F.lit(f"</{tag}>"))))
    body = F.concat(F.lit(f"<{name}_Data>"), *parts, F.lit(f"</{name}_Data>")) if parts \
        else F.lit(f"<{name}_Data/>")
    rank = F.coalesce(-F.col(order).cast("double"), F.lit(float("inf"))) if order else F.xxhash64("xml").cast("double")
    rows = df.select(F.col(server_col).alias("server"), body.alias("xml"), *([order] if order else []))
    return rows.select("server", F.lit(name).alias("section"), rank.alias("ord"), "xml")


SECTION_SCHEMA = "server string, section string, ord double, xml string"


def server_report(spark: SparkSession, sections: dict[str, DataFrame], servers: DataFrame, path: str,
                  as_of, compress: bool = True) -> DataFrame:
    """Write one XML document per server under ``path``/date=/server_key=.

    Each document is ``<Report>`` holding every section as an element
    (empty when the section has no rows for the server). Lines are first stored
    under ``path``/lines, which works out every section once, and then dealt out
    by range: the lines of a busy server fill several files, which make its
    document in the order of their names. Ranked sections keep their order. A
    rerun replaces the documents of its date only. Returns the stored lines of
    that date: ``value, date, server_key``.
    """
    names = sorted(sections)
    parts = [section_xml(df, name, order=SECTION_ORDER.get(name)) for name, df in sections.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    srv = servers.select("server").distinct()
    numbered = F.array(*[F.struct(F.lit(n).alias("section"), F.lit(i).alias("sec_no"))
                         for i, n in enumerate(names)])
    frame = srv.select("server", F.inline(numbered))
    sec_no = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    opens = frame.select("server", "section", "sec_no", F.lit(0).alias("part"), F.lit(0.0).alias("ord"),
                         F.concat(F.lit("<"), F.col("section"), F.lit(">")).alias("line"))
    closes = frame.select("server", "section", "sec_no", F.lit(2).alias("part"), F.lit(0.0).alias("ord"),
                          F.concat(F.lit("</"), F.col("section"), F.lit(">")).alias("line"))
    body = rows.select("server", "section", sec_no[F.col("section")].alias("sec_no"), F.lit(1).alias("part"),
                       "ord", F.col("xml").alias("line"))
    head = srv.select("server", F.lit("").alias("section"), F.lit(-1).alias("sec_no"), F.lit(0).alias("part"),
                      F.lit(0.0).alias("ord"), F.lit("<Report>").alias("line"))
    tail = srv.select("server", F.lit("").alias("section"), F.lit(len(names)).alias("sec_no"),
                      F.lit(0).alias("part"), F.lit(0.0).alias("ord"), F.lit("</Report>").alias("line"))
    lines = head.unionByName(opens).unionByName(body).unionByName(closes).unionByName(tail)
    date = f"{as_of:%Y-%m-%d}"
    out = lines.select(
        F.replace(F.col("server"), F.lit("\\"), F.lit("@")).alias("server_key"),
        "server", "sec_no", "part", "ord", "line")
    staged = f"{path}/lines/date={date}"
    out.write.mode("overwrite").parquet(staged)
    order = ["server_key", "sec_no", "part", "ord"]
    writer = (spark.read.schema(out.schema).parquet(staged).repartitionByRange(*order)
              .sortWithinPartitions(*order, "line")
              .select("server_key", "line")
              .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("server_key"))
    if compress:
        writer = writer.option("compression", "gzip")
    writer.text(f"{path}/date={date}")
    stored = spark.read.schema("value string, server_key string").text(f"{path}/date={date}")
    return stored.select("value", F.lit(date).cast("date").alias("date"), "server_key")


def run_sql_checks(spark: SparkSession, checks: dict[str, str], tables: dict[str, DataFrame],
                   args: dict | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run user SQL checks (name -> Spark SQL text) over the fleet tables.

    Each check is one query and becomes a section named after it. It runs at
    once and its result is checkpointed, so a check that fails, also on some
    value in the data, is reported in the returned diagnostics (``server``,
    ``subject``, ``error`` with the whole message) and does not stop the others.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    sections: dict[str, DataFrame] = {}
    failures = []
    for name, text in sorted(checks.items()):
        try:
            result = spark.sql(text, args or None)
            if "server" not in result.columns:
                raise ValueError("a check must return a server column")
            sections[name] = result.checkpoint()
        except Exception as exc:  # a broken user check is reported, not fatal
            failures.append((FLEET, name, f"{type(exc).__name__}: {exc}".strip()))
    diag = spark.createDataFrame(failures, T.StructType([
        T.StructField("server", T.StringType()),
        T.StructField("subject", T.StringType()), T.StructField("error", T.StringType())]))
    return sections, diag


def _failed_or_slow(collection_runs: DataFrame, script_seconds: int, builtin_seconds: int) -> DataFrame:
    """One row per failed or slow run, each run once, with its error or a note on its duration."""
    limit = F.when(F.col("kind") == "script", script_seconds).otherwise(builtin_seconds)
    failed = F.coalesce(F.col("error") != "", F.lit(False))
    note = F.concat(F.lit("Query run successfully! but execution has been taking too long("),
                    F.col("duration").cast("string"), F.lit(" sec)"))
    return (collection_runs.dropDuplicates(["server", "seq"]).filter(failed | (F.col("duration") > limit))
            .select("server", "seq", "subject", F.when(failed, F.col("error")).otherwise(note).alias("error"), "duration"))


def collection_diagnostics(collection_runs: DataFrame, script_seconds: int = 15,
                           builtin_seconds: int = 3) -> DataFrame:
    """Checks that failed on a server, or ran longer than their kind's threshold."""
    return _failed_or_slow(collection_runs, script_seconds, builtin_seconds).filter("server <> ''")


def error_digest(collection_runs: DataFrame, script_seconds: int = 15, builtin_seconds: int = 3) -> DataFrame:
    """Failure and slowness messages as ``subject: text`` gathered per server
    in run order; an empty server is the group of general messages."""
    message = F.when(F.col("subject") == "", F.col("error")).otherwise(F.concat_ws(": ", "subject", "error"))
    ordered = F.array_sort(F.collect_list(F.struct("seq", message.alias("m"))))
    return _failed_or_slow(collection_runs, script_seconds, builtin_seconds).groupBy("server").agg(
        F.count(F.lit(1)).alias("error_count"), F.array_join(F.transform(ordered, lambda s: s["m"]), "\n").alias("digest"))
