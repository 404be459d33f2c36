"""Reading a server's system views over JDBC into snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings that keep a health check from disturbing the server:
# read uncommitted rows, give up on locks after 2 s, lose any deadlock.
LOW_IMPACT_SESSION = ("SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED; SET LOCK_TIMEOUT 2000; "
                      "SET DEADLOCK_PRIORITY LOW;")


def jdbc_snapshot(spark: SparkSession, url: str, query: str, server: str, *, timeout: int = 30,
                  properties: dict[str, str] | None = None, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Rows of ``query`` (a table, view or ``SELECT``) on one server, tagged
    with ``server``. Large views can be split on a numeric column so that
    several tasks read in parallel; the result is meant to be landed as
    Parquet (see ``sources.load``) before any check reads it."""
    # a subquery, as a query cannot be split on a column
    source = f"({query}) AS snapshot" if query.lstrip()[:6].upper() == "SELECT" else query
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", source)
              .option("queryTimeout", str(timeout)).option("sessionInitStatement", LOW_IMPACT_SESSION))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load().withColumn("server", F.lit(server))
