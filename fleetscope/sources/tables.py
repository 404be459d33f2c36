"""Read telemetry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.schemas import EXTRA_TABLES, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One telemetry table under ``root`` (``<root>/<name>.parquet``).

    The declared schema is applied, so only the columns a job uses are read
    (column pruning) and filters on them reach the Parquet scan.
    """
    schema = TABLES.get(name) or EXTRA_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).error_log`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES and name not in EXTRA_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
