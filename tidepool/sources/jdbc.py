"""Operational-database reads and table materialisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(spark: SparkSession, url: str, table: str, split_column: str, partitions: int,
              lower: int, upper: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table over JDBC in ``partitions`` parallel range queries on a numeric column.

    Each task reads one slice of ``[lower, upper)`` on ``split_column`` (rows outside the
    bounds go to the first and last slices), so no single connection carries the table.
    """
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def create_table_as(df: DataFrame, name: str, empty: bool = False, mode: str = "errorifexists") -> DataFrame:
    """Materialise a query as a catalog table (``CREATE TABLE AS``); ``empty`` keeps only
    the schema, as ``LIMIT 0`` does."""
    (df.limit(0) if empty else df).write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def generate_series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """Rows ``lo`` to ``hi`` inclusive, generated in parallel."""
    return spark.range(lo, hi + 1).select(F.col("id").alias(name))
