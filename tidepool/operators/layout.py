"""Physical layout reports and maintenance: file inventories, data-skipping estimates from
per-file minimum and maximum values, and compaction of small files.

File listings come from Spark's ``binaryFile`` source (only path and length are read) and
row counts from the ``_metadata.file_path`` column of a Parquet scan, so both run as
distributed jobs however many files a table has.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, bytes)`` of the data files under ``path``; hidden and marker files
    (names starting with ``.`` or ``_``) are skipped by the listing."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select(F.col("path").alias("file_path"), F.col("length").alias("bytes")))
    name = F.element_at(F.split("file_path", "/"), -1)
    return listed.where(~name.startswith("_") & ~name.startswith("."))


def file_rows(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, rows)`` per Parquet data file."""
    return (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))


def file_inventory(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Per table: data files, rows, total and average bytes."""
    parts = []
    for name, path in tables.items():
        sizes = file_sizes(spark, path).agg(F.count(F.lit(1)).alias("files"),
                                            F.sum("bytes").alias("total_bytes"))
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(sizes.select(F.lit(name).alias("table_name"), "files",
                                  rows.select("rows").scalar().alias("rows"), "total_bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "files", "rows", F.col("total_bytes").cast("bigint").alias("total_bytes"),
                      (F.col("total_bytes") / F.col("files")).alias("avg_bytes"))


def per_file_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file of a Parquet-backed frame: row count and min/max of ``columns``
    (partition columns included, which are constant within a file)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.select(F.col("_metadata.file_path").alias("file_path"), *columns).groupBy("file_path").agg(*aggs)


def skipping_estimate(stats: DataFrame, equals: Mapping[str, object],
                      ranges: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Files and rows a predicate must read when files whose min/max exclude it are skipped.

    A file is read when, for every equality column, ``min <= v <= max`` (a file whose
    column is all null has null bounds and is skipped), and for every half-open range
    ``[lo, hi)`` its ``[min, max]`` overlaps.
    """
    keep = F.lit(True)
    for c, v in equals.items():
        keep = keep & F.coalesce((F.col(f"{c}_min") <= F.lit(v)) & (F.col(f"{c}_max") >= F.lit(v)), F.lit(False))
    for c, (lo, hi) in ranges.items():
        keep = keep & F.coalesce((F.col(f"{c}_max") >= lo) & (F.col(f"{c}_min") < hi), F.lit(False))
    return stats.agg(F.count(F.lit(1)).alias("files_total"),
                     F.count_if(keep).alias("files_read"),
                     F.sum("rows").cast("bigint").alias("rows_total"),
                     F.coalesce(F.sum(F.when(keep, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_read"))


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int,
                  partition_by: Sequence[str] = ()) -> int:
    """``optimize``: rewrite a table's files as fewer, larger ones at a new location.

    The file count comes from the measured table size; rows are range-free shuffled into
    that many tasks of equal size; with ``partition_by``, rows are gathered by partition value and
    large values split by size.  No row changes.  Returns the file count
    aimed for.
    """
    sizes = file_sizes(spark, src).agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("f")).first()
    total = int(sizes["b"] or 0)
    df = spark.read.parquet(src)
    files = max(1, math.ceil(total / target_bytes))
    spread = df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df.repartition(files)
    writer = spread.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dst)
    return files
