"""Writers for lake layouts and table loads.

Layouts: flat, partitioned (``repartition`` by the partition columns first, so each
partition value is written by one task and files stay few), and clustered (partition
columns lead the in-file sort so row-group statistics can skip data).  Loads: append,
overwrite only the partitions present, and replace one partition even when the new
content is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_dir

# Target Parquet row-group size for clustered layouts; smaller groups skip more finely.
DEFAULT_ROW_GROUP_BYTES = 8 * 1024 * 1024


def write_flat(df: DataFrame, path: str, files: int | None = None) -> None:
    """Layout A: one unpartitioned folder, overwritten."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Layouts B and D: one folder per partition value.

    The rebalance hint gathers each value's rows in few tasks: small shuffle partitions are merged
    and those over the advisory size are split, so a large value is written by several tasks.
    """
    df.hint("rebalance", *map(F.col, by)).write.mode(mode).partitionBy(*by).parquet(path)


def write_clustered(df: DataFrame, path: str, by: Sequence[str], sort_by: Sequence[str],
                    row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> None:
    """Layout C: partitioned, and sorted inside each file by the partition columns first,
    then ``sort_by``, with bounded row groups so min/max statistics prune row groups."""
    (df.hint("rebalance", *map(F.col, by)).sortWithinPartitions(*by, *sort_by)
     .write.mode("overwrite").option("parquet.block.size", row_group_bytes)
     .partitionBy(*by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (df.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Static overwrite of one partition folder, which empties it when ``df`` is empty.

    Dynamic overwrite cannot clear a partition whose new input has no rows; writing the
    partition's own folder can.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def rewrite_partitions(table: DataFrame, path: str, by: str, values: Sequence[object],
                       change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of some partitions by what ``change`` makes of them; all other files stay.

    ``table`` is the table at ``path``.  The new rows are written aside first, since the old ones are read until then.  A partition that has no
    rows left is emptied.  ``values`` are those of column ``by``, none of them null; rows may move to other
    partitions only if these are among ``values``.
    """
    spark = table.sparkSession
    aside = work_dir(spark, "rewrite")
    change(table.where(F.col(by).isin(list(values)))).select(*table.columns).write.parquet(aside)
    fresh = spark.read.schema(table.schema).parquet(aside)
    overwrite_partitions(fresh, path, [by])
    held = {row[0] for row in fresh.select(by).distinct().collect()}
    for value in table.where(F.col(by).isin([v for v in values if v not in held])).select(by).distinct().collect():
        replace_partition(table.limit(0), path, by, value[0])


def append(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Blind append."""
    writer = df.write.mode("append")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)
