"""Lake layouts of the January trips and their maintenance: four physical layouts answering
alike, a file inventory of the project tables, data-skipping estimates, compaction and the
reconciliation that proves compaction changed no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import layout as LY
from tidepool.operators import relational as R
from tidepool.plans.loads import lake_trips, normalize_month_trips
from tidepool.session import work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import TABLES, table_path

# The zone-and-week predicate every layout is asked.
ZONE, WEEK = 132, ("2024-01-08 00:00:00", "2024-01-15 00:00:00")
# Target file size of compaction.
COMPACT_TARGET_BYTES = 128 * 1024 * 1024


def write_layouts(df: DataFrame, base: str) -> dict[str, str]:
    """Write the four layouts to separate folders: A flat, B by day, C by day and sorted by
    zone then pickup time, D by zone (null zones in their own partition)."""
    paths = {name: f"{base}/layout_{name.lower()}" for name in "ABCD"}
    sinks.write_flat(df, paths["A"])
    sinks.write_partitioned(df, paths["B"], ["dt"])
    sinks.write_clustered(df, paths["C"], ["dt"], ["pu_zone_id", "pickup_ts"])
    sinks.write_partitioned(df, paths["D"], ["pu_zone_id"])
    return paths


def register_external(spark: SparkSession, name: str, path: str, partitioned: bool) -> DataFrame:
    """Declare a table over existing files and discover its partitions."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _layout_answers(df: DataFrame) -> DataFrame:
    in_week = ((F.col("pu_zone_id") == ZONE) & (F.col("pickup_ts") >= R.ntz(WEEK[0]))
               & (F.col("pickup_ts") < R.ntz(WEEK[1])))
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum("fare_amount").alias("fare_total"),
                  F.count_if(in_week).alias("zone_week_trips"))


def lake_layouts_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the four layouts, register each as an external table and ask each the same questions."""
    base = work_dir(spark, "layouts")
    paths = write_layouts(lake_trips(spark, root), base)
    run = uuid.uuid4().hex[:8]
    answers = {}
    for name, path in paths.items():
        table = register_external(spark, f"lake_trips_{name.lower()}_{run}", path, name != "A")
        answers[name] = _layout_answers(table)
    return R.union_labelled(answers, "layout")


LAKE_LAYOUTS_BUILD_SQL = """
WITH l AS (SELECT * FROM trip_records
           WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'),
a AS (SELECT count(*) AS row_count, sum(fare_amount) AS fare_total,
             count(*) FILTER (WHERE pulocationid = 132 AND tpep_pickup_datetime >= TIMESTAMP '2024-01-08'
                              AND tpep_pickup_datetime < TIMESTAMP '2024-01-15') AS zone_week_trips FROM l)
SELECT layout, a.* FROM (VALUES ('A'), ('B'), ('C'), ('D')) t(layout), a
"""


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows, total and average bytes of each project table's Parquet files."""
    return LY.file_inventory(spark, {name: table_path(root, name) for name in TABLES})


def skipping_report(spark: SparkSession, root: str) -> DataFrame:
    """Per layout: files and rows a zone-and-week predicate must read after min/max skipping.

    Layout C keeps days apart and sorts zones inside each file, so with small row groups
    its per-file ranges exclude the most; D prunes by partition on zone alone.
    """
    base = work_dir(spark, "skipping")
    paths = write_layouts(lake_trips(spark, root), base)
    reports = {}
    for name, path in paths.items():
        stats = LY.per_file_stats(spark.read.parquet(path), ["pu_zone_id", "pickup_ts"])
        reports[name] = LY.skipping_estimate(stats, {"pu_zone_id": ZONE},
                                             {"pickup_ts": (R.ntz(WEEK[0]), R.ntz(WEEK[1]))})
    return R.union_labelled(reports, "layout")


def compact_small_files(spark: SparkSession, root: str, target_bytes: int = COMPACT_TARGET_BYTES) -> DataFrame:
    """Compact the daily-partitioned lake table into large files at a new location; reports
    files, rows and bytes before and after."""
    base = work_dir(spark, "compact")
    normalize_month_trips(spark, root, f"{base}/before")
    LY.compact_files(spark, f"{base}/before", f"{base}/after", target_bytes)
    return LY.file_inventory(spark, {"before": f"{base}/before", "after": f"{base}/after"}).withColumnRenamed(
        "table_name", "stage")


def reconcile(before: DataFrame, after: DataFrame, by: str, measure: str) -> DataFrame:
    """Per group on either side: counts, sums and whether they agree (relative 1e-9)."""
    b = before.groupBy(by).agg(F.count(F.lit(1)).alias("rows_before"), F.sum(measure).alias("fare_before"))
    a = after.groupBy(by).agg(F.count(F.lit(1)).alias("rows_after"), F.sum(measure).alias("fare_after"))
    j = b.join(a, by, "full_outer").fillna(0, ["rows_before", "rows_after"])
    same_sum = (F.abs(F.col("fare_before") - F.col("fare_after"))
                <= F.lit(1e-9) * F.greatest(F.abs("fare_before"), F.abs("fare_after")))
    ok = (F.col("rows_before") == F.col("rows_after")) & F.coalesce(
        same_sum | (F.col("fare_before").isNull() & F.col("fare_after").isNull()), F.lit(False))
    return j.select(by, "rows_before", "rows_after", "fare_before", "fare_after",
                    F.when(ok, "match").otherwise("differs").alias("status"))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and fare sums before and after compaction, flagging any day that differs."""
    base = work_dir(spark, "reconcile")
    before = lake_trips(spark, root)
    normalize_month_trips(spark, root, f"{base}/lake")
    LY.compact_files(spark, f"{base}/lake", f"{base}/compacted", COMPACT_TARGET_BYTES)
    return reconcile(before, spark.read.parquet(f"{base}/compacted"), "dt", "fare_amount")


RECONCILE_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, count(*) AS rows_before, count(*) AS rows_after,
       sum(fare_amount) AS fare_before, sum(fare_amount) AS fare_after, 'match' AS status
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
GROUP BY 1
"""
