"""Corrections of the trip lake from the operational table, day by day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cdc
from tidepool.plans.loads import NORMALIZE_MONTH_TRIPS_SQL, lake_trips
from tidepool.session import checkpoint_dir, work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import Tables

REOPENED = (date(2024, 1, 16), date(2024, 1, 17), date(2024, 1, 18))


def correct_days(spark: SparkSession, lake: str, changes: DataFrame, days: Sequence[date]) -> DataFrame:
    """Bring the lake's trips of ``days`` in line with their newest change events, and report every day.

    A delete removes the trip; any other event sets its pickup zone and fare, nulls included.  Trips without an
    event stay, and events for other trips add none.  Only days on which something really changed are
    rewritten, so a second run writes nothing.
    """
    checkpoint_dir(spark)
    trips = spark.read.parquet(lake)
    newest = cdc.latest_events(changes, "trip_id").select(
        "trip_id", (F.col("op") == "d").alias("_deleted"), F.struct(F.col("after.pu_zone_id"), F.col("after.fare")).alias("_now"))

    def with_events(rows: DataFrame) -> DataFrame:
        return rows.join(newest, "trip_id", "left")

    differs = ~F.col("_now").eqNullSafe(F.struct(F.col("pu_zone_id"), F.col("fare_amount").alias("fare")))
    found = with_events(trips.where(F.col("dt").isin(list(days)))).groupBy("dt").agg(
        F.count_if(~F.col("_deleted") & differs).alias("rows_updated"), F.count_if("_deleted").alias("rows_deleted"))
    report = (trips.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_before")).join(found, "dt", "left")
              .fillna(0, ["rows_updated", "rows_deleted"])
              .withColumn("rewritten", F.col("rows_updated") + F.col("rows_deleted") > 0).checkpoint())
    touched = [r.dt for r in report.where("rewritten").select("dt").collect()]

    def corrected(rows: DataFrame) -> DataFrame:
        kept = with_events(rows).where(~F.coalesce("_deleted", F.lit(False)))
        now = lambda field, old: F.when(F.col("_deleted").isNotNull(), F.col(f"_now.{field}")).otherwise(F.col(old))
        return kept.withColumns({"pu_zone_id": now("pu_zone_id", "pu_zone_id"), "fare_amount": now("fare", "fare_amount")})

    if touched:
        sinks.rewrite_partitions(trips, lake, "dt", touched, corrected)
    fares = spark.read.schema(trips.schema).parquet(lake).groupBy("dt").agg(F.sum("fare_amount").alias("fare_after"))
    return report.join(fares, "dt", "left").select(
        "dt", "rows_before", "rows_updated", "rows_deleted", (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"), "fare_after", "rewritten")


def lake_day_corrections(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Correct three reopened days of the January lake, writing the lake first where none is given."""
    if lake is None:
        lake = work_dir(spark, "corrected_lake")
        sinks.write_partitioned(lake_trips(spark, root), lake, ["dt"])
    return correct_days(spark, lake, Tables(spark, root).trip_changes, REOPENED)


LAKE_DAY_CORRECTIONS_SQL = f"""
WITH lake AS ({NORMALIZE_MONTH_TRIPS_SQL}),
e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k, after FROM trip_changes WHERE k IS NOT NULL),
n AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY position DESC) = 1),
j AS (SELECT dt, fare_amount, n.op, n.after.fare AS fare, coalesce(n.op = 'd', false) AS deleted,
             n.op IS NOT NULL AND n.op <> 'd' AND (n.after.fare IS DISTINCT FROM fare_amount OR n.after.pu_zone_id IS DISTINCT FROM lake.pu_zone_id) AS updated
      FROM lake LEFT JOIN n ON lake.trip_id = n.k AND dt BETWEEN DATE '2024-01-16' AND DATE '2024-01-18')
SELECT dt, count(*) AS rows_before, count(*) FILTER (updated) AS rows_updated, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (NOT deleted) AS rows_after, sum(CASE WHEN op IS NULL THEN fare_amount ELSE fare END) FILTER (NOT deleted) AS fare_after,
       count(*) FILTER (updated OR deleted) > 0 AS rewritten
FROM j GROUP BY dt
"""
