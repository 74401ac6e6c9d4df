"""Loads of the trip data: the January lake table, the operational trips table, hourly
interval staging with append and merge targets, backfills, and row-level changes.

Every load takes its interval, load time and limits as arguments (never the clock), and
writes to the folder it is given, or to a fresh folder under the session's shared
checkpoint folder when none is given.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import incremental as I
from tidepool.operators import relational as R
from tidepool.session import checkpoint_dir, work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import Tables, read_if_there

MONTH_START = "2024-01-01 00:00:00"
MONTH_END = "2024-02-01 00:00:00"
LAKE_COLUMNS = ("trip_id", "pickup_ts", "dropoff_ts", "pu_zone_id", "do_zone_id", "passengers",
                "distance_mi", "fare_amount", "tip_amount", "total_amount", "payment_type", "dt")
STAGING_COLUMNS = ("interval_start", "trip_id", "pickup_ts", "pu_zone_id", "fare_amount")
HOUR = (datetime(2024, 1, 15, 8), datetime(2024, 1, 15, 9))


def lake_trips(spark: SparkSession, root: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Raw trips of one month renamed and typed for the lake, with the pickup date ``dt``."""
    raw = R.filter_time_range(Tables(spark, root).trip_records, "tpep_pickup_datetime",
                              R.ntz(start), R.ntz(end))
    return raw.select(
        "trip_id",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.col("pulocationid").cast("int").alias("pu_zone_id"),
        F.col("dolocationid").cast("int").alias("do_zone_id"),
        F.col("passenger_count").cast("int").alias("passengers"),
        F.col("trip_distance").alias("distance_mi"),
        "fare_amount", "tip_amount", "total_amount",
        F.col("payment_type").cast("int").alias("payment_type"),
        F.to_date("tpep_pickup_datetime").alias("dt"),
    )


def normalize_month_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the month's lake trips partitioned by pickup date, replacing only the dates present."""
    path = target or work_dir(spark, "lake_trips")
    sinks.overwrite_partitions(lake_trips(spark, root), path, ["dt"])
    return spark.read.parquet(path).select(*LAKE_COLUMNS)


NORMALIZE_MONTH_TRIPS_SQL = """
SELECT trip_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       CAST(pulocationid AS INT) AS pu_zone_id, CAST(dolocationid AS INT) AS do_zone_id,
       CAST(passenger_count AS INT) AS passengers, trip_distance AS distance_mi, fare_amount, tip_amount,
       total_amount, CAST(payment_type AS INT) AS payment_type, CAST(tpep_pickup_datetime AS DATE) AS dt
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
"""


def operational_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips as rows of the operational trips table; rows without a pickup zone are skipped."""
    raw = Tables(spark, root).trip_records.where(F.col("pulocationid").isNotNull())
    money = "decimal(10,2)"
    return raw.select(
        "trip_id",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.col("pulocationid").cast("int").alias("pu_zone_id"),
        F.col("dolocationid").cast("int").alias("do_zone_id"),
        F.col("passenger_count").cast("smallint").alias("passengers"),
        F.col("trip_distance").cast("decimal(8,2)").alias("distance_mi"),
        F.col("fare_amount").cast(money).alias("fare_amount"),
        F.col("tip_amount").cast(money).alias("tip_amount"),
        F.col("total_amount").cast(money).alias("total_amount"),
        F.col("payment_type").cast("smallint").alias("payment_type"),
    )


def bulk_load(rows: DataFrame, target: str, limit: int = 0) -> int:
    """Append up to ``limit`` rows (0 = all) to the target and return how many were appended."""
    batch = rows.limit(limit) if limit > 0 else rows
    sinks.append(batch, target)
    return batch.count() if limit > 0 else rows.count()


def bulk_load_trips(spark: SparkSession, root: str, limit: int = 0, target: str | None = None) -> DataFrame:
    """Load raw trips into the operational trips table; returns the table after the load."""
    path = target or work_dir(spark, "trips")
    bulk_load(operational_trips(spark, root), path, limit)
    return spark.read.parquet(path)


BULK_LOAD_TRIPS_SQL = """
SELECT trip_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       CAST(pulocationid AS INT) AS pu_zone_id, CAST(dolocationid AS INT) AS do_zone_id,
       CAST(passenger_count AS SMALLINT) AS passengers, CAST(trip_distance AS DECIMAL(8,2)) AS distance_mi,
       CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount, CAST(tip_amount AS DECIMAL(10,2)) AS tip_amount,
       CAST(total_amount AS DECIMAL(10,2)) AS total_amount, CAST(payment_type AS SMALLINT) AS payment_type
FROM trip_records WHERE pulocationid IS NOT NULL
"""


def update_delete_rows(spark: SparkSession, root: str, zone: int = 132, update_day: str = "2024-01-15",
                       new_fare: float = 44.10, delete_day: str = "2024-01-05") -> DataFrame:
    """Reprice one trip (the smallest id in a zone on a day), then delete one pickup day."""
    lake = lake_trips(spark, root)
    pick = (F.col("pu_zone_id") == zone) & (F.col("dt") == F.lit(update_day).cast("date"))
    target_id = lake.where(pick).agg(F.min("trip_id")).scalar()
    updated = I.update_where(lake, pick & (F.col("trip_id") == target_id),
                             {"fare_amount": F.lit(new_fare)})
    return I.delete_where(updated, F.col("dt") == F.lit(delete_day).cast("date"))


UPDATE_DELETE_ROWS_SQL = f"""
WITH l AS ({NORMALIZE_MONTH_TRIPS_SQL}),
u AS (SELECT min(trip_id) AS id FROM l WHERE pu_zone_id = 132 AND dt = DATE '2024-01-15')
SELECT trip_id, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, passengers, distance_mi,
       CASE WHEN trip_id = (SELECT id FROM u) AND pu_zone_id = 132 AND dt = DATE '2024-01-15'
            THEN 44.10 ELSE fare_amount END AS fare_amount,
       tip_amount, total_amount, payment_type, dt
FROM l WHERE dt IS DISTINCT FROM DATE '2024-01-05'
"""


def staged_interval(spark: SparkSession, root: str, start: datetime, end: datetime) -> DataFrame:
    """Staging rows of one interval: trips picked up in it that have a pickup zone."""
    rows = I.interval_rows(Tables(spark, root).trip_records, "tpep_pickup_datetime", start, end,
                           required=["pulocationid"])
    return rows.select(
        F.to_timestamp_ntz(F.lit(str(start))).alias("interval_start"), "trip_id",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("pulocationid").cast("int").alias("pu_zone_id"),
        F.col("fare_amount").cast("decimal(10,2)").alias("fare_amount"))


def _interval_id(start: datetime) -> str:
    """Partition value of an interval; the letter keeps partition discovery from typing it."""
    return start.strftime("h%Y%m%d%H%M")


def _interval_id_col(col: str):
    return F.concat(F.lit("h"), F.date_format(col, "yyyyMMddHHmm"))


def extract_interval(spark: SparkSession, root: str, staging: str, start: datetime, end: datetime) -> int:
    """Replace exactly this interval's staging partition (emptying it if nothing matches);
    returns the staged count."""
    rows = staged_interval(spark, root, start, end).withColumn("interval_id", F.lit(_interval_id(start)))
    sinks.replace_partition(rows, staging, "interval_id", _interval_id(start))
    return read_staging(spark, staging, start).count()


def read_staging(spark: SparkSession, staging: str, start: datetime) -> DataFrame:
    return spark.read.parquet(f"{staging}/interval_id={_interval_id(start)}").select(*STAGING_COLUMNS)


def hourly_interval_extract(spark: SparkSession, root: str, start: datetime = HOUR[0],
                            end: datetime = HOUR[1]) -> DataFrame:
    """Stage one hourly interval twice (the second run replaces the first) and report its count."""
    staging = work_dir(spark, "staging")
    extract_interval(spark, root, staging, start, end)
    staged = extract_interval(spark, root, staging, start, end)
    return spark.createDataFrame([(start, staged)], "interval_start timestamp_ntz, staged_rows bigint")


HOURLY_INTERVAL_EXTRACT_SQL = """
SELECT TIMESTAMP '2024-01-15 08:00:00' AS interval_start, count(*) AS staged_rows FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-15 08:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-01-15 09:00:00' AND pulocationid IS NOT NULL
"""


def append_load(spark: SparkSession, staging: str, start: datetime, target: str, loaded_at: datetime) -> None:
    """Blind append of one staged interval, stamped with the load time."""
    rows = read_staging(spark, staging, start).drop("interval_start")
    sinks.append(I.load_append(rows, loaded_at), target)


TARGET_SCHEMA = ("trip_id bigint, pickup_ts timestamp_ntz, pu_zone_id int, fare_amount decimal(10,2), "
                 "loaded_at timestamp_ntz, pickup_date date")


def merge_load(spark: SparkSession, batch: DataFrame, target: str, loaded_at: datetime) -> None:
    """Merge staged rows into the keyed target, which is partitioned by pickup date.

    Only the dates of the staged rows, and those their trips stood under before, are read whole and
    rewritten; the files of all other dates stay.  Merging the same rows again changes nothing.
    """
    rows = batch.drop("interval_start").withColumn("pickup_date", F.to_date("pickup_ts"))
    merge = lambda old: I.merge_upsert(old, rows, "trip_id", ["pickup_ts", "pu_zone_id", "fare_amount", "pickup_date"],
                                       {"loaded_at": F.to_timestamp_ntz(F.lit(str(loaded_at)))})
    current = read_if_there(spark, target, TARGET_SCHEMA)
    if current is None:
        sinks.write_partitioned(merge(None), target, ["pickup_date"])
        return
    stood = current.join(rows.select("trip_id"), "trip_id", "left_semi").select("pickup_date")
    dates = [r.pickup_date for r in rows.select("pickup_date").union(stood).distinct().collect()]
    if dates:
        sinks.rewrite_partitions(current, target, "pickup_date", dates, merge)


def merged_trips(spark: SparkSession, target: str) -> DataFrame:
    """The keyed target's rows."""
    return spark.read.schema(TARGET_SCHEMA).parquet(target).drop("pickup_date")


LOAD_TIMES = (datetime(2024, 2, 1, 0), datetime(2024, 2, 1, 1), datetime(2024, 2, 1, 2))


def hourly_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged hour twice: every staged row appears once per load time."""
    base = work_dir(spark, "append")
    extract_interval(spark, root, f"{base}/staging", *HOUR)
    for loaded_at in LOAD_TIMES[:2]:
        append_load(spark, f"{base}/staging", HOUR[0], f"{base}/target", loaded_at)
    return spark.read.parquet(f"{base}/target")


HOURLY_APPEND_LOAD_SQL = """
WITH s AS (SELECT trip_id, tpep_pickup_datetime AS pickup_ts, CAST(pulocationid AS INT) AS pu_zone_id,
                  CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount FROM trip_records
           WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-15 08:00:00'
             AND tpep_pickup_datetime < TIMESTAMP '2024-01-15 09:00:00' AND pulocationid IS NOT NULL)
SELECT *, TIMESTAMP '2024-02-01 00:00:00' AS loaded_at FROM s
UNION ALL SELECT *, TIMESTAMP '2024-02-01 01:00:00' FROM s
"""


def hourly_merge_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge the staged hour twice into an empty keyed target: the second merge changes nothing."""
    base = work_dir(spark, "merge")
    extract_interval(spark, root, f"{base}/staging", *HOUR)
    for loaded_at in LOAD_TIMES[:2]:
        merge_load(spark, read_staging(spark, f"{base}/staging", HOUR[0]), f"{base}/target", loaded_at)
    return merged_trips(spark, f"{base}/target")


HOURLY_MERGE_LOAD_SQL = """
SELECT trip_id, tpep_pickup_datetime AS pickup_ts, CAST(pulocationid AS INT) AS pu_zone_id,
       CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount, TIMESTAMP '2024-02-01 00:00:00' AS loaded_at
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-15 08:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-01-15 09:00:00' AND pulocationid IS NOT NULL
"""


def trips_hourly_run(spark: SparkSession, root: str) -> DataFrame:
    """The hourly job end to end: stage, append, merge and check the merged key, three runs."""
    base = work_dir(spark, "hourly")
    runs = [(HOUR, LOAD_TIMES[0]), (HOUR, LOAD_TIMES[1]),
            ((HOUR[1], HOUR[1] + timedelta(hours=1)), LOAD_TIMES[2])]
    report = []
    for n, ((start, end), loaded_at) in enumerate(runs, start=1):
        staged = extract_interval(spark, root, f"{base}/staging", start, end)
        append_load(spark, f"{base}/staging", start, f"{base}/append", loaded_at)
        merge_load(spark, read_staging(spark, f"{base}/staging", start), f"{base}/merge", loaded_at)
        counts = merged_trips(spark, f"{base}/merge").agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("trip_id").alias("keys")).first()
        append_rows = spark.read.parquet(f"{base}/append").count()
        report.append((n, start, staged, append_rows, counts["rows"],
                       "PASS" if counts["rows"] == counts["keys"] else "FAIL"))
    return spark.createDataFrame(report, "run int, interval_start timestamp_ntz, staged_rows bigint, "
                                         "append_rows bigint, merge_rows bigint, unique_check string")


def backfill(spark: SparkSession, root: str, first: datetime, last: datetime, staging: str,
             target: str, loaded_at: datetime | None = None) -> DataFrame:
    """Stage and merge every hourly interval from ``first`` to ``last`` (inclusive) in one job.

    All intervals are staged by one pass over the source (rows tagged with their hour),
    written with one partition per interval, and merged into the target in one join, which rewrites
    the dates of these intervals only.
    New rows are stamped ``loaded_at``, by default the first interval's start.  Returns one row
    per interval start with its staged count, empty intervals included.
    """
    starts = I.hourly_starts(spark, first, last)
    rows = I.stage_intervals(Tables(spark, root).trip_records, "tpep_pickup_datetime", starts, 1,
                             required=["pulocationid"])
    staged = rows.select("interval_start", "trip_id", F.col("tpep_pickup_datetime").alias("pickup_ts"),
                         F.col("pulocationid").cast("int").alias("pu_zone_id"),
                         F.col("fare_amount").cast("decimal(10,2)").alias("fare_amount"))
    tagged = staged.withColumn("interval_id", _interval_id_col("interval_start"))
    sinks.overwrite_partitions(tagged, staging, ["interval_id"])
    ids = starts.select("interval_start", _interval_id_col("interval_start").alias("interval_id"))
    schema = tagged.schema
    present = spark.read.schema(schema).parquet(staging).groupBy("interval_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    report = (ids.join(F.broadcast(present), "interval_id", "left")
              .select("interval_start", "interval_id", "staged_rows"))
    # One row per interval reaches the driver: intervals that staged nothing in this run get
    # their partition replaced by an empty one, as a single-interval extract would.
    fresh = {r.interval_id for r in tagged.select("interval_id").distinct().collect()}
    for row in report.where(F.col("staged_rows").isNotNull()).select("interval_id").collect():
        if row.interval_id not in fresh:
            sinks.replace_partition(tagged.limit(0), staging, "interval_id", row.interval_id)
    landed = spark.read.schema(schema).parquet(staging).join(F.broadcast(ids.select("interval_id")), "interval_id", "left_semi")
    merge_load(spark, landed.select(*STAGING_COLUMNS), target, loaded_at or first)
    counts = landed.groupBy("interval_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    report = (ids.join(F.broadcast(counts), "interval_id", "left")
              .select("interval_start", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows")))
    # Staging is rewritten by the next run, so the report (one row per interval) is
    # materialised now rather than left to re-read it later.
    checkpoint_dir(spark)
    return report.checkpoint(eager=True)


def backfill_hours(spark: SparkSession, root: str, first: datetime = datetime(2024, 1, 15, 0),
                   last: datetime = datetime(2024, 1, 17, 23)) -> DataFrame:
    """Backfill 72 hourly intervals twice; the second run leaves target and counts unchanged."""
    base = work_dir(spark, "backfill")
    backfill(spark, root, first, last, f"{base}/staging", f"{base}/target")
    report = backfill(spark, root, first, last, f"{base}/staging", f"{base}/target")
    report.write.parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")


BACKFILL_HOURS_SQL = """
WITH s AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-15 00:00:00', TIMESTAMP '2024-01-17 23:00:00',
                                         INTERVAL 1 HOUR)) AS interval_start),
c AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS interval_start, count(*) AS n FROM trip_records
      WHERE pulocationid IS NOT NULL GROUP BY 1)
SELECT s.interval_start, coalesce(c.n, 0) AS staged_rows FROM s LEFT JOIN c USING (interval_start)
"""
