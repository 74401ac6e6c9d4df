"""Batch reports over the raw trip records: revenue joins, skew drills, summaries, profiles
and numbering.

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame.  The SQL constants state the same results for DuckDB over the same tables and
serve as the jobs' tests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import joins as J
from tidepool.operators import relational as R
from tidepool.sources.tables import Tables

# Zone-lookup boroughs that stand for "no real borough".
PLACEHOLDER_BOROUGHS = ("Unknown", "N/A")
# Zone ids reserved for unknown locations.
PLACEHOLDER_ZONES = (264, 265)
# Fare range a trip must fall in to count as valid, inclusive.
VALID_TOTAL = (0, 500)


def valid_city_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips with a valid total, their pickup borough as ``city``; placeholder boroughs drop."""
    t = Tables(spark, root)
    trips = R.filter_valid(t.trip_records, ranges={"total_amount": VALID_TOTAL})
    zones = (R.filter_valid(t.taxi_zones, exclude={"borough": PLACEHOLDER_BOROUGHS})
             .select(F.col("zone_id").cast("bigint").alias("pulocationid"),
                     F.col("borough").alias("city")))
    # The zone lookup is fixed at 265 rows, so broadcasting it is always safe.
    return trips.join(F.broadcast(zones), "pulocationid", "inner")


def revenue_by_city(spark: SparkSession, root: str, strategy: str = "auto") -> DataFrame:
    """Valid trips joined to their borough and the driver roster; revenue and trips per city.

    ``strategy`` plans the driver join as ``broadcast``, ``merge`` or ``auto``; all give
    the same rows.
    """
    trips = valid_city_trips(spark, root).select("driver_id", "city", "total_amount")
    drivers = Tables(spark, root).drivers.select("driver_id")
    joined = J.join_with_strategy(trips, drivers, "driver_id", strategy)
    return joined.groupBy("city").agg(F.sum("total_amount").alias("revenue"),
                                      F.count(F.lit(1)).alias("trips"))


REVENUE_BY_CITY_SQL = """
SELECT z.borough AS city, sum(t.total_amount) AS revenue, count(*) AS trips
FROM trip_records t
JOIN taxi_zones z ON t.pulocationid = z.zone_id
JOIN drivers d ON t.driver_id = d.driver_id
WHERE t.total_amount BETWEEN 0 AND 500 AND z.borough NOT IN ('Unknown', 'N/A')
GROUP BY z.borough
"""


def _licence_totals(trips: DataFrame, drivers: DataFrame, strategy: str) -> DataFrame:
    dims = drivers.select("driver_id", "licence_class")
    if strategy == "salted":
        joined = J.skew_join_salted(trips, dims, "driver_id", salts=16,
                                    salt_by=["trip_id"])
    elif strategy == "isolated":
        hot = R.hot_keys(trips.where(F.col("driver_id").isNotNull()), "driver_id", k=5)
        joined = J.skew_join_isolated(trips, dims, "driver_id", hot)
    elif strategy == "adaptive":
        joined = J.skew_join_adaptive(trips, dims, "driver_id")
    else:
        joined = J.join_with_strategy(trips, dims, "driver_id", strategy)
    return joined.groupBy("licence_class").agg(F.count(F.lit(1)).alias("trips"),
                                               F.sum("total_amount").alias("revenue"))


def revenue_by_licence_skewed(spark: SparkSession, root: str, strategy: str = "salted") -> DataFrame:
    """Fares per licence class over a trip-to-driver join with a hot placeholder driver.

    ``strategy`` is ``salted`` (16 salts), ``isolated`` (hot keys broadcast, the rest
    sort-merged), ``adaptive`` (AQE split), ``broadcast``, ``merge`` or ``auto``.
    """
    t = Tables(spark, root)
    trips = (R.filter_valid(t.trip_records, ranges={"total_amount": VALID_TOTAL})
             .select("trip_id", "driver_id", "total_amount"))
    return _licence_totals(trips, t.drivers, strategy)


REVENUE_BY_LICENCE_SKEWED_SQL = """
SELECT d.licence_class, count(*) AS trips, sum(t.total_amount) AS revenue
FROM trip_records t JOIN drivers d ON t.driver_id = d.driver_id
WHERE t.total_amount BETWEEN 0 AND 500
GROUP BY d.licence_class
"""


def rekeyed_skew_totals(spark: SparkSession, root: str, strategy: str = "salted") -> DataFrame:
    """The skew drill: move trips with ``trip_id % 5`` in 0..2 onto driver 0, then total per class."""
    t = Tables(spark, root)
    trips = (R.filter_valid(t.trip_records, ranges={"total_amount": VALID_TOTAL})
             .select("trip_id", "driver_id", "total_amount"))
    trips = R.rekey_where(trips, "driver_id", 0, F.pmod(F.col("trip_id"), F.lit(5)) < 3)
    return _licence_totals(trips, t.drivers, strategy)


REKEYED_SKEW_TOTALS_SQL = """
WITH t AS (
  SELECT CASE WHEN trip_id % 5 IN (0, 1, 2) THEN 0 ELSE driver_id END AS driver_id, total_amount
  FROM trip_records WHERE total_amount BETWEEN 0 AND 500)
SELECT d.licence_class, count(*) AS trips, sum(t.total_amount) AS revenue
FROM t JOIN drivers d ON t.driver_id = d.driver_id
GROUP BY d.licence_class
"""


def hot_zones(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones (null a key like any other) and their share of trips."""
    trips = Tables(spark, root).trip_records.select("pulocationid")
    return R.hot_keys(trips, "pulocationid", k)


HOT_KEYS_SQL = """
WITH c AS (SELECT pulocationid, count(*) AS trips FROM trip_records GROUP BY pulocationid)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pulocationid ASC NULLS LAST) AS INT) AS rank,
       pulocationid, trips, trips / (SELECT count(*) FROM trip_records) AS share
FROM c ORDER BY trips DESC, pulocationid ASC NULLS LAST LIMIT 5
"""


def trip_selectivity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct count, top-value share and null share of candidate partition and sort columns."""
    trips = Tables(spark, root).trip_records
    columns = {name: F.col(name) for name in
               ("vendorid", "pulocationid", "dolocationid", "payment_type", "passenger_count")}
    columns["pickup_date"] = F.to_date("tpep_pickup_datetime")
    return R.selectivity_profile(trips, columns)


def global_fare_summary(spark: SparkSession, root: str, payment_type: int = 1,
                        start: str = "2024-01-01 00:00:00", end: str = "2024-02-01 00:00:00") -> DataFrame:
    """Count, sum, average and maximum of totals for one payment type and time range; one row."""
    trips = Tables(spark, root).trip_records
    pred = ((F.col("payment_type") == payment_type)
            & (F.col("tpep_pickup_datetime") >= R.ntz(start))
            & (F.col("tpep_pickup_datetime") < R.ntz(end)))
    return R.global_summary(trips, pred, "total_amount",
                            {"count": "trips", "sum": "total_sum", "avg": "total_avg", "max": "total_max"})


GLOBAL_FARE_SUMMARY_SQL = """
SELECT count(*) AS trips, sum(total_amount) AS total_sum, avg(total_amount) AS total_avg,
       max(total_amount) AS total_max
FROM trip_records
WHERE payment_type = 1 AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
"""


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and average distance per pickup zone and borough; unknown zones kept."""
    t = Tables(spark, root)
    zones = t.taxi_zones.select(F.col("zone_id").cast("bigint").alias("pulocationid"), "borough")
    trips = t.trip_records.select("pulocationid", "total_amount", "trip_distance")
    return (trips.join(F.broadcast(zones), "pulocationid", "left")
            .groupBy("pulocationid", "borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


ZONE_SUMMARY_SQL = """
SELECT t.pulocationid, z.borough, count(*) AS trips, sum(t.total_amount) AS revenue,
       avg(t.trip_distance) AS avg_distance
FROM trip_records t LEFT JOIN taxi_zones z ON t.pulocationid = z.zone_id
GROUP BY t.pulocationid, z.borough
"""


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct counts of columns and column tuples across the trip, feed and route tables."""
    t = Tables(spark, root)
    trips = t.trip_records
    content = [c for c in trips.columns if c != "trip_id"]
    measures = {
        "trip_pickup_zones": R.count_distinct(trips, ["pulocationid"]),
        "trip_zone_pairs": R.count_distinct(trips, ["pulocationid", "dolocationid"]),
        "trip_content": R.count_distinct(trips, content, null_safe=True),
        "feed_keys": R.count_distinct(t.trip_feed, ["msg_key"]),
        "route_triples": R.count_distinct(t.routes, ["src", "dst", "airline"]),
        "route_pairs": R.count_distinct(t.routes, ["src", "dst"]),
    }
    return R.union_labelled(measures, "measure")


DISTINCT_COUNTS_SQL = """
SELECT 'trip_pickup_zones' AS measure, count(DISTINCT pulocationid) AS value FROM trip_records
UNION ALL SELECT 'trip_zone_pairs', count(*) FROM (SELECT DISTINCT pulocationid, dolocationid
  FROM trip_records WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL)
UNION ALL SELECT 'trip_content', count(*) FROM (SELECT DISTINCT * EXCLUDE (trip_id) FROM trip_records)
UNION ALL SELECT 'feed_keys', count(DISTINCT msg_key) FROM trip_feed
UNION ALL SELECT 'route_triples', count(*) FROM (SELECT DISTINCT src, dst, airline FROM routes)
UNION ALL SELECT 'route_pairs', count(*) FROM (SELECT DISTINCT src, dst FROM routes)
"""


def daily_conditional_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day, counts of trips meeting several conditions side by side."""
    trips = Tables(spark, root).trip_records.withColumn("day", F.to_date("tpep_pickup_datetime"))
    preds = {
        "card_trips": F.col("payment_type") == 1,
        "refunds": F.col("total_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
        "bad_times": F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"),
        "unknown_zone": F.col("pulocationid").isNull() | F.col("pulocationid").isin(*PLACEHOLDER_ZONES),
    }
    return R.conditional_counts(trips, ["day"], preds)


CONDITIONAL_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips,
       count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       count(*) FILTER (WHERE total_amount < 0) AS refunds,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS bad_times,
       count(*) FILTER (WHERE pulocationid IS NULL OR pulocationid IN (264, 265)) AS unknown_zone
FROM trip_records GROUP BY 1
"""


def number_trips(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1-based numbering of every trip by pickup time, ties by trip id."""
    trips = Tables(spark, root).trip_records.select("trip_id", "tpep_pickup_datetime")
    numbered = R.number_rows(trips, ["tpep_pickup_datetime", "trip_id"], "n")
    return numbered.select("trip_id", "n")


NUMBER_ROWS_SQL = """
SELECT trip_id, row_number() OVER (ORDER BY tpep_pickup_datetime, trip_id) AS n FROM trip_records
"""


def top_k_trips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-total January trips, ties by trip id."""
    trips = R.filter_time_range(Tables(spark, root).trip_records, "tpep_pickup_datetime",
                                R.ntz("2024-01-01 00:00:00"), R.ntz("2024-02-01 00:00:00"))
    top = R.top_k(trips.select("trip_id", "pulocationid", "total_amount"),
                  [F.col("total_amount").desc(), F.col("trip_id").asc()], k)
    return top.select("rank", "trip_id", "pulocationid", "total_amount")


TOP_K_TRIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, trip_id) AS INT) AS rank,
       trip_id, pulocationid, total_amount
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
ORDER BY total_amount DESC, trip_id LIMIT 10
"""


def side_by_side_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of several tables in one row, as a quick load check."""
    t = Tables(spark, root)
    names = ("trip_records", "pickup_points", "trip_feed", "trip_changes", "drivers", "routes")
    counts = {f"{n}_rows": getattr(t, n).agg(F.count(F.lit(1))) for n in names}
    return R.side_by_side(counts)


SIDE_BY_SIDE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM trip_records) AS trip_records_rows,
       (SELECT count(*) FROM pickup_points) AS pickup_points_rows,
       (SELECT count(*) FROM trip_feed) AS trip_feed_rows,
       (SELECT count(*) FROM trip_changes) AS trip_changes_rows,
       (SELECT count(*) FROM drivers) AS drivers_rows,
       (SELECT count(*) FROM routes) AS routes_rows
"""


def zone_week_trips(spark: SparkSession, root: str, zone: int = 132,
                    start: str = "2024-01-08 00:00:00", end: str = "2024-01-15 00:00:00") -> DataFrame:
    """Count, total and average of trips picked up in one zone during one week; one row."""
    trips = Tables(spark, root).trip_records
    pred = ((F.col("pulocationid") == zone) & (F.col("tpep_pickup_datetime") >= R.ntz(start))
            & (F.col("tpep_pickup_datetime") < R.ntz(end)))
    return trips.where(pred).agg(F.count(F.lit(1)).alias("trips"),
                                 F.sum("total_amount").alias("total_revenue"),
                                 F.avg("total_amount").alias("avg_total"))


ZONE_WEEK_TRIPS_SQL = """
SELECT count(*) AS trips, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_total
FROM trip_records WHERE pulocationid = 132
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-08' AND tpep_pickup_datetime < TIMESTAMP '2024-01-15'
"""


def one_day_count(spark: SparkSession, root: str, day: date = date(2024, 1, 15)) -> DataFrame:
    """Trips picked up on one calendar day, as a range predicate the scan can use."""
    trips = R.filter_day(Tables(spark, root).trip_records, "tpep_pickup_datetime", day)
    return trips.agg(F.count(F.lit(1)).alias("trips")).select(F.lit(day).alias("day"), "trips")


ONE_DAY_COUNT_SQL = """
SELECT DATE '2024-01-15' AS day, count(*) AS trips FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-15' AND tpep_pickup_datetime < TIMESTAMP '2024-01-16'
"""
