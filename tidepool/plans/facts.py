"""Trip facts for reporting: the gold fact with the driver version of its time, the fact of the join
drills, and a check that reports of closed weeks stay as they were."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import joins as J
from tidepool.operators import relational as R
from tidepool.operators import scd
from tidepool.plans.drivers import DRIVER_SCD2_SQL, build_driver_dimension
from tidepool.plans.loads import MONTH_END, MONTH_START
from tidepool.session import checkpoint_dir, work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import Tables

GOLD_COLUMNS = ("trip_id", "pickup_ts", "dt", "pu_zone_id", "pickup_borough", "dropoff_borough", "driver_id",
                "driver_city", "licence_class", "driver_valid_from", "total_amount")


def gold_trips(spark: SparkSession, root: str) -> DataFrame:
    """January trips with both boroughs and the driver version valid at pickup, one row for each trip."""
    t = Tables(spark, root)
    month = R.filter_time_range(t.trip_records, "tpep_pickup_datetime", R.ntz(MONTH_START), R.ntz(MONTH_END))
    trips = month.select("trip_id", F.col("tpep_pickup_datetime").alias("pickup_ts"), F.to_date("tpep_pickup_datetime").alias("dt"),
                         F.col("pulocationid").cast("int").alias("pu_zone_id"), F.col("dolocationid").cast("int").alias("do_zone_id"), "driver_id", "total_amount")
    for zone, borough in (("pu_zone_id", "pickup_borough"), ("do_zone_id", "dropoff_borough")):
        trips = J.lookup_join(trips, t.taxi_zones.select(F.col("zone_id").alias(zone), F.col("borough").alias(borough)), zone, "left")
    versions = build_driver_dimension(spark, root).select(
        "driver_id", F.col("city").alias("driver_city"), "licence_class", F.col("valid_from").alias("driver_valid_from"), "valid_to")
    joined = J.as_of_join(trips, versions, "driver_id", "pickup_ts", "driver_valid_from", ["driver_city", "licence_class", "driver_valid_from"], "valid_to")
    return joined.select(*GOLD_COLUMNS)


def gold_trip_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the gold fact by pickup date, sorted by pickup zone within files; fails if a trip is lost or doubled."""
    path = target or work_dir(spark, "gold_trips")
    sinks.write_clustered(gold_trips(spark, root), path, ["dt"], ["pu_zone_id"])
    fact = spark.read.parquet(path).select(*GOLD_COLUMNS)
    wanted = R.filter_time_range(Tables(spark, root).trip_records, "tpep_pickup_datetime", R.ntz(MONTH_START), R.ntz(MONTH_END)).count()
    written = fact.count()
    if written != wanted:
        raise ValueError(f"the fact has {written} rows for {wanted} trips")
    return fact


GOLD_TRIP_FACT_SQL = f"""
WITH dim AS ({DRIVER_SCD2_SQL})
SELECT t.trip_id, t.tpep_pickup_datetime AS pickup_ts, CAST(t.tpep_pickup_datetime AS DATE) AS dt, CAST(t.pulocationid AS INT) AS pu_zone_id,
       p.borough AS pickup_borough, o.borough AS dropoff_borough, t.driver_id, d.city AS driver_city, d.licence_class,
       d.valid_from AS driver_valid_from, t.total_amount
FROM trip_records t LEFT JOIN taxi_zones p ON t.pulocationid = p.zone_id LEFT JOIN taxi_zones o ON t.dolocationid = o.zone_id
LEFT JOIN dim d ON t.driver_id = d.driver_id AND d.valid_from <= t.tpep_pickup_datetime
     AND (d.valid_to IS NULL OR t.tpep_pickup_datetime < d.valid_to)
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01'
"""

FIRST_WEEK, WEEKS = date(2024, 1, 1), 4


def closed_week_check(spark: SparkSession, root: str, first: date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Revenue per week and city as reported when the week closed, against the same report run later.

    Two time axes meet here: when a trip took place, and what was known of its driver when the report ran.
    One dimension serves all reports, cut back to what it held at each week's end.
    """
    checkpoint_dir(spark)
    week = F.date_trunc("week", "tpep_pickup_datetime").cast("date")
    last = first + timedelta(weeks=weeks)
    trips = (R.filter_time_range(Tables(spark, root).trip_records, "tpep_pickup_datetime", R.ntz(f"{first} 00:00:00"), R.ntz(f"{last} 00:00:00"))
             .where("driver_id is not null")
             .select("driver_id", F.col("tpep_pickup_datetime").alias("pickup_ts"), "total_amount", week.alias("week_start")))
    dim = build_driver_dimension(spark, root).select("driver_id", "city", "valid_from", "valid_to", "is_current").checkpoint()
    ends = F.date_add("week_start", 7).cast("timestamp_ntz")
    each_week = dim.withColumn("week_start", F.explode(F.array(*(F.lit(first + timedelta(weeks=i)) for i in range(weeks)))))
    key = F.struct("week_start", "driver_id").alias("driver_week")
    facts = trips.select(key, "week_start", "pickup_ts", "total_amount")
    reports = {}
    for run, known in (("revenue_at_close", scd.known_at(each_week, ends)), ("revenue_later", each_week)):
        side = known.select(key, "city", "valid_from", "valid_to", "is_current")
        reports["point_in_time", run] = J.point_in_time_join(facts, side, "driver_week", "pickup_ts")
        reports["current_row", run] = J.current_row_join(facts, side, "driver_week")
    parts = [df.groupBy("week_start", F.lit(method).alias("method"), "city").agg(F.sum("total_amount").alias("revenue")).withColumn("run", F.lit(run))
             for (method, run), df in reports.items()]
    both = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("week_start", "method", "city").agg(
        *(F.max(F.when(F.col("run") == run, F.col("revenue"))).alias(run) for run in ("revenue_at_close", "revenue_later")))
    apart = F.abs(F.col("revenue_at_close") - F.col("revenue_later"))
    same = apart <= 1e-9 * F.greatest(F.abs("revenue_at_close"), F.abs("revenue_later"))
    return both.withColumn("status", F.when(same, "unchanged").otherwise("restated"))


def _week_sql(known: str) -> str:
    """Revenue by week, method and city with a dimension cut back to ``known``, a condition on changes."""
    dim = DRIVER_SCD2_SQL.replace("FROM driver_changes", f"FROM driver_changes WHERE {known}").replace(f"{known}\n            WHERE", f"{known} AND")
    return f"""
SELECT 'point_in_time' AS method, d.city, sum(t.total_amount) AS revenue FROM trips t JOIN ({dim}) d ON t.driver_id = d.driver_id
 AND d.valid_from <= t.at AND (d.valid_to IS NULL OR t.at < d.valid_to) GROUP BY ALL
UNION ALL SELECT 'current_row', d.city, sum(t.total_amount) FROM trips t JOIN ({dim}) d ON t.driver_id = d.driver_id AND d.is_current GROUP BY ALL"""


def _closed_week_sql(start: date) -> str:
    end = start + timedelta(weeks=1)
    return f"""
(WITH trips AS (SELECT driver_id, tpep_pickup_datetime AS at, total_amount FROM trip_records
               WHERE tpep_pickup_datetime >= TIMESTAMP '{start}' AND tpep_pickup_datetime < TIMESTAMP '{end}'),
c AS ({_week_sql(f"changed_at < TIMESTAMP '{end}'")}), l AS ({_week_sql("true")})
SELECT DATE '{start}' AS week_start, coalesce(c.method, l.method) AS method, CASE WHEN c.method IS NULL THEN l.city ELSE c.city END AS city,
       c.revenue AS revenue_at_close, l.revenue AS revenue_later,
       CASE WHEN abs(c.revenue - l.revenue) <= 1e-9 * greatest(abs(c.revenue), abs(l.revenue)) THEN 'unchanged' ELSE 'restated' END AS status
FROM c FULL JOIN l ON c.method = l.method AND c.city IS NOT DISTINCT FROM l.city)"""


CLOSED_WEEK_CHECK_SQL = " UNION ALL ".join(_closed_week_sql(FIRST_WEEK + timedelta(weeks=i)) for i in range(WEEKS))

ZONE_FILE = "LocationID int, Borough string, Zone string, service_zone string"
DRIVERS = 8000


def city_trips(trips: DataFrame, zones: DataFrame, share: float = 0.6, seed: int = 42) -> DataFrame:
    """The join drills' fact: city, a stand-in driver per zone and minute, and a skewed copy of the driver.

    ``zones`` has the columns of ZONE_FILE.  Zones and minutes are dealt to DRIVERS drivers in turn, so
    each serves 20 pairs at most while zone ids stay under 2,600.  The copy moves a ``share`` of trips to
    driver 0, chosen by trip id, so that it doesn't depend on the rows' order.
    """
    known = zones.select(F.col("LocationID").alias("zone"), F.col("Borough").alias("city"))
    valid = R.filter_valid(J.lookup_join(trips.withColumn("zone", F.col("pulocationid")), known, "zone"), {"total_amount": (0, 500)}, {"city": ["Unknown", "N/A"]})
    pair = F.col("zone") * 60 + F.minute("tpep_pickup_datetime")
    driven = valid.withColumn("driver_id", F.pmod(pair, F.lit(DRIVERS)).cast("int")).withColumn("skewed_driver_id", F.col("driver_id"))
    skewed = R.surrogate_id(R.rekey_fraction(driven, "skewed_driver_id", 0, share, seed, "trip_id"))
    return skewed.select("trip_id", "row_id", "city", F.col("total_amount").alias("fare"), F.col("tpep_pickup_datetime").alias("pickup_ts"), "driver_id", "skewed_driver_id")
