"""The type 2 driver dimension and the revenue reports that read it.

City and licence class are tracked: a change to either opens a version, while a
phone-only edit is ignored by the type 2 build and applied across versions by the type 1
correction.  Revenue is attributed either to the version valid at pickup
(point-in-time) or to the current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import joins as J
from tidepool.operators import relational as R
from tidepool.operators import scd
from tidepool.session import checkpoint_dir, work_dir
from tidepool.sources.tables import Tables

TRACKED = ("city", "licence_class")
VALUES = ("city", "licence_class", "phone")
DIM_COLUMNS = ("driver_id", "city", "licence_class", "phone", "tracked_hash", "valid_from",
               "valid_to", "is_current")


def build_driver_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 dimension from the roster and its change feed (not yet written)."""
    t = Tables(spark, root)
    initial = scd.initial_versions(t.drivers, "driver_id", "registered_at", VALUES, TRACKED)
    dim = scd.scd2_merge(initial, t.driver_changes, "driver_id", TRACKED, "changed_at", VALUES)
    return dim.select(*DIM_COLUMNS)


def driver_scd2_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the type 2 driver dimension and write it in one write; returns the written table."""
    path = target or work_dir(spark, "dim_driver")
    build_driver_dimension(spark, root).write.parquet(path)
    return spark.read.parquet(path)


DRIVER_SCD2_SQL = """
WITH ch AS (SELECT DISTINCT driver_id, city, licence_class, phone, changed_at FROM driver_changes
            WHERE driver_id IN (SELECT driver_id FROM drivers)),
one AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY driver_id, changed_at
          ORDER BY city DESC NULLS LAST, licence_class DESC NULLS LAST, phone DESC NULLS LAST) = 1),
ev AS (SELECT driver_id, city, licence_class, phone, registered_at AS ev_at FROM drivers
       UNION ALL SELECT driver_id, city, licence_class, phone, changed_at FROM one),
flagged AS (SELECT *, lag(city) OVER w AS pc, lag(licence_class) OVER w AS pl,
              row_number() OVER w AS rn FROM ev WINDOW w AS (PARTITION BY driver_id ORDER BY ev_at)),
opened AS (SELECT * FROM flagged WHERE rn = 1 OR pc IS DISTINCT FROM city OR pl IS DISTINCT FROM licence_class)
SELECT driver_id, city, licence_class, phone, sha256(to_json([city, licence_class])) AS tracked_hash,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT driver_id, city, licence_class, phone, ev_at AS valid_from,
             lead(ev_at) OVER (PARTITION BY driver_id ORDER BY ev_at) AS valid_to FROM opened)
"""

DRIVER_SCD1_SQL = f"""
WITH dim AS ({DRIVER_SCD2_SQL}),
fix AS (SELECT driver_id, phone FROM (SELECT DISTINCT driver_id, city, licence_class, phone, changed_at
          FROM driver_changes)
        QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY changed_at DESC,
          city DESC NULLS LAST, licence_class DESC NULLS LAST, phone DESC NULLS LAST) = 1)
SELECT d.driver_id, d.city, d.licence_class,
       CASE WHEN f.driver_id IS NOT NULL THEN f.phone ELSE d.phone END AS phone,
       d.tracked_hash, d.valid_from, d.valid_to, d.is_current
FROM dim d LEFT JOIN fix f ON d.driver_id = f.driver_id
"""

REVENUE_BY_CITY_AS_OF_SQL = f"""
WITH dim AS ({DRIVER_SCD2_SQL})
SELECT d.city, sum(t.total_amount) AS revenue, count(*) AS trips
FROM trip_records t JOIN dim d ON t.driver_id = d.driver_id
 AND d.valid_from <= t.tpep_pickup_datetime
 AND (d.valid_to IS NULL OR t.tpep_pickup_datetime < d.valid_to)
GROUP BY d.city
"""

REVENUE_BY_CITY_CURRENT_SQL = f"""
WITH dim AS ({DRIVER_SCD2_SQL})
SELECT d.city, sum(t.total_amount) AS revenue, count(*) AS trips
FROM trip_records t JOIN dim d ON t.driver_id = d.driver_id AND d.is_current
GROUP BY d.city
"""

BOUNDARY_INCLUSIVE_JOIN_SQL = f"""
WITH dim AS ({DRIVER_SCD2_SQL}),
m AS (SELECT t.trip_id FROM trip_records t JOIN dim d ON t.driver_id = d.driver_id
      AND d.valid_from <= t.tpep_pickup_datetime
      AND t.tpep_pickup_datetime <= coalesce(d.valid_to, TIMESTAMP '9999-12-31'))
SELECT count(*) AS matched_rows, count(DISTINCT trip_id) AS distinct_trips,
       (SELECT count(*) FROM (SELECT trip_id FROM m GROUP BY trip_id HAVING count(*) > 1)) AS double_matched
FROM m
"""

SCD2_METHOD_COMPARISON_SQL = f"""
SELECT 'point_in_time' AS method, * FROM ({REVENUE_BY_CITY_AS_OF_SQL})
UNION ALL SELECT 'current_row', * FROM ({REVENUE_BY_CITY_CURRENT_SQL})
"""

CHECK_ONE_CURRENT_SQL = f"""
WITH dim AS ({DRIVER_SCD2_SQL}),
k AS (SELECT driver_id, count(*) FILTER (WHERE is_current) AS c, count(*) FILTER (WHERE valid_to IS NULL) AS o
      FROM dim GROUP BY driver_id)
SELECT 'one_current_version' AS test, count(*) AS drivers,
       count(*) FILTER (WHERE c <> 1 OR o <> 1) AS failures,
       CASE WHEN count(*) FILTER (WHERE c <> 1 OR o <> 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM k
"""


def driver_scd1_correct(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite every version's phone with the driver's latest changed phone."""
    dim = build_driver_dimension(spark, root)
    return scd.scd1_overwrite(dim, Tables(spark, root).driver_changes, "driver_id", "changed_at",
                              ["phone"], VALUES).select(*DIM_COLUMNS)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return (Tables(spark, root).trip_records
            .where(F.col("driver_id").isNotNull())
            .select("trip_id", "driver_id", F.col("tpep_pickup_datetime").alias("pickup_ts"),
                    "total_amount"))


def _city_revenue(joined: DataFrame) -> DataFrame:
    return joined.groupBy("city").agg(F.sum("total_amount").alias("revenue"),
                                      F.count(F.lit(1)).alias("trips"))


def _dimension_side(dim: DataFrame) -> DataFrame:
    """The dimension materialised once (it is both counted and joined), broadcast when it is
    proven small and otherwise joined by a shuffle."""
    checkpoint_dir(dim.sparkSession)
    dim = dim.checkpoint(eager=True)
    return F.broadcast(dim) if R.bounded_rows(dim, J.BROADCAST_ROW_LIMIT) else dim


def revenue_by_city_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per driver city, each trip attributed to the version valid at pickup."""
    dim = build_driver_dimension(spark, root).select("driver_id", "city", "valid_from", "valid_to")
    joined = J.point_in_time_join(_facts(spark, root), _dimension_side(dim), "driver_id", "pickup_ts")
    return _city_revenue(joined)


def revenue_by_city_current(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per driver city, all history attributed to each driver's current version."""
    dim = build_driver_dimension(spark, root).select("driver_id", "city", "is_current")
    joined = J.current_row_join(_facts(spark, root), _dimension_side(dim), "driver_id")
    return _city_revenue(joined)


def boundary_inclusive_join(spark: SparkSession, root: str) -> DataFrame:
    """Closed-range point-in-time join: a trip on a version boundary matches twice."""
    dim = build_driver_dimension(spark, root).select("driver_id", "city", "valid_from", "valid_to")
    joined = J.point_in_time_join(_facts(spark, root), _dimension_side(dim), "driver_id",
                                  "pickup_ts", inclusive_end=True)
    per_trip = joined.groupBy("trip_id").agg(F.count(F.lit(1)).alias("m"))
    return per_trip.agg(F.sum("m").cast("bigint").alias("matched_rows"),
                        F.count(F.lit(1)).alias("distinct_trips"),
                        F.count_if(F.col("m") > 1).alias("double_matched")).select(
        F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"), "distinct_trips", "double_matched")


def scd2_method_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time and current-row revenue per city, side by side and tagged by method."""
    return R.union_labelled({"point_in_time": revenue_by_city_as_of(spark, root),
                             "current_row": revenue_by_city_current(spark, root)}, "method")


def check_one_current(spark: SparkSession, root: str) -> DataFrame:
    """Each driver must have exactly one current version and no overlapping versions."""
    per_key = scd.version_checks(build_driver_dimension(spark, root), "driver_id")
    failing = (F.col("current_rows") != 1) | (F.col("open_rows") != 1) | (F.col("overlaps") > 0)
    summary = per_key.agg(F.count(F.lit(1)).alias("drivers"), F.count_if(failing).alias("failures"))
    return summary.select(F.lit("one_current_version").alias("test"), "drivers", "failures",
                          R.pass_fail(F.col("failures")).alias("result"))
