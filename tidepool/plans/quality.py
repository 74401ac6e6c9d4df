"""Data-quality checks over the project tables: unique keys, required columns, unmatched
references and replica freshness.  A failing check is a finding in the result, not an
error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import relational as R
from tidepool.sources.tables import Tables

# (table, key column) pairs that must hold one row per key.
KEYED_TABLES = (("trip_records", "trip_id"), ("taxi_zones", "zone_id"), ("drivers", "driver_id"),
                ("pickup_points", "point_id"), ("trip_changes", "position"), ("zone_shapes", "zone_id"))
# Columns the operational trips table declares NOT NULL.
REQUIRED_TRIP_COLUMNS = ("trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid",
                         "dolocationid")


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct non-null keys and PASS when they are equal."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Per keyed table: rows, distinct keys and whether every key is unique."""
    t = Tables(spark, root)
    parts = [check_unique(getattr(t, name).select(key), key)
             .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
                     "distinct_keys") for name, key in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("result", F.when(F.col("row_count") == F.col("distinct_keys"), "PASS")
                          .otherwise("FAIL"))


CHECK_UNIQUE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS row_count, count(DISTINCT {k}) AS distinct_keys, "
    f"CASE WHEN count(*) = count(DISTINCT {k}) THEN 'PASS' ELSE 'FAIL' END AS result FROM {t}"
    for t, k in KEYED_TABLES)


def check_not_null(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Null violations per required column, one pass over the data."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "violations")
    return long.withColumn("result", R.pass_fail(F.col("violations")))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null violations of the operational table's required columns in the raw trips."""
    return check_not_null(Tables(spark, root).trip_records, REQUIRED_TRIP_COLUMNS)


CHECK_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM trip_records"
    for c in REQUIRED_TRIP_COLUMNS)


def unmatched_references(spark: SparkSession, root: str) -> DataFrame:
    """Trips with unknown zones or drivers, and pickup fixes without a trip; nulls not counted."""
    t = Tables(spark, root)
    trips = t.trip_records
    zones = t.taxi_zones.select(F.col("zone_id").cast("bigint").alias("pulocationid"))
    checks = {
        # The zone lookup is fixed-size, so it is broadcast.
        "trip_zone": trips.select("pulocationid").where(F.col("pulocationid").isNotNull())
        .join(F.broadcast(zones), "pulocationid", "left_anti"),
        "trip_driver": trips.select("driver_id").where(F.col("driver_id").isNotNull())
        .join(t.drivers.select("driver_id"), "driver_id", "left_anti"),
        "point_trip": t.pickup_points.select("trip_id").where(F.col("trip_id").isNotNull())
        .join(trips.select("trip_id"), "trip_id", "left_anti"),
    }
    counts = {k: v.agg(F.count(F.lit(1)).alias("unmatched")) for k, v in checks.items()}
    out = R.union_labelled(counts, "check_name")
    return out.withColumn("result", R.pass_fail(F.col("unmatched")))


UNMATCHED_REFERENCES_SQL = """
SELECT 'trip_zone' AS check_name, count(*) AS unmatched,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM trip_records WHERE pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT zone_id FROM taxi_zones)
UNION ALL SELECT 'trip_driver', count(*), CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM trip_records WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers)
UNION ALL SELECT 'point_trip', count(*), CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM pickup_points p WHERE NOT EXISTS (SELECT 1 FROM trip_records t WHERE t.trip_id = p.trip_id)
"""


def replica_freshness(primary: DataFrame, replica: DataFrame, ts: str) -> DataFrame:
    """Rows behind and staleness (whole seconds) of a copy against its primary; one row."""
    p = primary.agg(F.count(F.lit(1)).alias("primary_rows"), F.max(ts).alias("primary_max_ts"))
    r = replica.agg(F.count(F.lit(1)).alias("replica_rows"), F.max(ts).alias("replica_max_ts"))
    p_rows, p_max = p.select("primary_rows").scalar(), p.select("primary_max_ts").scalar()
    r_rows, r_max = r.select("replica_rows").scalar(), r.select("replica_max_ts").scalar()
    spark = primary.sparkSession
    seconds = F.floor((F.unix_micros(p_max.cast("timestamp")) - F.unix_micros(r_max.cast("timestamp")))
                      / F.lit(1_000_000)).cast("bigint")
    return spark.range(1).select(
        p_rows.alias("primary_rows"), r_rows.alias("replica_rows"), (p_rows - r_rows).alias("rows_behind"),
        p_max.alias("primary_max_ts"), r_max.alias("replica_max_ts"), seconds.alias("staleness_seconds"))
