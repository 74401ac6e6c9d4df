"""One job per family of scalar functions the pipelines rely on, run over whole tables so the
semantics that differ between engines are pinned by a test: string building, digests,
date-time arithmetic, integer math, casts, conditionals, arrays and JSON.

Differences worth knowing, each exercised below: ``md5`` already returns hex; ``div`` is
integer division while ``/`` is fractional; ``element_at`` is 1-based while ``[]`` is
0-based; casting a fractional double to int truncates; ``try_cast`` gives null instead of
failing under ANSI mode; ``to_json`` leaves null fields out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import Tables


def scalar_string(spark: SparkSession, root: str) -> DataFrame:
    """Concatenation, character length, repetition and zero-padded formatting per zone."""
    z = Tables(spark, root).taxi_zones
    return z.select(
        "zone_id",
        F.concat(F.col("borough"), F.lit("/"), F.col("zone_name")).alias("label"),
        F.length("zone_name").alias("name_length"),
        F.repeat(F.lit("*"), F.pmod(F.col("zone_id"), F.lit(5))).alias("stars"),
        F.format_string("Z%05d", F.col("zone_id")).alias("code"),
        F.concat(F.lit("trip-"), F.lpad(F.col("zone_id").cast("string"), 6, "0")).alias("padded"),
    )


SCALAR_STRING_SQL = """
SELECT zone_id, borough || '/' || zone_name AS label, length(zone_name) AS name_length,
       repeat('*', zone_id % 5) AS stars, printf('Z%05d', zone_id) AS code,
       'trip-' || lpad(CAST(zone_id AS VARCHAR), 6, '0') AS padded
FROM taxi_zones
"""


def scalar_hash(spark: SparkSession, root: str) -> DataFrame:
    """Hex digests of trip keys and of a tracked-attribute string."""
    t = Tables(spark, root).trip_records
    attrs = F.concat_ws("|", F.col("vendorid").cast("string"), F.col("payment_type").cast("string"))
    return t.select("trip_id", F.md5(F.col("trip_id").cast("string")).alias("id_md5"),
                    F.sha2(attrs, 256).alias("attrs_sha256"))


SCALAR_HASH_SQL = """
SELECT trip_id, md5(CAST(trip_id AS VARCHAR)) AS id_md5,
       sha256(concat_ws('|', CAST(vendorid AS VARCHAR), CAST(payment_type AS VARCHAR))) AS attrs_sha256
FROM trip_records
"""


def scalar_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Pickup date, hour truncation, minute of hour, interval addition and formatting."""
    t = Tables(spark, root).trip_records
    ts = F.col("tpep_pickup_datetime")
    return t.select(
        "trip_id", F.to_date(ts).alias("day"), F.date_trunc("hour", ts).alias("hour_start"),
        F.minute(ts).alias("minute"), (ts + F.expr("INTERVAL 30 MINUTES")).alias("plus_30m"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("text"))


SCALAR_DATETIME_SQL = """
SELECT trip_id, CAST(tpep_pickup_datetime AS DATE) AS day, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       minute(tpep_pickup_datetime) AS minute, tpep_pickup_datetime + INTERVAL 30 MINUTE AS plus_30m,
       strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS text
FROM trip_records
"""


def scalar_math(spark: SparkSession, root: str) -> DataFrame:
    """Floor, positive modulo, integer division, fractional division and greatest."""
    t = Tables(spark, root).trip_records
    return t.select(
        "trip_id", F.floor("trip_distance").alias("whole_miles"),
        F.pmod(F.col("trip_id") - 1000, F.lit(7)).alias("bucket7"),
        (F.col("trip_id") / F.lit(4)).alias("quarter"),
        F.expr("trip_id div 4").alias("quarter_int"),
        F.greatest(F.col("fare_amount"), F.col("total_amount")).alias("larger"))


SCALAR_MATH_SQL = """
SELECT trip_id, CAST(floor(trip_distance) AS BIGINT) AS whole_miles,
       ((trip_id - 1000) % 7 + 7) % 7 AS bucket7, trip_id / 4 AS quarter, trip_id // 4 AS quarter_int,
       greatest(fare_amount, total_amount) AS larger
FROM trip_records
"""


def scalar_cast(spark: SparkSession, root: str) -> DataFrame:
    """Truncating numeric casts, text to number with ``try_cast``, and a flag to boolean."""
    a = Tables(spark, root).airlines
    return a.select(
        "airline_id", F.col("airline_id").cast("double").alias("as_double"),
        F.col("iata").try_cast("int").alias("iata_number"),
        (F.col("airline_id").cast("double") / 7).cast("int").alias("seventh"),
        (F.col("active") == "Y").alias("is_active"))


SCALAR_CAST_SQL = """
SELECT airline_id, CAST(airline_id AS DOUBLE) AS as_double, TRY_CAST(iata AS INTEGER) AS iata_number,
       CAST(trunc(CAST(airline_id AS DOUBLE) / 7) AS INTEGER) AS seventh, active = 'Y' AS is_active
FROM airlines
"""


def scalar_conditional(spark: SparkSession, root: str) -> DataFrame:
    """``CASE``, ``coalesce`` and null tests."""
    t = Tables(spark, root).trip_records
    kind = (F.when(F.col("total_amount") < 0, "refund").when(F.col("total_amount") > 500, "outlier")
            .otherwise("fare"))
    return t.select("trip_id", kind.alias("kind"),
                    F.coalesce(F.col("payment_type"), F.lit(0)).alias("payment"),
                    F.col("driver_id").isNotNull().alias("has_driver"))


SCALAR_CONDITIONAL_SQL = """
SELECT trip_id, CASE WHEN total_amount < 0 THEN 'refund' WHEN total_amount > 500 THEN 'outlier' ELSE 'fare' END AS kind,
       coalesce(payment_type, 0) AS payment, driver_id IS NOT NULL AS has_driver
FROM trip_records
"""


def scalar_array(spark: SparkSession, root: str) -> DataFrame:
    """Arrays built from columns, 1-based ``element_at``, 0-based subscript, ``transform``,
    ``size - 1`` as a path length, and ``explode(sequence())`` over each route's stops."""
    r = Tables(spark, root).routes
    types = F.split(F.col("equipment"), " ")
    return r.select(
        "src", "dst", "airline",
        F.element_at(F.array("src", "dst"), 1).alias("first"), F.array("src", "dst")[1].alias("second"),
        (F.size(F.array("src", "dst")) - 1).alias("legs"),
        F.transform(types, lambda x: F.length(x)).alias("type_lengths"),
        F.explode(F.sequence(F.lit(0), F.col("stops"))).alias("k"))


SCALAR_ARRAY_SQL = """
SELECT src, dst, airline, list_extract([src, dst], 1) AS first, [src, dst][2] AS second,
       len([src, dst]) - 1 AS legs,
       CASE WHEN equipment IS NULL THEN NULL ELSE list_transform(string_split(equipment, ' '), lambda x: length(x)) END
         AS type_lengths,
       unnest(generate_series(0, stops)) AS k
FROM routes
"""


def scalar_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON encoding of a row and decoding it back with a declared schema."""
    t = Tables(spark, root).trip_records
    text = F.to_json(F.struct("trip_id", "vendorid", "fare_amount"))
    back = F.from_json(text, "trip_id bigint, vendorid bigint, fare_amount double")
    return t.select("trip_id", back.vendorid.alias("vendorid"), back.fare_amount.alias("fare_amount"),
                    F.get_json_object(text, "$.trip_id").alias("trip_id_text"))


SCALAR_JSON_SQL = """
SELECT trip_id, vendorid, fare_amount, CAST(trip_id AS VARCHAR) AS trip_id_text FROM trip_records
"""
