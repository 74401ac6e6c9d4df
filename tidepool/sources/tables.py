"""Declared schemas of the project tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so the files' footers never decide
types and the scan only reads the columns a job selects (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.session import use_utc

IMAGE = "struct<trip_id:bigint,pu_zone_id:int,fare:double,status:string,updated_at:timestamp>"

SCHEMAS: dict[str, str] = {
    "trip_records": (
        "trip_id bigint, vendorid bigint, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, "
        "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, "
        "tip_amount double, total_amount double, driver_id bigint"
    ),
    "taxi_zones": "zone_id int, borough string, zone_name string, service_zone string",
    "zone_shapes": "zone_id int, srid int, geojson string",
    "pickup_points": "point_id bigint, trip_id bigint, lon double, lat double, accuracy_m double",
    "trip_feed": (
        "topic_partition int, log_offset bigint, msg_key string, msg_value string, "
        "log_time timestamp"
    ),
    "trip_changes": (
        f"position bigint, op string, before {IMAGE}, after {IMAGE}, source_ts timestamp"
    ),
    "drivers": (
        "driver_id bigint, driver_name string, licence_class string, city string, "
        "phone string, registered_at timestamp_ntz"
    ),
    "driver_changes": (
        "driver_id bigint, city string, licence_class string, phone string, "
        "changed_at timestamp_ntz"
    ),
    "airports": (
        "airport_id bigint, name string, city string, country string, iata string, "
        "icao string, latitude double, longitude double"
    ),
    "airlines": (
        "airline_id bigint, name string, iata string, icao string, callsign string, "
        "country string, active string"
    ),
    "routes": (
        "airline string, airline_id string, src string, src_id string, dst string, "
        "dst_id string, codeshare string, stops int, equipment string"
    ),
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_if_there(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the path doesn't exist; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy accessor for the project tables under one folder: ``Tables(spark, root).trip_records``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
