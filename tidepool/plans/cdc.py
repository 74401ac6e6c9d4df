"""Change capture of the operational trip table: bronze audit, silver apply, orphan checks,
snapshot diffs and query-based (high-water-mark) ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cdc
from tidepool.operators import incremental as I
from tidepool.operators import relational as R
from tidepool.session import work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import Tables, read_if_there

IMAGE_FIELDS = ("trip_id", "pu_zone_id", "fare", "status", "updated_at")
SILVER_COLUMNS = ("trip_id", "pu_zone_id", "fare", "status", "updated_at")


def _silver_view(rows: DataFrame) -> DataFrame:
    """Silver stores money as decimal(10,2), rounded half up."""
    return rows.select("trip_id", "pu_zone_id", F.col("fare").cast("decimal(10,2)").alias("fare"),
                       "status", "updated_at")


def cdc_to_bronze(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Append every change event to the bronze audit table once per position.

    The append is idempotent: a second run over the same events adds nothing.
    """
    path = bronze or work_dir(spark, "bronze_trips")
    raw = Tables(spark, root).trip_changes
    existing = read_if_there(spark, path)
    sinks.append(cdc.append_new_positions(existing, cdc.cdc_to_bronze(raw, "trip_id")), path)
    return spark.read.parquet(path)


CDC_TO_BRONZE_SQL = """
SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS trip_id,
       before, after, source_ts
FROM trip_changes
"""


def cdc_apply_silver(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The current trip table: newest event per key by position; a delete removes the row.

    The apply state (last position per key, deletes included) and the silver table are
    each written in one write.
    """
    base = target or work_dir(spark, "silver_trips")
    state = cdc.latest_events(Tables(spark, root).trip_changes, "trip_id")
    state.write.parquet(f"{base}/state")
    stored = spark.read.parquet(f"{base}/state")
    _silver_view(cdc.state_to_rows(stored, IMAGE_FIELDS)).write.parquet(f"{base}/silver")
    return spark.read.parquet(f"{base}/silver")


def trip_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that each trip of the operational table had, with its validity."""
    return cdc.change_history(Tables(spark, root).trip_changes, "trip_id", IMAGE_FIELDS)


TRIP_CHANGE_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k, after, source_ts
           FROM trip_changes WHERE k IS NOT NULL),
n AS (SELECT *, lead(source_ts) OVER w AS valid_to, lead(op) OVER w AS ended_by FROM e WINDOW w AS (PARTITION BY k ORDER BY position))
SELECT k AS trip_id, position, op, after.pu_zone_id AS pu_zone_id, after.fare AS fare, after.status AS status,
       after.updated_at AS updated_at, source_ts AS valid_from, valid_to, ended_by
FROM n WHERE op <> 'd'
"""


CDC_APPLY_SILVER_SQL = """
WITH e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k, after
           FROM trip_changes WHERE k IS NOT NULL),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY position DESC) = 1)
SELECT after.trip_id AS trip_id, after.pu_zone_id AS pu_zone_id, CAST(after.fare AS DECIMAL(10,2)) AS fare,
       after.status AS status, after.updated_at AS updated_at
FROM l WHERE op <> 'd'
"""


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows deleted at source but still held: a naive copy fails, the applied silver passes."""
    changes = Tables(spark, root).trip_changes
    state = cdc.latest_events(changes, "trip_id")
    deleted = state.where(F.col("op") == "d").select("trip_id")
    naive = (changes.where((F.col("op") != "d") & F.col("after.trip_id").isNotNull())
             .select(F.col("after.trip_id").alias("trip_id")).distinct())
    silver = cdc.state_to_rows(state, IMAGE_FIELDS).select("trip_id")
    reports = {}
    for name, target in (("naive_copy", naive), ("silver", silver)):
        reports[name] = (target.join(deleted, "trip_id", "left_semi")
                         .agg(F.count(F.lit(1)).alias("failures")))
    out = R.union_labelled(reports, "target")
    return out.select("target", F.lit("orphaned_deletes").alias("test"), "failures",
                      R.pass_fail(F.col("failures")).alias("result"))


CHECK_ORPHANS_SQL = """
WITH e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k
           FROM trip_changes WHERE k IS NOT NULL),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY position DESC) = 1),
deleted AS (SELECT k FROM l WHERE op = 'd'),
naive AS (SELECT DISTINCT after.trip_id AS k FROM trip_changes WHERE op <> 'd' AND after.trip_id IS NOT NULL),
silver AS (SELECT k FROM l WHERE op <> 'd'),
f AS (SELECT 'naive_copy' AS target, (SELECT count(*) FROM naive WHERE k IN (SELECT k FROM deleted)) AS failures
      UNION ALL SELECT 'silver', (SELECT count(*) FROM silver WHERE k IN (SELECT k FROM deleted)))
SELECT target, 'orphaned_deletes' AS test, failures, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM f
"""


def changes_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Change events between the snapshot (events up to the last ``r``) and the final table."""
    changes = Tables(spark, root).trip_changes
    cut = changes.where(F.col("op") == "r").agg(F.max("position")).scalar()
    return cdc.diff_at_position(changes, "trip_id", cut, IMAGE_FIELDS)


CHANGES_BETWEEN_SNAPSHOTS_SQL = """
WITH e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k, after
           FROM trip_changes WHERE k IS NOT NULL),
p AS (SELECT max(position) AS p FROM trip_changes WHERE op = 'r'),
o AS (SELECT k, after FROM (SELECT * FROM e WHERE position <= (SELECT p FROM p)
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY position DESC) = 1) WHERE op <> 'd'),
n AS (SELECT k, after FROM (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY position DESC) = 1)
      WHERE op <> 'd')
SELECT coalesce(o.k, n.k) AS trip_id,
       CASE WHEN o.k IS NULL THEN 'c' WHEN n.k IS NULL THEN 'd' ELSE 'u' END AS op,
       o.after AS before, n.after AS after
FROM o FULL OUTER JOIN n ON o.k = n.k
WHERE o.after IS DISTINCT FROM n.after
"""

HIGH_WATER_MARK = "2024-01-20 00:00:00"


def high_water_mark_ingest(spark: SparkSession, root: str, mark: str = HIGH_WATER_MARK,
                           state: str | None = None, previous: str | None = None) -> DataFrame:
    """Query-based ingestion: upsert source rows updated after the stored mark.

    ``previous`` names the state folder of the run before; its target and mark are carried on.
    Without one, the target starts as the snapshot rows and the mark as ``mark``.  The source is
    the final table.  Hard deletes are invisible to this method, so deleted keys stay.  The new
    mark (largest ``updated_at`` loaded) is written beside the target in ``state``, a new folder.
    """
    base = state or work_dir(spark, "hwm")
    changes = Tables(spark, root).trip_changes
    source = cdc.apply_changes(changes, "trip_id", IMAGE_FIELDS)
    if previous:
        target = spark.read.parquet(f"{previous}/target")
        since = spark.read.parquet(f"{previous}/mark").select("mark").scalar()
    else:
        target = (changes.where((F.col("op") == "r") & F.col("after.trip_id").isNotNull())
                  .select(*[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS]).distinct())
        since = R.utc(mark)
    batch = I.new_rows_after(source, "updated_at", since)
    merged = I.merge_upsert(target, batch, "trip_id", [f for f in IMAGE_FIELDS if f != "trip_id"],
                            check_unique=False)
    merged.write.parquet(f"{base}/target")
    batch.agg(F.max("updated_at").alias("mark")).select(F.coalesce("mark", since).alias("mark")).write.parquet(f"{base}/mark")
    return spark.read.parquet(f"{base}/target")


HIGH_WATER_MARK_INGEST_SQL = """
WITH e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k, after
           FROM trip_changes WHERE k IS NOT NULL),
src AS (SELECT after.* FROM (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY position DESC) = 1)
        WHERE op <> 'd'),
tgt AS (SELECT DISTINCT after.* FROM trip_changes WHERE op = 'r' AND after.trip_id IS NOT NULL),
b AS (SELECT * FROM src WHERE updated_at > TIMESTAMPTZ '2024-01-20 00:00:00+00')
SELECT * FROM b
UNION ALL SELECT * FROM tgt WHERE trip_id NOT IN (SELECT trip_id FROM b)
"""
