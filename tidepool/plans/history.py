"""History of the January lake trips: one appended version per pickup day, a day deleted,
as-of reads, restore and expiry.

The history is an append-only event table partitioned by version (each version in its own
files) and a log of committed versions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import history as H
from tidepool.plans.loads import LAKE_COLUMNS, lake_trips
from tidepool.session import work_dir

COMMIT_BASE = datetime(2024, 2, 1)
DAYS = 31
DELETED_DAY = date(2024, 1, 5)
MIN_RETENTION = timedelta(days=7)
AS_OF_COLUMNS = ("trip_id", "pickup_ts", "pu_zone_id", "fare_amount", "total_amount", "dt")


def committed_at(version: int) -> datetime:
    """Commit time of a version: the base time plus one minute per version."""
    return COMMIT_BASE + timedelta(minutes=version)


class TripHistory:
    """Paths of one history: ``events`` (partitioned by version) and ``log``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def events(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/events")

    @property
    def log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/log")

    def commit(self, events: DataFrame, versions: list[tuple[int, datetime, str]]) -> None:
        """Append events (each version to its own partition) and their log rows."""
        events.write.mode("append").partitionBy("version").parquet(f"{self.base}/events")
        self.spark.createDataFrame(versions, H.LOG_SCHEMA).write.mode("append").parquet(f"{self.base}/log")

    def latest(self) -> int:
        return self.log.agg(F.max("version")).first()[0]

    def state(self, version: int) -> DataFrame:
        return H.state_as_of(self.events, "trip_id", version)


def land_daily_versions(spark: SparkSession, root: str, base: str) -> TripHistory:
    """Versions 1 to 31: version ``v`` appends the rows picked up on January ``v``, all in
    one write partitioned by version."""
    hist = TripHistory(spark, base)
    rows = lake_trips(spark, root)
    events = H.tag_events(rows, F.dayofmonth("dt"), H.ADD)
    log = [(v, committed_at(v), "append") for v in range(1, DAYS + 1)]
    hist.commit(events, log)
    return hist


def micro_batch_versions(spark: SparkSession, root: str) -> DataFrame:
    """Land one version per pickup day and list versions with rows added and running totals."""
    hist = land_daily_versions(spark, root, work_dir(spark, "history"))
    report = H.version_report(hist.log, hist.events)
    return report.select("version", "committed_at", "op", "rows_added", "rows_total")


MICRO_BATCH_VERSIONS_SQL = """
WITH v AS (SELECT CAST(unnest(generate_series(1, 31)) AS INT) AS version),
c AS (SELECT CAST(day(tpep_pickup_datetime) AS INT) AS version, count(*) AS n FROM trip_records
      WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
      GROUP BY 1)
SELECT v.version, TIMESTAMP '2024-02-01 00:00:00' + v.version * INTERVAL 1 MINUTE AS committed_at,
       'append' AS op, coalesce(c.n, 0) AS rows_added,
       sum(coalesce(c.n, 0)) OVER (ORDER BY v.version) AS rows_total
FROM v LEFT JOIN c USING (version)
"""


def delete_day(hist: TripHistory, day: date, version: int) -> None:
    """Commit a version removing every row picked up on ``day``."""
    current = hist.state(version - 1)
    hist.commit(H.removal_events(current, F.col("dt") == F.lit(day), version),
                [(version, committed_at(version), "delete")])


def restore(hist: TripHistory, to_version: int) -> int:
    """Append a version that makes the table equal to ``to_version``; returns the new version."""
    H.check_restorable(hist.log, to_version)
    new = hist.latest() + 1
    events = H.restore_events(hist.state(new - 1), hist.state(to_version), "trip_id", new)
    hist.commit(events, [(new, committed_at(new), "restore")])
    return new


def _history_through_delete(spark: SparkSession, root: str, name: str) -> TripHistory:
    hist = land_daily_versions(spark, root, work_dir(spark, name))
    delete_day(hist, DELETED_DAY, DAYS + 1)
    return hist


def read_as_of_version(spark: SparkSession, root: str, versions: tuple[int, ...] = (4, 31, 32)) -> DataFrame:
    """The table at each given version, tagged ``as_of``."""
    hist = _history_through_delete(spark, root, "history_asof")
    frames = [hist.state(v).select(F.lit(v).alias("as_of"), *AS_OF_COLUMNS) for v in versions]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


READ_AS_OF_VERSION_SQL = """
WITH l AS (SELECT trip_id, tpep_pickup_datetime AS pickup_ts, CAST(pulocationid AS INT) AS pu_zone_id,
                  fare_amount, total_amount, CAST(tpep_pickup_datetime AS DATE) AS dt FROM trip_records
           WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01')
SELECT 4 AS as_of, * FROM l WHERE day(dt) <= 4
UNION ALL SELECT 31, * FROM l
UNION ALL SELECT 32, * FROM l WHERE dt <> DATE '2024-01-05'
"""


def restore_version(spark: SparkSession, root: str, to_version: int = DAYS) -> DataFrame:
    """Restore the table to version 31 after the delete; returns the version history.

    Unknown versions are refused before anything is written.
    """
    hist = _history_through_delete(spark, root, "history_restore")
    for bad in (0, hist.latest() + 1):
        try:
            H.check_restorable(hist.log, bad)
        except ValueError:
            continue
        raise AssertionError(f"version {bad} should not be restorable")
    restore(hist, to_version)
    return H.version_report(hist.log, hist.events).select("version", "op", "rows_added", "rows_removed",
                                                           "rows_total")


RESTORE_VERSION_SQL = """
WITH l AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS dt FROM trip_records
           WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'),
v AS (SELECT CAST(unnest(generate_series(1, 31)) AS INT) AS version),
a AS (SELECT v.version, 'append' AS op, (SELECT count(*) FROM l WHERE day(dt) = v.version) AS rows_added,
             0 AS rows_removed FROM v
      UNION ALL SELECT 32, 'delete', 0, (SELECT count(*) FROM l WHERE dt = DATE '2024-01-05')
      UNION ALL SELECT 33, 'restore', (SELECT count(*) FROM l WHERE dt = DATE '2024-01-05'), 0)
SELECT version, op, rows_added, rows_removed,
       sum(rows_added - rows_removed) OVER (ORDER BY version) AS rows_total FROM a
"""


def expire_history(spark: SparkSession, root: str, cutoff: datetime = datetime(2024, 2, 1, 0, 33),
                   override: bool = True) -> DataFrame:
    """After the restore, expire versions committed before the cutoff; returns the remaining history.

    A cutoff closer than seven days to the latest commit is refused unless overridden; the
    collapsed history is written to a new folder, and restoring an expired version fails.
    """
    hist = _history_through_delete(spark, root, "history_expire")
    restore(hist, DAYS)
    latest_commit = hist.log.agg(F.max("committed_at")).first()[0]
    H.check_retention(latest_commit, cutoff, MIN_RETENTION, override)
    log, events = H.collapse_before(hist.log, hist.events, "trip_id", cutoff)
    kept = TripHistory(spark, work_dir(spark, "history_expired"))
    kept.commit(events, [tuple(r) for r in log.select("version", "committed_at", "op").collect()])
    return H.version_report(kept.log, kept.events).select("version", "rows_total")


EXPIRE_HISTORY_SQL = """
SELECT 33 AS version, count(*) AS rows_total FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
"""
