"""Nightly ingestion of a table by its update times: every run resumes from the mark that the run before it stored."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cdc
from tidepool.operators import relational as R
from tidepool.plans.cdc import IMAGE_FIELDS
from tidepool.session import work_dir
from tidepool.sources.tables import Tables, read_if_there

FIRST_RUN = datetime(2024, 1, 16)
RUNS = 17

REPORT = ("run_at timestamp, loaded_rows bigint, mark timestamp, target_rows bigint, source_rows bigint, "
          "deleted_kept bigint, stale_rows bigint, missing_rows bigint")
COLUMNS = [field.split()[0] for field in REPORT.split(", ")]


def run_log(spark: SparkSession, state: str) -> DataFrame:
    """The finished runs under ``state``: their reports, and the folder that holds the rows of each."""
    log = read_if_there(spark, f"{state}/log", REPORT + ", rows_folder string")
    return spark.createDataFrame([], REPORT + ", rows_folder string") if log is None else log


def loaded_table(spark: SparkSession, state: str) -> DataFrame:
    """The target as the last finished run left it."""
    last = run_log(spark, state).agg(F.max_by("rows_folder", "run_at")).first()[0]
    if last is None:
        raise ValueError(f"no run has finished under {state}")
    return spark.read.parquet(last).where("held IS NOT NULL").select("held.*")


def ingest_after_mark(source: DataFrame, key: str, updated_at: str, run_at: datetime, state: str) -> None:
    """Load the rows of ``source`` that changed after the stored mark, and log what the run did.

    Without a mark every row is loaded.  One join by ``key`` gives both the new target and its differences
    from the source.  A run counts once its line is in the log, which is written last and names the folder
    with the rows; a run that broke off leaves a folder that nothing refers to and can be started again.
    A finished run isn't repeated, and a run earlier than the last finished one is refused.
    """
    spark = source.sparkSession
    log = run_log(spark, state)
    last = log.agg(F.max_by("rows_folder", "run_at").alias("rows"), F.count_if(F.col("run_at") == R.utc(run_at)).alias("same"),
                   F.count_if(F.col("run_at") > R.utc(run_at)).alias("later")).first()
    if last["same"]:
        return
    if last["later"]:
        raise ValueError(f"a run later than {run_at} has finished already")
    mark = log.agg(F.max_by("mark", "run_at")).scalar()
    joined = source.select(key, F.struct(*source.columns).alias("offered"))
    if last["rows"]:
        before = spark.read.parquet(last["rows"]).where("held IS NOT NULL").select(key, "held")
        joined = joined.join(before, key, "full_outer")
    else:
        joined = joined.withColumn("held", F.lit(None).cast(joined.schema["offered"].dataType))
    newer = mark.isNull() | F.coalesce(F.col(f"offered.{updated_at}") > mark, F.lit(False))
    rows = work_dir(spark, "nightly_rows")
    (joined.withColumn("loaded", F.col("offered").isNotNull() & newer)
     .withColumn("held", F.when(F.col("loaded"), F.col("offered")).otherwise(F.col("held"))).write.parquet(rows))
    offered, held = F.col("offered").isNotNull(), F.col("held").isNotNull()
    report = spark.read.parquet(rows).agg(
        F.count_if("loaded").alias("loaded_rows"), F.max(F.when(F.col("loaded"), F.col(f"offered.{updated_at}"))).alias("_newest"),
        F.count_if(held).alias("target_rows"), F.count_if(offered).alias("source_rows"),
        F.count_if(held & ~offered).alias("deleted_kept"),
        F.count_if(held & offered & ~F.col("held").eqNullSafe(F.col("offered"))).alias("stale_rows"),
        F.count_if(offered & ~held).alias("missing_rows"))
    report = report.withColumn("mark", F.coalesce("_newest", mark)).withColumn("run_at", R.utc(run_at))
    report.select(*COLUMNS, F.lit(rows).alias("rows_folder")).write.mode("append").parquet(f"{state}/log")


def nightly_mark_runs(spark: SparkSession, root: str, first: datetime = FIRST_RUN, runs: int = RUNS,
                      state: str | None = None) -> DataFrame:
    """What each nightly run loaded from the operational trip table, and where the copy then departs from it.

    Loading by update time misses deletes, and changes that carry an old update time; the report counts both.
    The change log is reduced once to the newest event per trip and night, from which each run reads the
    table as it stood.
    """
    base = state or work_dir(spark, "nightly")
    since = F.unix_micros("source_ts") - F.unix_micros(R.utc(first))
    night = F.greatest(F.lit(0), F.floor(since / F.lit(86_400_000_000)) + 1).cast("int")
    changes = (Tables(spark, root).trip_changes.where(F.col("source_ts") < R.utc(first + timedelta(days=runs - 1)))
               .select(cdc.change_key("trip_id").alias("trip_id"), night.alias("night"), "position", "op", "after")
               .where("trip_id IS NOT NULL"))
    nights = work_dir(spark, "nightly_changes")
    packed = ["position", "op", "after"]
    R.latest_per_key(changes, ["trip_id", "night"], ["position"], packed).write.partitionBy("night").parquet(nights)
    schema = spark.read.parquet(nights).schema
    for n in range(runs):
        seen = spark.read.schema(schema).parquet(nights).where(F.col("night") <= n)
        source = cdc.state_to_rows(R.latest_per_key(seen, "trip_id", ["position"], packed), IMAGE_FIELDS)
        ingest_after_mark(source, "trip_id", "updated_at", first + timedelta(days=n), base)
    return run_log(spark, base).select(*COLUMNS)


NIGHTLY_MARK_RUNS_SQL = """
WITH runs AS (SELECT TIMESTAMPTZ '2024-01-16 00:00:00+00' + to_days(CAST(n AS INT)) AS run_at FROM range(17) t(n)),
e AS (SELECT DISTINCT position, op, CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS k, after, source_ts
      FROM trip_changes WHERE k IS NOT NULL),
src AS (SELECT run_at, k, after FROM (
          SELECT run_at, e.* FROM runs JOIN e ON source_ts < run_at
          QUALIFY row_number() OVER (PARTITION BY run_at, k ORDER BY position DESC) = 1) WHERE op <> 'd'),
newest AS (SELECT run_at, max(after.updated_at) AS m FROM runs LEFT JOIN src USING (run_at) GROUP BY run_at),
marks AS (SELECT run_at, max(m) OVER (ORDER BY run_at) AS mark,
                 max(m) OVER (ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS since FROM newest),
loads AS (SELECT src.* FROM src JOIN marks USING (run_at) WHERE since IS NULL OR after.updated_at > since),
held AS (SELECT r.run_at, k, after FROM runs r JOIN loads l ON l.run_at <= r.run_at
         QUALIFY row_number() OVER (PARTITION BY r.run_at, k ORDER BY l.run_at DESC) = 1),
both_sides AS (SELECT coalesce(h.run_at, s.run_at) AS run_at, h.k AS held, s.k AS offered, h.after IS DISTINCT FROM s.after AS differs
               FROM held h FULL JOIN src s ON h.run_at = s.run_at AND h.k = s.k)
SELECT run_at, (SELECT count(*) FROM loads l WHERE l.run_at = m.run_at) AS loaded_rows, mark,
       count(held) AS target_rows, count(offered) AS source_rows, count(*) FILTER (held IS NOT NULL AND offered IS NULL) AS deleted_kept,
       count(*) FILTER (held IS NOT NULL AND offered IS NOT NULL AND differs) AS stale_rows,
       count(*) FILTER (held IS NULL AND offered IS NOT NULL) AS missing_rows
FROM marks m LEFT JOIN both_sides USING (run_at) GROUP BY run_at, mark
"""
