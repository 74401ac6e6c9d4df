"""Incremental loads: interval extracts, appends, keyed merges, insert-if-absent, backfills,
row-level updates and deletes, and high-water-mark ingestion.

Plain Parquet has no MERGE, so each change is a function from DataFrames to the new
table, and the caller writes that result once to a fresh location (never over the files
it reads).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_interval(start: datetime, end: datetime) -> None:
    """Reject a zero-width or reversed half-open interval."""
    if end <= start:
        raise ValueError(f"interval end {end} must be after its start {start}")


def interval_rows(source: DataFrame, ts: str, start: datetime, end: datetime,
                  required: Sequence[str] = ()) -> DataFrame:
    """Source rows with ``start <= ts < end`` and the required columns present."""
    check_interval(start, end)
    cond = ((F.col(ts) >= F.to_timestamp_ntz(F.lit(str(start))))
            & (F.col(ts) < F.to_timestamp_ntz(F.lit(str(end)))))
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return source.where(cond)


def load_append(batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """The rows a blind append adds: every batch row stamped with the load time."""
    return batch.withColumn("loaded_at", F.to_timestamp_ntz(F.lit(str(loaded_at))))


def assert_unique_keys(batch: DataFrame, key: Sequence[str] | str) -> None:
    """Raise when a key appears twice in a merge source (a MERGE would be ambiguous)."""
    keys = [key] if isinstance(key, str) else list(key)
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"merge source has duplicate keys on {keys}")


def merge_upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str] | str,
                 update_columns: Sequence[str], insert_values: Mapping[str, Column] | None = None,
                 check_unique: bool = True) -> DataFrame:
    """``MERGE``: matched target rows take the batch's ``update_columns`` (a null overwrites
    too) and keep their other columns; unmatched batch rows are inserted with
    ``insert_values`` for columns the batch lacks.  Null keys match null keys.  One shuffle
    join on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if check_unique:
        assert_unique_keys(batch, keys)
    extra = dict(insert_values or {})
    incoming = batch.select(*keys, *update_columns, *[v.alias(k) for k, v in extra.items()])
    if target is None:
        return incoming
    columns = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_in_t"))
    b = incoming.select(*[F.col(c).alias(f"_b_{c}") for c in incoming.columns], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        part = F.col(f"_t_{k}").eqNullSafe(F.col(f"_b_{k}"))
        cond = part if cond is None else cond & part
    joined = t.join(b, cond, "full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"_t_{c}"), F.col(f"_b_{c}")).alias(c))
        elif c in update_columns:
            out.append(F.when(F.col("_in_b"), F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in extra:
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """The batch rows to append under ``ON CONFLICT DO NOTHING``: one per new key."""
    keys = [key] if isinstance(key, str) else list(key)
    return batch.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Row-level ``UPDATE``: assign new values where the predicate is true (null is false)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Row-level ``DELETE``: keep rows whose predicate is false or null."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def hourly_starts(spark, first: datetime, last: datetime, step_hours: int = 1) -> DataFrame:
    """Every interval start from ``first`` to ``last`` inclusive, as a column ``interval_start``."""
    if last < first:
        raise ValueError("last interval start precedes the first")
    return spark.range(1).select(F.explode(F.sequence(
        F.to_timestamp_ntz(F.lit(str(first))), F.to_timestamp_ntz(F.lit(str(last))),
        F.expr(f"INTERVAL {int(step_hours)} HOURS"))).alias("interval_start"))


def stage_intervals(source: DataFrame, ts: str, starts: DataFrame, step_hours: int,
                    required: Sequence[str] = ()) -> DataFrame:
    """Tag each source row with its interval start; rows outside every interval drop.

    The interval is found arithmetically, in steps from the first start, and then kept only
    if that start is in ``starts``, which is small (one row per interval) and broadcast.  Only
    the time range that the starts cover is read.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    first, last = starts.agg(F.min("interval_start"), F.max("interval_start")).first()
    if first is None:
        return source.limit(0).withColumn("interval_start", F.lit(None).cast("timestamp_ntz"))
    step = timedelta(hours=step_hours)
    since = F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(F.lit(str(first)).cast("timestamp"))
    steps = F.floor(since / F.lit(3_600_000_000 * step_hours))
    start = F.timestamp_micros(F.unix_micros(F.lit(str(first)).cast("timestamp")) + steps * F.lit(3_600_000_000 * step_hours)).cast("timestamp_ntz")
    covered = (F.col(ts) >= F.to_timestamp_ntz(F.lit(str(first)))) & (F.col(ts) < F.to_timestamp_ntz(F.lit(str(last + step))))
    return (source.where(cond & covered).withColumn("interval_start", start)
            .join(F.broadcast(starts), "interval_start", "left_semi"))


def new_rows_after(source: DataFrame, updated_at: str, mark: Column) -> DataFrame:
    """Rows changed strictly after the stored high-water mark."""
    return source.where(F.col(updated_at) > mark)
