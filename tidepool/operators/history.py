"""Table history on plain Parquet: an append-only event table of row additions and
removals tagged with a version, plus a log with one row per committed version.

The table as of version ``v`` is, per key, the newest event at or below ``v`` when that
event is an addition.  Restoring appends the difference between the current table and an
earlier version as a new version; expiring collapses old versions into the oldest one
kept.  Every step is a DataFrame computation followed by an append.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.relational import latest_per_key

ADD, REMOVE = "add", "remove"
LOG_SCHEMA = "version int, committed_at timestamp_ntz, op string"


def tag_events(rows: DataFrame, version: Column | int, kind: str) -> DataFrame:
    """Rows as history events of one kind at a version (a column, to tag many at once)."""
    v = version if isinstance(version, Column) else F.lit(version)
    return rows.select(v.cast("int").alias("version"), F.lit(kind).alias("kind"), *rows.columns)


def state_as_of(events: DataFrame, key: str, version: int) -> DataFrame:
    """The rows of the table at ``version``: per key the newest event up to it, if an addition."""
    columns = [c for c in events.columns if c not in ("version", "kind", key)]
    upto = events.where(F.col("version") <= version)
    latest = latest_per_key(upto, key, ["version"], ["kind", *columns])
    return latest.where(F.col("kind") == ADD).select(key, *columns)


def removal_events(current: DataFrame, predicate: Column, version: int) -> DataFrame:
    """Remove the current rows matching ``predicate`` (null is false) at ``version``."""
    return tag_events(current.where(F.coalesce(predicate, F.lit(False))), version, REMOVE)


def restore_events(current: DataFrame, target: DataFrame, key: str, version: int) -> DataFrame:
    """Events turning ``current`` into ``target``: a removal for every current row that is
    missing from the target or differs, and an addition for every target row that is missing
    or differs, so added minus removed is the change in row count."""
    cols = current.columns
    c = current.select(F.col(key).alias("_k"), F.struct(*cols).alias("_c"))
    t = target.select(F.col(key).alias("_k"), F.struct(*cols).alias("_t"))
    both = c.join(t, "_k", "full_outer").where(~F.col("_c").eqNullSafe(F.col("_t")))
    removed = both.where(F.col("_c").isNotNull()).select("_c.*")
    added = both.where(F.col("_t").isNotNull()).select("_t.*")
    return tag_events(removed, version, REMOVE).unionByName(tag_events(added, version, ADD))


def version_report(log: DataFrame, events: DataFrame) -> DataFrame:
    """Per logged version: op, rows added and removed, and rows in the table at that version.

    Counts come from one aggregation over the events; the running total is a window over
    the log, which holds one row per version.
    """
    counts = events.groupBy("version").agg(
        F.count_if(F.col("kind") == ADD).alias("rows_added"),
        F.count_if(F.col("kind") == REMOVE).alias("rows_removed"))
    joined = log.join(counts, "version", "left").fillna(0, ["rows_added", "rows_removed"])
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("rows_total", F.sum(F.col("rows_added") - F.col("rows_removed")).over(running))


def check_restorable(log: DataFrame, version: int) -> None:
    """Raise unless ``version`` is a kept version of the log."""
    bounds = log.agg(F.min("version").alias("lo"), F.max("version").alias("hi")).first()
    if bounds["hi"] is None or version < 1 or version > bounds["hi"]:
        raise ValueError(f"unknown version {version}")
    if version < bounds["lo"]:
        raise ValueError(f"version {version} has expired")


def check_retention(latest_commit: datetime, cutoff: datetime, min_retention: timedelta,
                    override: bool) -> None:
    """Refuse to expire history younger than the minimum retention unless overridden."""
    if latest_commit - cutoff < min_retention and not override:
        raise ValueError(f"cutoff {cutoff} keeps less than {min_retention} of history; set override")


def collapse_before(log: DataFrame, events: DataFrame, key: str, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Drop versions committed before ``cutoff``; the oldest kept version holds the table
    as it stood then, as additions.  Returns the new ``(log, events)``."""
    kept = log.where(F.col("committed_at") >= F.to_timestamp_ntz(F.lit(str(cutoff))))
    oldest = kept.agg(F.min("version")).first()[0]
    if oldest is None:
        raise ValueError("the cutoff would expire every version")
    base = tag_events(state_as_of(events, key, oldest), oldest, ADD)
    later = events.where(F.col("version") > oldest)
    return kept, base.unionByName(later)
