"""Slowly changing dimensions: type 2 versioning with validity intervals, type 1 corrections.

A type 2 dimension holds one row per version with ``[valid_from, valid_to)``; a null
``valid_to`` marks the current version.  Merging is a pure function from the existing
dimension and a change feed to the new dimension, so the caller writes the result once
and re-applying the same changes returns the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.relational import lag_in_key, latest_per_key, lead_in_key


def tracked_hash(columns: Sequence[str]) -> Column:
    """A digest equal exactly when the tracked values are equal, nulls included.

    The values are encoded as a JSON array before hashing, so a null differs from the
    text ``"null"`` and no separator can make two tuples collide.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)


def resolve_changes(changes: DataFrame, key: str, changed_at: str,
                    values: Sequence[str]) -> DataFrame:
    """One change per key and time: exact repeats collapse, and of several different
    changes at the same time the greatest by ``values`` (nulls first) applies."""
    return latest_per_key(changes.select(key, changed_at, *values).distinct(),
                          [key, changed_at], list(values), list(values))


def initial_versions(rows: DataFrame, key: str, opened_at: str, values: Sequence[str],
                     tracked: Sequence[str]) -> DataFrame:
    """A one-version-per-key dimension from a snapshot, each opened at ``opened_at``."""
    return rows.select(
        key, *values,
        tracked_hash(tracked).alias("tracked_hash"),
        F.col(opened_at).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def scd2_merge(dim: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str],
               changed_at: str, values: Sequence[str]) -> DataFrame:
    """Apply a change feed to a type 2 dimension.

    Existing versions and resolved changes form one sequence per key in time order.  A
    change opens a version when its tracked values differ from the version current at its
    time; other changes, untracked-only ones included, leave the dimension unchanged.
    Changes for keys the dimension lacks are ignored.  ``valid_to`` of each version is the
    start of the next, and the last version is current.  Applying the same changes again
    returns the same dimension.
    """
    values = list(values)
    versions = dim.select(key, *values, F.col("valid_from").alias("_at"), F.lit(0).alias("_src"))
    feed = resolve_changes(changes, key, changed_at, values)
    feed = feed.join(dim.select(key).distinct(), key, "left_semi")
    events = versions.unionByName(feed.select(key, *values, F.col(changed_at).alias("_at"),
                                              F.lit(1).alias("_src")))
    # An existing version and a change at the same time are the same event; the version stands.
    events = latest_per_key(events.withColumn("_keep", -F.col("_src")), [key, "_at"], ["_keep"],
                            [*values, "_src"])
    events = events.withColumn("_h", tracked_hash(tracked))
    # Previous and next events per key come from skew-safe neighbour lookups, so a key with
    # a third of all changes is still spread over many tasks.
    opened = (lag_in_key(events, key, ["_at"], "_h", "_prev")
              .where((F.col("_src") == 0) | ~F.coalesce(F.col("_prev") == F.col("_h"), F.lit(False))))
    return (lead_in_key(opened, key, ["_at"], "_at", "valid_to")
            .select(key, *values, F.col("_h").alias("tracked_hash"),
                    F.col("_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def scd1_overwrite(dim: DataFrame, changes: DataFrame, key: str, changed_at: str,
                   columns: Sequence[str], order_values: Sequence[str]) -> DataFrame:
    """Overwrite untracked ``columns`` in every version with the key's latest change.

    The latest change is by ``changed_at``, ties settled by ``order_values`` as in
    :func:`resolve_changes`; a null in the latest change overwrites too.  Keys without
    changes, and all other columns, are unchanged.  No version is opened or closed.
    """
    latest = latest_per_key(resolve_changes(changes, key, changed_at, order_values),
                            key, [changed_at, *order_values], list(columns))
    fixes = latest.select(key, F.lit(True).alias("_fix"),
                          *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = dim.join(fixes, key, "left")
    out = [F.when(F.col("_fix"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in dim.columns]
    return joined.select(*out)


def known_at(dim: DataFrame, moment: Column) -> DataFrame:
    """The dimension as it stood at ``moment``: versions opened before it, later ends still open."""
    ended = F.when(F.col("valid_to") < moment, F.col("valid_to"))
    return dim.where(F.col("valid_from") < moment).withColumns({"valid_to": ended, "is_current": ended.isNull()})


def version_checks(dim: DataFrame, key: str) -> DataFrame:
    """Per key: whether it has exactly one current row, one open end and no overlaps."""
    nxt = F.col("_next_from")
    flagged = lead_in_key(dim, key, ["valid_from"], "valid_from", "_next_from").withColumn(
        "_overlap",
        F.coalesce(nxt < F.coalesce(F.col("valid_to"), F.to_timestamp_ntz(F.lit("9999-12-31"))),
                   F.lit(False)) | F.coalesce(nxt == F.col("valid_from"), F.lit(False)))
    return flagged.groupBy(key).agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.count_if(F.col("_overlap")).alias("overlaps"),
    )
