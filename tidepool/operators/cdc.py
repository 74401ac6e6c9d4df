"""Change data capture: typed bronze audit rows, newest-position-wins apply, snapshot diffs.

Change events carry ``op`` (``r`` snapshot read, ``c`` insert, ``u`` update, ``d``
delete), ``before`` and ``after`` row images and a log ``position``.  Order is always by
position, never by a timestamp.  Applying keeps the last event per key, deletes included,
so replaying old events can never revive a deleted row or restore an old value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.relational import latest_per_key, lead_in_key


def change_key(key_field: str, op: str = "op", before: str = "before", after: str = "after") -> Column:
    """The key of a change: from ``after``, or from ``before`` for a delete."""
    return F.when(F.col(op) == "d", F.col(f"{before}.{key_field}")).otherwise(F.col(f"{after}.{key_field}"))


def cdc_to_bronze(raw: DataFrame, key_field: str, position: str = "position") -> DataFrame:
    """One typed audit row per distinct log position; redeliveries (same position) land once."""
    return (raw.dropDuplicates([position])
            .select(position, "op", change_key(key_field).alias(key_field), "before", "after",
                    "source_ts"))


def append_new_positions(bronze: DataFrame | None, batch: DataFrame, position: str = "position") -> DataFrame:
    """Rows of ``batch`` whose position the bronze table lacks: what an idempotent append adds."""
    fresh = batch.dropDuplicates([position])
    if bronze is None:
        return fresh
    return fresh.join(bronze.select(position), position, "left_anti")


def latest_events(changes: DataFrame, key_field: str, position: str = "position") -> DataFrame:
    """The highest-position event per key, deletes included: the apply state.

    Events without a key (a malformed image) cannot address a row and are left out.

    ``max(struct(position, ...))`` runs as a partial aggregation, so a key with millions
    of events is reduced on the map side before its shuffle.
    """
    keyed = (changes.select(change_key(key_field).alias("_key"), position, "op", "after")
             .where(F.col("_key").isNotNull()))
    latest = latest_per_key(keyed, "_key", [position], [position, "op", "after"])
    return latest.withColumnRenamed("_key", key_field)


def apply_changes(changes: DataFrame, key_field: str, image_fields: Sequence[str],
                  position: str = "position") -> DataFrame:
    """The current table: per key the newest event's ``after`` image, unless it is a delete."""
    state = latest_events(changes, key_field, position)
    return state.where(F.col("op") != "d").select(*[F.col(f"after.{f}").alias(f) for f in image_fields])


def merge_state(state: DataFrame, batch: DataFrame, key_field: str, position: str = "position") -> DataFrame:
    """Fold a batch of events into a per-key apply state (key, position, op, after).

    An event at or below the key's stored position changes nothing, so replayed or
    reordered batches leave the state as it was.
    """
    incoming = latest_events(batch, key_field, position)
    combined = state.select(key_field, position, "op", "after").unionByName(incoming)
    return latest_per_key(combined, key_field, [position], [position, "op", "after"])


def state_to_rows(state: DataFrame, image_fields: Sequence[str]) -> DataFrame:
    """The table a state describes: live keys' images."""
    return state.where(F.col("op") != "d").select(*[F.col(f"after.{f}").alias(f) for f in image_fields])


def change_history(changes: DataFrame, key_field: str, image_fields: Sequence[str], position: str = "position") -> DataFrame:
    """One row per version of every row: its image and when it was valid.

    Every event but a delete opens a version, and the row's next event, deletes included, ends it; a row
    inserted again after a delete has a gap.  Events count once per position, and their order is that of
    positions, whatever order they arrive in.  Events without a key are left out.
    """
    events = changes.dropDuplicates([position]).select(change_key(key_field).alias(key_field), position, "op", "after", "source_ts",
                                                       F.struct("source_ts", "op").alias("_event")).where(F.col(key_field).isNotNull())
    ended = lead_in_key(events, key_field, [position], "_event", "_next").where("op <> 'd'")
    images = [F.col(f"after.{f}").alias(f) for f in image_fields if f != key_field]
    return ended.select(key_field, position, "op", *images, F.col("source_ts").alias("valid_from"),
                        F.col("_next.source_ts").alias("valid_to"), F.col("_next.op").alias("ended_by"))


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Change events turning snapshot ``old`` into ``new``: ``c``, ``u`` or ``d`` per changed key.

    Row images are compared null-safely as whole structs; keys equal in both give no row.
    """
    cols = old.columns
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("before"))
    n = new.select(F.col(key).alias("_k"), F.struct(*cols).alias("after"))
    both = o.join(n, "_k", "full_outer")
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .otherwise(F.lit("u")))
    return (both.where(~F.col("before").eqNullSafe(F.col("after")))
            .select(F.col("_k").alias(key), op.alias("op"), "before", "after"))


def diff_at_position(changes: DataFrame, key_field: str, cut: Column, image_fields: Sequence[str],
                     position: str = "position") -> DataFrame:
    """Change events between the table as of log position ``cut`` and the table now.

    Both snapshots come out of one aggregation per key (the newest event overall and the
    newest at or below ``cut``), so the log is scanned and shuffled once and no join is
    needed.
    """
    ev = (changes.select(change_key(key_field).alias("_k"), position, "op", "after")
          .where(F.col("_k").isNotNull()))
    packed = F.struct(F.col(position), F.col("op"), F.col("after"))
    per_key = ev.groupBy("_k").agg(F.max(packed).alias("_new"),
                                   F.max(F.when(F.col(position) <= cut, packed)).alias("_old"))
    def image(s: str) -> Column:
        return F.when(F.col(f"{s}.op") != "d",
                      F.struct(*[F.col(f"{s}.after.{f}").alias(f) for f in image_fields]))
    both = per_key.select(F.col("_k").alias(key_field), image("_old").alias("before"), image("_new").alias("after"))
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .otherwise(F.lit("u")))
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(key_field, op.alias("op"), "before", "after")
