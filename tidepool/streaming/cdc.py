"""Continuous change-data apply with ``foreachBatch``.

Each micro-batch appends its newest event per key (deletes included) to an events table
under its batch id, and is committed after the write.  The current table is the highest
position per key across all committed batches, so an event at or below a key's stored
position changes nothing, and batch boundaries, restarts and replayed batches all end in
the same table as a one-shot apply.  Per-batch work grows with the batch, never with the
table; :func:`compact_state` folds the batches into one snapshot when reads should be
cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import cdc
from tidepool.operators.relational import latest_per_key
from tidepool.sources.tables import read_if_there


class ApplyState:
    """Folders of one apply job: ``events`` (each batch's newest event per key, by batch)
    and ``commits``."""

    def __init__(self, spark: SparkSession, base: str, key_field: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.key_field = key_field

    def path(self, kind: str, batch: int | None = None) -> str:
        return f"{self.base}/{kind}" + ("" if batch is None else f"/batch_id={batch}")

    def last_committed(self) -> int | None:
        commits = read_if_there(self.spark, self.path("commits"), "batch_id long")
        return None if commits is None else commits.agg(F.max("batch_id")).first()[0]


def apply_batch(st: ApplyState, events: DataFrame, batch: int) -> None:
    """Append the batch's newest event per key (deletes included) under its batch id.

    The work is proportional to the batch, not to the table; a replayed batch overwrites
    its own folder with the same rows.
    """
    cdc.latest_events(events, st.key_field).write.mode("overwrite").parquet(st.path("events", batch))
    (st.spark.createDataFrame([(batch,)], "batch_id long").write.mode("overwrite")
     .parquet(st.path("commits", batch)))


def start_cdc_apply(stream: DataFrame, base: str, checkpoint: str, key_field: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of change events under ``base``."""
    st = ApplyState(stream.sparkSession, base, key_field)
    writer = (stream.writeStream.foreachBatch(lambda df, n: apply_batch(st, df, n))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_state(spark: SparkSession, base: str, key_field: str) -> DataFrame:
    """The apply state through the last committed batch: per key the highest position over
    every batch's events (a partial aggregation, skew-safe)."""
    st = ApplyState(spark, base, key_field)
    last = st.last_committed()
    if last is None:
        raise ValueError("no batch has been applied yet")
    events = spark.read.parquet(st.path("events")).where(F.col("batch_id") <= last)
    return latest_per_key(events.drop("batch_id"), key_field, ["position"], ["position", "op", "after"])


def compact_state(spark: SparkSession, base: str, key_field: str, target: str) -> None:
    """Fold the per-batch events into one snapshot at ``target`` (a new folder)."""
    current_state(spark, base, key_field).write.mode("overwrite").parquet(target)


def current_rows(spark: SparkSession, base: str, key_field: str, image_fields: Sequence[str]) -> DataFrame:
    """The table after the last committed batch."""
    return cdc.state_to_rows(current_state(spark, base, key_field), image_fields)
