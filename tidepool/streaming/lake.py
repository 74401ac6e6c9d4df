"""Landing the trip feed in the lake as it arrives: each event once, by event date, and unreadable records set aside.

The lake table itself tells what has landed already.  A batch adds only events whose content the table lacks, so
repeated sends, replayed batches and a restart after a write that broke off all leave it as one clean run would;
no commit table is needed.  Copies of an event have the same event date, so a batch is compared only with the
dates between its own first and last.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import logs as L
from tidepool.session import adaptive_plans
from tidepool.sources import sinks
from tidepool.sources.tables import read_if_there
from tidepool.streaming.windows import ARRIVAL_ORDER

EVENTS = ("topic_partition int, log_offset bigint, msg_key string, city string, fare double, event_ts timestamp, "
          "content string, event_date date")
QUARANTINE = "topic_partition int, log_offset bigint, raw_value string, log_date date"


def first_sends(valid: DataFrame) -> DataFrame:
    """The first record to arrive of each ``content``; a partial minimum, so that copies don't gather in one task."""
    columns = [c for c in valid.columns if c not in ("content", *ARRIVAL_ORDER)]
    first = valid.groupBy("content").agg(F.min_by(F.struct(*ARRIVAL_ORDER, *columns), F.struct(*ARRIVAL_ORDER)).alias("first"))
    return first.select("content", "first.*")


def lacking(rows: DataFrame, path: str, schema: str, day: str, key: list[str], days: tuple[date | None, date | None]) -> DataFrame:
    """Rows whose ``key`` the table at ``path``, partitioned by ``day``, doesn't hold yet; ``days`` are their first and last."""
    stored = read_if_there(rows.sparkSession, path, schema)
    if stored is None:
        return rows
    first, last = days
    return rows.join(stored.where(F.col(day).between(first, last)).select(day, *key), [day, *key], "left_anti")


def _days(rows: DataFrame, day: str) -> tuple[date | None, date | None]:
    return tuple(rows.agg(F.min(day), F.max(day)).first())


def land_batch(raw: DataFrame, base: str) -> None:
    """Add one batch of feed records to the tables ``events`` and ``quarantine`` under ``base``.

    Each day's rows are gathered before they are written, so the number of files follows the days of the batch.
    """
    with adaptive_plans(raw.sparkSession):
        digest = F.sha2(F.concat(F.coalesce(F.sha2("msg_key", 256), F.lit("-")), F.sha2("msg_value", 256)), 256)
        valid, bad = L.decode_events(raw.withColumn("content", digest))
        valid = valid.withColumn("event_date", F.to_date("event_ts")).persist()
        bad = bad.select("topic_partition", "log_offset", "raw_value", F.to_date("log_time").alias("log_date")).persist()
        fresh = lacking(first_sends(valid), f"{base}/events", EVENTS, "event_date", ["content"], _days(valid, "event_date"))
        columns = [f.split()[0] for f in EVENTS.split(", ")]
        sinks.write_partitioned(fresh.select(*columns), f"{base}/events", ["event_date"], mode="append")
        place = ["topic_partition", "log_offset"]
        unread = lacking(bad.dropDuplicates(place), f"{base}/quarantine", QUARANTINE, "log_date", place, _days(bad, "log_date"))
        sinks.write_partitioned(unread, f"{base}/quarantine", ["log_date"], mode="append")
        valid.unpersist()
        bad.unpersist()


def start_lake_feed(stream: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start landing a stream of raw feed records under ``base``."""
    writer = stream.writeStream.foreachBatch(lambda df, _: land_batch(df, base)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_events(spark: SparkSession, base: str) -> DataFrame:
    """Every landed event."""
    return spark.read.schema(EVENTS).parquet(f"{base}/events").drop("content")


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Every unreadable record with its partition, offset and value as sent."""
    return spark.read.schema(QUARANTINE).parquet(f"{base}/quarantine").drop("log_date")
