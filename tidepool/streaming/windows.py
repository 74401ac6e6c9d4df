"""Event-time tumbling windows over the trip feed as a Structured Streaming job.

Each micro-batch is processed by ``foreachBatch`` with state carried in small tables:

* the largest event time seen so far (kept in the commit table): a record is judged by the
  watermark exactly as it stood at its arrival, from the maximum of all earlier batches and
  the earlier arrivals of its own;
* the open windows, ``(window_start, window_end, city, total_fare, trips)``;
* with an allowed lateness, the corrected totals: ``settled`` ones, which no record can change
  any more, by the batch that settled them, and the others in ``corrections``.

A record is late when its window ends at or before its arrival watermark minus the
allowed lateness; late records change nothing.  A window is emitted when the watermark
passes its end; with an allowed lateness it is emitted again, corrected, whenever a later
accepted record lands in it, until the lateness has passed.

Every output of batch ``n`` goes to folders named for ``n`` and is overwritten on a
replay, and the batch is recorded in a commit table only after its outputs are written,
so a batch replayed after a failure leaves the sink as one clean run would.  Spark's own
checkpoint records which source offsets each batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import incremental as I
from tidepool.operators import logs as L
from tidepool.session import adaptive_plans
from tidepool.sources.tables import read_if_there

WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, city string, total_fare double, "
                 "trips bigint")
ARRIVAL_ORDER = ("log_time", "topic_partition", "log_offset")


class WindowState:
    """Folders of one window job: ``open``, ``sink``, ``corrections``, ``settled`` and ``commits``, each by batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, kind: str, batch: int | None = None) -> str:
        return f"{self.base}/{kind}" + ("" if batch is None else f"/batch_id={batch}")

    def last_committed_before(self, batch: int):
        """``(batch_id, max_event_ts)`` of the newest committed batch before ``batch``."""
        commits = read_if_there(self.spark, self.path("commits"), "max_event_ts timestamp, batch_id long")
        if commits is None:
            return None, None
        row = (commits.where(F.col("batch_id") < batch)
               .agg(F.max(F.struct("batch_id", "max_event_ts")).alias("c")).first()["c"])
        return (None, None) if row is None else (row["batch_id"], row["max_event_ts"])

    def open_windows(self, batch: int | None) -> DataFrame:
        if batch is None:
            return self.spark.createDataFrame([], WINDOW_SCHEMA)
        return self.spark.read.schema(WINDOW_SCHEMA).parquet(self.path("open", batch))

    def commit(self, batch: int, max_event_ts) -> None:
        """Record the batch, with the largest event time seen through it, after its outputs."""
        (self.spark.createDataFrame([(batch, max_event_ts)], "batch_id long, max_event_ts timestamp")
         .write.mode("overwrite").parquet(self.path("commits", batch)))


def process_batch(state: WindowState, raw: DataFrame, batch: int, delay_seconds: int,
                  lateness_minutes: int, window_minutes: int = 1) -> None:
    """Fold one micro-batch of raw feed records into the window state and sink."""
    with adaptive_plans(raw.sparkSession):
        _fold_batch(state, raw, batch, delay_seconds, lateness_minutes, window_minutes)


def _fold_batch(state: WindowState, raw: DataFrame, batch: int, delay_seconds: int, lateness_minutes: int, window_minutes: int) -> None:
    prev, prev_max = state.last_committed_before(batch)
    # The batch is read by several jobs below (maxima, first arrivals, totals); keep it parsed.  The maximum comes first,
    # as its single stage parses on all cores; stages that run side by side would wait for each other's rows.
    # The arrival is one column, as Spark tries to compress each plain number it keeps, which these don't repay.
    parsed = L.typed_events(raw).select(F.struct(*ARRIVAL_ORDER).alias("arrival"), "city", "fare", "event_ts").persist()
    batch_max = parsed.agg(F.max("event_ts")).first()[0]
    valid = parsed.where(F.col("event_ts").isNotNull())
    lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lateness_minutes), F.lit(0))
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    kept = L.drop_late(valid, ["arrival"], "event_ts", delay + lateness, window_minutes)
    if prev_max is not None:  # windows that earlier batches closed
        kept = kept.where(F.col("window_end") > F.lit(prev_max).cast("timestamp") - delay - lateness)
    fresh = kept.groupBy("window_start", "window_end", "city").agg(
        F.sum("fare").alias("total_fare"), F.count(F.lit(1)).alias("trips"))
    new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
    merged = (state.open_windows(prev).withColumn("_touched", F.lit(False))
              .unionByName(fresh.withColumn("_touched", F.lit(True)))
              .groupBy("window_start", "window_end", "city")
              .agg(F.sum("total_fare").alias("total_fare"), F.sum("trips").cast("bigint").alias("trips"),
                   F.max("_touched").alias("_touched")))
    merged = merged.persist()  # the sink, the corrections and the open windows are all cut from it
    mark_now = (F.lit(new_max).cast("timestamp") - delay) if new_max is not None else F.lit(None).cast("timestamp")
    mark_before = (F.lit(prev_max).cast("timestamp") - delay) if prev_max is not None else F.lit(None).cast("timestamp")
    closed_now = F.coalesce(F.col("window_end") <= mark_now, F.lit(False))
    closed_before = F.coalesce(F.col("window_end") <= mark_before, F.lit(False))
    emit = merged.where(closed_now & (~closed_before | F.col("_touched")))
    final = F.coalesce(F.col("window_end") <= mark_now - lateness, F.lit(False))
    still_open = merged.where(~final)
    cols = ["window_start", "window_end", "city", "total_fare", "trips"]
    (emit.select(*cols, F.lit(batch).alias("batch_id")).write.mode("overwrite")
     .json(state.path("sink", batch)))
    if lateness_minutes > 0:
        # Corrections land as upserts keyed by window and city: the previous batch's table with
        # the re-fired rows replacing theirs.  Windows past their lateness never change again, so
        # they are set aside and later batches rewrite only the others.
        previous = (state.spark.read.schema(WINDOW_SCHEMA).parquet(state.path("corrections", prev))
                    if prev is not None else None)
        upserted = I.merge_upsert(previous, emit.select(*cols), ["window_start", "city"],
                                  ["window_end", "total_fare", "trips"], check_unique=False)
        upserted = upserted.select(*cols).persist()
        upserted.where(final).write.mode("overwrite").parquet(state.path("settled", batch))
        upserted.where(~final).write.mode("overwrite").parquet(state.path("corrections", batch))
        upserted.unpersist()
    still_open.select(*cols).write.mode("overwrite").parquet(state.path("open", batch))
    state.commit(batch, new_max)
    merged.unpersist()
    parsed.unpersist()


def start_window_job(stream: DataFrame, base: str, checkpoint: str, delay_seconds: int = 5,
                     lateness_minutes: int = 0, available_now: bool = True) -> StreamingQuery:
    """Start the windowed totals job over a stream of raw feed records."""
    state = WindowState(stream.sparkSession, base)

    def handle(df: DataFrame, batch_id: int) -> None:
        process_batch(state, df, batch_id, delay_seconds, lateness_minutes)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sink(spark: SparkSession, base: str) -> DataFrame:
    """Every row the job emitted, with the batch that emitted it."""
    return spark.read.schema(WINDOW_SCHEMA + ", batch_id long").json(f"{base.rstrip('/')}/sink")


def final_corrections(spark: SparkSession, base: str) -> DataFrame:
    """The corrections table after the last committed batch: one row per window and city."""
    state = WindowState(spark, base)
    last, _ = state.last_committed_before(1 << 62)
    if last is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    settled = spark.read.schema(WINDOW_SCHEMA + ", batch_id long").parquet(state.path("settled")).where(F.col("batch_id") <= last)
    return settled.drop("batch_id").unionByName(spark.read.schema(WINDOW_SCHEMA).parquet(state.path("corrections", last)))


def duplicate_windows(sink: DataFrame) -> DataFrame:
    """Keys emitted more than once, comparing window and city rather than whole lines."""
    return (sink.groupBy("window_start", "window_end", "city").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def read_feed_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = 1) -> DataFrame:
    """The landed feed as a stream from its first file, with a declared schema; None puts all new files in one batch."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def read_kafka_feed(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The live feed from Kafka at the earliest offset, shaped like the landed feed."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("log_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("log_time"))
