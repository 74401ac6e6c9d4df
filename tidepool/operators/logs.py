"""Keyed logs: encoding and decoding ``key:json`` records, compaction, replay from offsets,
consumer lag, and the event-time watermark as each record saw it on arrival.

A log is a DataFrame of ``(topic_partition, log_offset, msg_key, msg_value, log_time)``;
offsets increase within a partition.  Nothing here needs a broker: the same functions run
over a landed copy of the log or over a micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.joins import lookup_join
from tidepool.operators.relational import latest_per_key, number_rows, range_buckets

EVENT_FIELDS = "trip_id string, city string, fare double, event_ts string"


def parse_utc_seconds(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC to a timestamp; null when it does not parse."""
    # A cast takes a fraction of a pattern's time, but reads other spellings, too; it gets only text spelled in full.
    in_full = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(in_full, F.concat(text, F.lit("Z")).try_cast("timestamp")).otherwise(
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def _once(value: Column) -> Column:
    """``value`` as a column of its own, worked out once a row; a plain one is worked out again in each filter above it."""
    return F.explode(F.array(value))


def _parsed(value: str) -> Column:
    """``ok`` for well-formed JSON and ``e``, its typed event fields."""
    fields = F.from_json(F.col(value), EVENT_FIELDS, {"allowNonNumericNumbers": "false"})
    return F.struct(F.try_parse_json(F.col(value)).isNotNull().alias("ok"), fields.alias("e"))


def typed_events(log: DataFrame, value: str = "msg_value") -> DataFrame:
    """Every record with its event's ``city``, ``fare`` and ``event_ts``; ``event_ts`` is null unless the value is valid.

    The rules are those of :func:`decode_events`.  For callers that persist the rows before they filter them: without a
    filter above it, each value is parsed once in a plain projection, the fastest way.
    """
    parsed = log.withColumn("_json", _parsed(value))
    valid = F.col("_json.ok") & F.col("_json.e.fare").isNotNull()
    return parsed.select(*[c for c in log.columns if c != value], F.col("_json.e.city").alias("city"), F.col("_json.e.fare").alias("fare"),
                         F.when(valid, parse_utc_seconds(F.col("_json.e.event_ts"))).alias("event_ts"))


def decode_events(log: DataFrame, value: str = "msg_value") -> tuple[DataFrame, DataFrame]:
    """Split records into typed events and a quarantine of values that do not parse.

    A value is valid when it is well-formed JSON, ``fare`` is a number and ``event_ts``
    is present and parses; other fields are ignored and text is kept as sent.  Returns
    ``(valid, quarantine)``: the first with the typed event columns, the second with the
    raw value.
    """
    parsed = log.withColumn("_json", _once(_parsed(value)))
    parsed = parsed.withColumn("_e", F.col("_json.e")).withColumn("_ts", _once(parse_utc_seconds(F.col("_json.e.event_ts"))))
    valid_flag = F.col("_json.ok") & F.col("_e.fare").isNotNull() & F.col("_ts").isNotNull()
    base = [c for c in log.columns if c != value]
    valid = parsed.where(valid_flag).select(
        *base, F.col("_e.trip_id").alias("trip_id"), F.col("_e.city").alias("city"),
        F.col("_e.fare").alias("fare"), F.col("_ts").alias("event_ts"))
    quarantine = parsed.where(~valid_flag).select(*base, F.col(value).alias("raw_value"))
    return valid, quarantine


def encode_events(rows: DataFrame, order_by: Sequence[str], fields: Mapping[str, Column],
                  key_prefix: str = "trip-", width: int = 6) -> DataFrame:
    """Number rows in order and render ``key:json`` lines; the key is the zero-padded number.

    Numbering uses :func:`number_rows`, so no single task sees the whole input.
    """
    numbered = number_rows(rows, order_by, "n")
    digits = F.col("n").cast("string")
    key = F.concat(F.lit(key_prefix), F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0"))
    payload = F.to_json(F.struct(key.alias("trip_id"), *[c.alias(k) for k, c in fields.items()]))
    return numbered.select("n", F.concat(key, F.lit(":"), payload).alias("line"))


def split_key_value(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split ``key:json`` at the first colon."""
    parts = F.split(F.col(line), ":", 2)
    return lines.select(parts.getItem(0).alias("msg_key"), parts.getItem(1).alias("msg_value"))


def compact_log(log: DataFrame, key: str = "msg_key",
                order: Sequence[str] = ("log_time", "log_offset", "topic_partition")) -> DataFrame:
    """Keep the newest record per key; values are not parsed."""
    return latest_per_key(log, key, list(order), [c for c in log.columns if c != key])


def start_offsets_at(log: DataFrame, log_time: Column) -> DataFrame:
    """Per partition, the first offset appended at or after an instant."""
    return (log.where(F.col("log_time") >= log_time)
            .groupBy("topic_partition").agg(F.min("log_offset").alias("start_offset")))


def replay_from(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset; partitions absent from
    ``offsets`` are read from their first record.  ``offsets`` has one row per partition,
    so it is broadcast."""
    joined = log.join(F.broadcast(offsets), "topic_partition", "left")
    return (joined.where(F.col("start_offset").isNull() | (F.col("log_offset") >= F.col("start_offset")))
            .drop("start_offset"))


def consumer_lag(log: DataFrame, commits: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per consumer group and partition present in the log: end offset, committed offset
    and their difference (null when the group has not committed there)."""
    ends = log.groupBy("topic_partition").agg((F.max("log_offset") + 1).alias("end_offset"))
    every = ends.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in groups])))
    joined = every.join(commits.select("group_id", "topic_partition", "committed_offset"),
                        ["group_id", "topic_partition"], "left")
    return joined.select("group_id", "topic_partition", "end_offset", "committed_offset",
                         (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def arrival_watermark(events: DataFrame, order: Sequence[str], ts: str, delay_seconds: int,
                      carry_in: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``watermark``: the largest ``ts`` among records that arrived strictly earlier,
    minus the delay (null before any record).

    Records are split into sampled ranges of the arrival order; each range's exclusive
    running maximum is combined with the maxima of all earlier ranges (a small table, one
    row per range, broadcast).  ``carry_in`` adds the maximum seen before these records,
    for example by earlier micro-batches.
    """
    tagged, _ = range_buckets(events, order, buckets)
    per_bucket = tagged.groupBy("_bucket").agg(F.max(ts).alias("_bmax"))
    before = per_bucket.select(
        "_bucket", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_carry"), F.max(ts).over(inside))
    if carry_in is not None:
        seen = F.greatest(seen, carry_in)
    mark = seen - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return (tagged.join(F.broadcast(before), "_bucket").withColumn("watermark", mark)
            .drop("_bucket", "_carry"))


def drop_late(events: DataFrame, order: Sequence[str], ts: str, delay: Column, minutes: int = 1) -> DataFrame:
    """Add the tumbling window of ``ts`` and drop events whose window had closed before they arrived.

    A window closes with the first arrival whose ``ts``, less the delay, reaches the window's end.  So the first
    arrival per window is enough to tell late events, and only this small table is put in order, not the events.
    """
    start, end = minute_window(ts, minutes)
    windowed = events.withColumn("window_start", start).withColumn("window_end", end)
    reached, _ = minute_window("_reached", minutes)
    closing = (events.select((F.col(ts) - delay).alias("_reached"), *order).withColumn("window_end", reached)
               .groupBy("window_end").agg(F.min(F.struct(*order)).alias("_first")))
    ends = windowed.select("window_end").distinct().withColumn("_first", F.lit(None).cast(closing.schema["_first"].dataType))
    ends = closing.unionByName(ends).groupBy("window_end").agg(F.min("_first").alias("_first"))
    # An arrival that reaches a later end has reached all earlier ones, too.
    tagged, _ = range_buckets(ends, ["window_end"])
    later = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = tagged.groupBy("_bucket").agg(F.min("_first").alias("_bfirst")).select("_bucket", F.min("_bfirst").over(later).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(F.desc("window_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = (tagged.withColumn("_first", F.min("_first").over(inside)).join(F.broadcast(carry), "_bucket")
              .select("window_end", F.least("_first", "_carry").alias("_closed")).where(F.col("_closed").isNotNull()))
    late = F.coalesce(F.col("_closed") < F.struct(*order), F.lit(False))
    return lookup_join(windowed, closed, "window_end", "left").where(~late).drop("_closed")


def minute_window(ts: str, minutes: int = 1) -> tuple[Column, Column]:
    """Tumbling window bounds ``[start, start + size)`` containing ``ts``."""
    w = F.window(F.col(ts), f"{minutes} minute")
    return w.start, w.end
