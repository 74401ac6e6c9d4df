"""The windowed totals of the trip feed, batch by batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tidepool.operators import logs as L
from tidepool.session import work_dir
from tidepool.streaming import windows as W


def _record(offset: int, minute: str, fare: float) -> tuple:
    return 0, offset, f"trip-{offset}", f'{{"city": "Northgate", "fare": {fare}, "event_ts": "2024-01-01 {minute}:00"}}', f"2024-01-01 {minute}:01"


def test_settled_corrections_are_not_written_again(spark):
    """A batch rewrites only windows that a late record can still change."""
    state = W.WindowState(spark, work_dir(spark, "windows"))
    batches = [[_record(0, "10:00", 1.0), _record(1, "10:20", 2.0)], [_record(2, "10:22", 3.0), _record(3, "10:20", 4.0)],
               [_record(4, "11:00", 5.0)]]
    for n, rows in enumerate(batches):  # made up for this test
        raw = spark.createDataFrame(rows, "topic_partition int, log_offset long, msg_key string, msg_value string, log_time string")
        W.process_batch(state, raw.withColumn("log_time", F.col("log_time").cast("timestamp")), n, 5, 10)
    totals = W.final_corrections(spark, state.base).select(F.date_format("window_start", "HH:mm"), "total_fare", "trips")
    assert sorted(spark_rows(totals)) == [("10:00", 1.0, 1), ("10:20", 6.0, 2), ("10:22", 3.0, 1)]
    assert spark.read.schema(W.WINDOW_SCHEMA).parquet(state.path("corrections", 2)).count() == 0


@pytest.mark.parametrize("delay", [5, 65, 605])
def test_late_events_are_told_without_ordering_all_events(spark, monkeypatch, delay):
    """Only windows are put in order; the events kept are those that the watermark at their arrival lets in."""
    n = F.col("id")  # made up for this test: arrivals two a second, event times up to 20 minutes behind
    behind = F.when(n % 7 == 0, n * 37 % 1200).otherwise(n % 3)
    events = spark.range(6000).select(
        F.timestamp_seconds(1704067200 + F.floor(n / 2)).alias("log_time"), (n % 2).alias("topic_partition"), n.alias("log_offset"),
        F.timestamp_seconds(1704067200 + F.floor(n / 2) - behind).alias("event_ts")).cache()
    marked = L.arrival_watermark(events, W.ARRIVAL_ORDER, "event_ts", delay)
    marked = marked.withColumn("window_end", L.minute_window("event_ts")[1])
    want = sorted(spark_rows(marked.where("watermark is null or window_end > watermark").select("log_offset", "window_end")))
    ordered, buckets = [], L.range_buckets
    monkeypatch.setattr(L, "range_buckets", lambda df, *rest: ordered.append(df.count()) or buckets(df, *rest))
    kept = L.drop_late(events, W.ARRIVAL_ORDER, "event_ts", F.expr(f"make_dt_interval(0, 0, 0, {delay})"))
    assert sorted(spark_rows(kept.select("log_offset", "window_end"))) == want
    assert 0 < len(want) < 6000 and sum(ordered) < 200


def test_typed_events_follow_the_decoding_rules(spark):
    values = ['{"city": "A", "fare": 1.5, "event_ts": "2024-01-01 10:00:00"}', '{"city": "A", "fare": "n/a", "event_ts": "2024-01-01 10:00:00"}',
              '{"city": "A", "fare": 1.5}', '{"city": "A", "fare": 1.5, "event_ts": "2024-01-01 10:00:00"', "{'fare': 1, \"event_ts\": \"2024-01-01 10:00:00\"}",
              '{"fare": 1, "fare": 2, "event_ts": "2024-01-01 10:00:00"}', '{"city": null, "fare": 2, "event_ts": "2024-01-01 10:00:00"}', None]
    log = spark.createDataFrame(list(enumerate(values)), "log_offset long, msg_value string")  # made up, some corrupted on purpose
    typed = L.typed_events(log)
    assert typed.count() == len(values)
    valid = L.decode_events(log)[0].select(*typed.columns)
    assert sorted(spark_rows(typed.where("event_ts is not null"))) == sorted(spark_rows(valid)) and valid.count() == 2


def test_event_times_are_read_by_a_cast_only_when_spelled_in_full(spark):
    texts = ["2024-01-01 10:00:00", "0001-01-01 00:00:00", "1582-10-10 01:02:03", "2024-02-30 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60",
             "2024-01-01", "2024-1-1 1:1:1", "2024-01-01T10:00:00", "2024-01-01 10:00:00 ", "2024-01-01 10:00:00\n", "2024-01-01 10:00:00.5", "10:00:00", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")  # made up, most of them invalid on purpose
    read = rows.select("n", L.parse_utc_seconds(F.col("text")).cast("string").alias("ts"))
    assert sorted(spark_rows(read.where("ts is not null"))) == [(n, texts[n]) for n in range(3)]
    assert "cast(concat(text" in read._jdf.queryExecution().optimizedPlan().toString().lower()


def test_a_kept_batch_has_its_arrival_in_one_column(spark, monkeypatch):
    kept, drop_late = [], L.drop_late
    monkeypatch.setattr(L, "drop_late", lambda events, *rest: kept.append(events.columns) or drop_late(events, *rest))
    raw = spark.createDataFrame([_record(0, "10:00", 1.0), _record(1, "10:20", 2.0)],  # made up for this test
                                "topic_partition int, log_offset long, msg_key string, msg_value string, log_time string")
    state = W.WindowState(spark, work_dir(spark, "windows"))
    W.process_batch(state, raw.withColumn("log_time", F.col("log_time").cast("timestamp")), 0, 5, 0)
    assert kept == [["arrival", "city", "fare", "event_ts"]]
    assert spark_rows(W.read_sink(spark, state.base).select("total_fare", "trips")) == [(1.0, 1)]
