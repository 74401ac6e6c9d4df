"""Loads, logs and windows that are run again, on ties, null keys and large numbers; rows are made up."""

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.operators import relational as R
from tidepool.plans import cdc, loads
from tidepool.session import work_dir
from tidepool.sources import sinks
from tidepool.streaming import windows


def test_bronze_table_takes_each_position_once(spark, sf0001):
    path = work_dir(spark, "bronze_again")
    first = cdc.cdc_to_bronze(spark, sf0001, path).count()
    assert cdc.cdc_to_bronze(spark, sf0001, path).count() == first > 0


def test_backfill_of_a_range_without_trips(spark, sf0001):
    base = work_dir(spark, "empty_backfill")
    report = loads.backfill(spark, sf0001, datetime(1990, 1, 1, 0, 30), datetime(1990, 1, 1, 2, 30), f"{base}/staging", f"{base}/out")
    assert [r.staged_rows for r in report.collect()] == [0, 0, 0]


def test_event_keys_stay_distinct_past_the_padding(spark):
    rows = spark.range(1, 13).withColumn("city", F.lit("x"))
    lines = [r.line.split(":")[0] for r in L.encode_events(rows, ["id"], {"city": F.col("city")}, width=1).collect()]
    assert sorted(lines) == sorted(f"trip-{n}" for n in range(1, 13))


def test_a_fare_that_is_no_number_is_quarantined(spark):
    event = '{"trip_id": "t", "city": "c", "fare": %s, "event_ts": "2024-01-15 08:00:00"}'
    log = spark.createDataFrame([(1, event % "7.5"), (2, event % '"NaN"'), (3, event % '"n/a"')], "log_offset long, msg_value string")
    valid, bad = L.decode_events(log)
    assert [r.log_offset for r in valid.collect()] == [1] and sorted(r.log_offset for r in bad.collect()) == [2, 3]


def test_neighbours_across_ranges_keep_null_keys(spark):
    rows = spark.createDataFrame([(None if i % 3 == 0 else i % 3, i) for i in range(60)], "k int, t int")
    plain = {tuple(r) for r in rows.withColumn("after", F.lead("t").over(Window.partitionBy("k").orderBy("t"))).collect()}
    assert {tuple(r) for r in R.lead_in_key(rows, "k", ["t"], "t", "after").collect()} == plain
    assert {tuple(r) for r in R.lead_in_key(rows, "k", ["t"], "t", "after", buckets=7).collect()} == plain and len(plain) == 60


def test_windows_without_a_city_are_corrected(spark):
    def batch(offset, *events):
        value = '{"trip_id": "t", "city": %s, "fare": %s, "event_ts": "2024-01-15 %s"}'
        return spark.createDataFrame([(0, offset + i, "k", value % e, datetime(2024, 1, 15, 9)) for i, e in enumerate(events)],
                                     "topic_partition int, log_offset long, msg_key string, msg_value string, log_time timestamp")

    base = work_dir(spark, "null_city")
    state = windows.WindowState(spark, base)
    windows.process_batch(state, batch(0, ("null", 10, "08:00:10"), ('"A"', 1, "08:00:20"), ('"A"', 1, "08:02:00")), 0, 5, 10)
    windows.process_batch(state, batch(5, ("null", 5, "08:00:30"), ('"A"', 2, "08:00:40")), 1, 5, 10)
    got = {r.city: r.total_fare for r in windows.final_corrections(spark, base).collect()}
    assert got == {None: 15.0, "A": 3.0}


def test_a_large_partition_value_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 400_000, 1, 12).select(F.when(F.col("id") % 10 == 0, 1).otherwise(2).alias("zone"), F.xxhash64("id").alias("v"))
        sinks.write_partitioned(rows, str(tmp_path / "t"), ["zone"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t" / "zone=2").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400_000
