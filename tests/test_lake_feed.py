"""The feed landed batch by batch, with repeated sends and replayed batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.operators import logs as L
from tidepool.plans import feed
from tidepool.session import work_dir
from tidepool.sources.tables import Tables
from tidepool.streaming import lake


@pytest.mark.parametrize("folder,cuts", [("sf001", ["2024-01-10", "2024-01-20"]), ("odd", ["2024-01-15"])])
def test_batches_replays_and_repeats_land_each_event_once(spark, request, folder, cuts):
    root = request.getfixturevalue(folder)
    base, log = work_dir(spark, "lake"), Tables(spark, root).trip_feed
    part = F.lit(0)
    for cut in cuts:
        part = part + (F.col("log_time") >= F.lit(cut).cast("timestamp")).cast("int")
    for n in range(len(cuts) + 1):
        lake.land_batch(log.where(part == n), base)
        if n < 2:
            lake.land_batch(log.where(part == n), base)
    assert_same_rows(spark_rows(lake.landed_events(spark, base)), duck(root, feed.FEED_TO_LAKE_SQL))
    bad = L.decode_events(log)[1].select("topic_partition", "log_offset", "raw_value").distinct()
    assert_same_rows(spark_rows(lake.quarantined(spark, base)), spark_rows(bad))


def test_an_empty_batch_adds_nothing(spark, sf0001):
    base, log = work_dir(spark, "lake"), Tables(spark, sf0001).trip_feed
    lake.land_batch(log, base)
    before = lake.landed_events(spark, base).count()
    lake.land_batch(log.limit(0), base)
    assert lake.landed_events(spark, base).count() == before > 0


def test_a_batch_over_many_days_leaves_few_files(spark):
    """In a stream's session, where adaptive plans are off, too."""
    base = work_dir(spark, "lake")
    day = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 20).cast("int")), "yyyy-MM-dd 10:00:00")
    log = spark.range(0, 800, 1, 8).select(  # made up for this test
        F.lit(0).alias("topic_partition"), F.col("id").alias("log_offset"), F.concat(F.lit("trip-"), "id").alias("msg_key"),
        F.to_json(F.struct(F.lit("Northgate").alias("city"), F.lit(1.5).alias("fare"), day.alias("event_ts"))).alias("msg_value"),
        day.cast("timestamp").alias("log_time"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lake.land_batch(log, base)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    events = spark.read.schema(lake.EVENTS).parquet(f"{base}/events")
    assert events.count() == 800
    assert len(events.inputFiles()) == 20
