"""Merges and corrections that leave the files of untouched days alone."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import cdc, corrections, loads
from tidepool.session import work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import Tables


def files(path):
    """Data files below a table's local folder with their times, by partition."""
    local = Path(path.removeprefix("file:"))
    held = {}
    for f in local.glob("*/*.parquet"):
        held.setdefault(f.parent.name, set()).add((f.name, f.stat().st_mtime_ns))
    return held


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_day_corrections(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(corrections.lake_day_corrections(spark, root)), duck(root, corrections.LAKE_DAY_CORRECTIONS_SQL))
    lake = work_dir(spark, "t_lake")
    sinks.write_partitioned(loads.lake_trips(spark, root), lake, ["dt"])
    before = files(lake)
    first = corrections.lake_day_corrections(spark, root, lake).collect()
    after = files(lake)
    changed = {f"dt={r.dt}" for r in first if r.rewritten}
    assert changed and {p for p in before if before[p] != after.get(p)} == changed
    again = corrections.lake_day_corrections(spark, root, lake).collect()
    assert not any(r.rewritten for r in again) and files(lake) == after
    assert {r.dt: r.rows_after for r in first if r.rows_after} == {r.dt: r.rows_before for r in again}


def test_a_day_whose_trips_are_all_deleted_is_emptied(spark, sf0001):
    lake = work_dir(spark, "t_emptied")
    trips = loads.lake_trips(spark, sf0001)
    sinks.write_partitioned(trips.where("dt in (date '2024-01-16', date '2024-01-20')"), lake, ["dt"])
    image = "struct<trip_id:bigint,pu_zone_id:int,fare:double,status:string,updated_at:timestamp>"
    gone = trips.where("dt = date '2024-01-16'").selectExpr("trip_id as position", "'d' as op", f"cast(named_struct('trip_id', trip_id, 'pu_zone_id', 1, 'fare', 1d, 'status', '', 'updated_at', null) as {image}) as before",
                                                           f"cast(null as {image}) as after")
    report = {r.dt: r for r in corrections.correct_days(spark, lake, gone, corrections.REOPENED).collect()}
    emptied = report[date(2024, 1, 16)]
    assert (emptied.rows_after, emptied.fare_after, emptied.rewritten) == (0, None, True) and not report[date(2024, 1, 20)].rewritten
    assert {r.dt for r in spark.read.parquet(lake).select("dt").distinct().collect()} == {date(2024, 1, 20)}


def test_merging_an_hour_leaves_other_days_alone(spark, sf001):
    base = work_dir(spark, "t_merge")
    loads.backfill(spark, sf001, datetime(2024, 1, 14, 0), datetime(2024, 1, 16, 23), f"{base}/staging", f"{base}/target")
    before, rows = files(f"{base}/target"), loads.merged_trips(spark, f"{base}/target").count()
    moved = loads.merged_trips(spark, f"{base}/target").where("pickup_ts < '2024-01-14 01:00:00'").limit(1).first()
    hour = datetime(2024, 1, 15, 8)
    # One trip of the day before comes back with a pickup in this hour.
    batch = spark.createDataFrame([(hour, moved.trip_id, hour, 1, moved.fare_amount), (hour, -1, hour, 1, moved.fare_amount)],
                                  "interval_start timestamp_ntz, trip_id bigint, pickup_ts timestamp_ntz, pu_zone_id int, fare_amount decimal(10,2)")
    loads.merge_load(spark, batch, f"{base}/target", hour)
    after = files(f"{base}/target")
    assert {p for p in before if before[p] != after[p]} == {"pickup_date=2024-01-14", "pickup_date=2024-01-15"}
    merged = loads.merged_trips(spark, f"{base}/target")
    assert merged.count() == rows + 1 and merged.where(merged.trip_id == moved.trip_id).first().pickup_ts == hour


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_history(spark, request, folder):
    root = request.getfixturevalue(folder)
    history = cdc.trip_change_history(spark, root)
    assert_same_rows(spark_rows(history), duck(root, cdc.TRIP_CHANGE_HISTORY_SQL))
    now = history.where("valid_to is null").selectExpr("trip_id", "pu_zone_id", "cast(fare as decimal(10,2)) as fare", "status", "updated_at")
    assert_same_rows(spark_rows(now), spark_rows(cdc.cdc_apply_silver(spark, root)))
    shuffled = cdc.cdc.change_history(Tables(spark, root).trip_changes.repartition(5, "source_ts"), "trip_id", cdc.IMAGE_FIELDS)
    assert shuffled.exceptAll(history).isEmpty()
