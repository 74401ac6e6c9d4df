"""Operator edge cases on small made-up rows: nulls, repeated keys and refusals."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.operators import incremental as I
from tidepool.operators import joins as J
from tidepool.operators import relational as R


def test_merge_null_overwrites_and_keeps_loaded_at(spark):
    # Made-up target and batch rows.
    target = spark.createDataFrame([(1, 10.0, datetime(2024, 2, 1)), (2, 20.0, datetime(2024, 2, 1))],
                                   "trip_id long, fare double, loaded_at timestamp_ntz")
    batch = spark.createDataFrame([(1, None), (3, 30.0)], "trip_id long, fare double")
    out = {r.trip_id: r for r in I.merge_upsert(target, batch, "trip_id", ["fare"],
                                                {"loaded_at": F.lit(datetime(2024, 2, 2)).cast("timestamp_ntz")})
           .collect()}
    assert out[1].fare is None and out[1].loaded_at == datetime(2024, 2, 1)
    assert out[2].fare == 20.0 and out[3].loaded_at == datetime(2024, 2, 2)


def test_insert_if_absent_inserts_a_repeated_key_once(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    batch = spark.createDataFrame([(1, "x"), (2, "b"), (2, "b"), (3, None)], "k long, v string")
    added = I.insert_if_absent(target, batch, "k").collect()
    assert sorted(r.k for r in added) == [2, 3]


def test_update_and_delete_treat_null_predicate_as_false(spark):
    df = spark.createDataFrame([(1, 132, 5.0), (2, None, 6.0), (3, 7, 7.0)], "id long, zone int, fare double")
    up = I.update_where(df, F.col("zone") == 132, {"fare": F.lit(44.1)})
    assert {r.id: r.fare for r in up.collect()} == {1: 44.1, 2: 6.0, 3: 7.0}
    kept = I.delete_where(df, F.col("zone") != 132)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_latest_per_key_breaks_ties_repeatably(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), (None, 5, "n")],
                               "k string, t int, v string")
    got = {r.k: r.v for r in R.latest_per_key(df, "k", ["t"], ["v"]).collect()}
    assert got == {"a": "z", None: "n"}


def test_broadcast_strategy_shuffles_an_unbounded_side(spark):
    fact = spark.range(10).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "k")
    got = J.join_with_strategy(fact, dim, "k", "broadcast", max_rows=5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, J.join_with_strategy(fact, dim, "k", "merge").collect()))
    assert J.join_with_strategy(fact, dim, "k", "auto", max_rows=5).count() == 10


def test_duplicate_windows_compares_keys_not_lines(spark):
    from tidepool.streaming.windows import duplicate_windows
    # Made-up sink rows: one window and city emitted twice with different totals.
    sink = spark.createDataFrame(
        [(datetime(2024, 1, 1, 8, 0), datetime(2024, 1, 1, 8, 1), "A", 10.0, 1),
         (datetime(2024, 1, 1, 8, 0), datetime(2024, 1, 1, 8, 1), "A", 12.0, 2),
         (datetime(2024, 1, 1, 8, 0), datetime(2024, 1, 1, 8, 1), None, 5.0, 1)],
        "window_start timestamp, window_end timestamp, city string, total_fare double, trips bigint")
    rows = duplicate_windows(sink).collect()
    assert [(r.city, r.copies) for r in rows] == [("A", 2)]


def test_repeated_backfill_leaves_target_unchanged(spark, sf001):
    from tidepool.plans import loads as L
    from tidepool.session import work_dir
    base = work_dir(spark, "t_backfill")
    first, last = datetime(2024, 1, 15, 0), datetime(2024, 1, 15, 5)
    r1 = L.backfill(spark, sf001, first, last, f"{base}/staging", f"{base}/target")
    v1 = sorted(map(tuple, L.merged_trips(spark, f"{base}/target").collect()))
    r2 = L.backfill(spark, sf001, first, last, f"{base}/staging", f"{base}/target")
    assert sorted(map(tuple, r1.collect())) == sorted(map(tuple, r2.collect()))
    assert len(r1.collect()) == 6
    v2 = sorted(map(tuple, L.merged_trips(spark, f"{base}/target").collect()))
    assert v1 == v2 and len(v1) == sum(r.staged_rows for r in r1.collect())
