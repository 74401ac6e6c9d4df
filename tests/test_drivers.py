"""Type 2 driver dimension, corrections and point-in-time revenue."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.operators import joins as J
from tidepool.operators import scd
from tidepool.plans import drivers as P

CASES = [
    (P.build_driver_dimension, P.DRIVER_SCD2_SQL),
    (P.driver_scd1_correct, P.DRIVER_SCD1_SQL),
    (P.revenue_by_city_as_of, P.REVENUE_BY_CITY_AS_OF_SQL),
    (P.revenue_by_city_current, P.REVENUE_BY_CITY_CURRENT_SQL),
    (P.boundary_inclusive_join, P.BOUNDARY_INCLUSIVE_JOIN_SQL),
    (P.scd2_method_comparison, P.SCD2_METHOD_COMPARISON_SQL),
    (P.check_one_current, P.CHECK_ONE_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))


def test_written_dimension_and_reapply_is_noop(spark, sf001):
    dim = P.driver_scd2_build(spark, sf001)
    from tidepool.sources.tables import Tables
    again = scd.scd2_merge(dim, Tables(spark, sf001).driver_changes, "driver_id", P.TRACKED,
                           "changed_at", P.VALUES).select(*P.DIM_COLUMNS)
    assert_same_rows(spark_rows(again), spark_rows(dim))


def _ts(day, hour=0):
    return datetime(2024, 1, day, hour)


def test_three_driver_fixture(spark):
    # Made-up drivers, phones and trips for the test.
    dim0 = spark.createDataFrame(
        [(1, "Manhattan", "hack", "555-0001", _ts(1)), (2, "Brooklyn", "livery", "555-0002", _ts(1)),
         (3, "Queens", "black-car", "555-0003", _ts(1))],
        "driver_id long, city string, licence_class string, phone string, registered_at timestamp_ntz")
    changes = spark.createDataFrame(
        [(1, "Brooklyn", "hack", "555-0001", _ts(3)), (2, "Brooklyn", "livery", "555-9999", _ts(3)),
         (2, "Brooklyn", "livery", "555-9999", _ts(3))],
        "driver_id long, city string, licence_class string, phone string, changed_at timestamp_ntz")
    initial = scd.initial_versions(dim0, "driver_id", "registered_at", P.VALUES, P.TRACKED)
    dim = scd.scd2_merge(initial, changes, "driver_id", P.TRACKED, "changed_at", P.VALUES)
    rows = {(r.driver_id, r.valid_from): r for r in dim.collect()}
    assert len(rows) == 4
    assert rows[(1, _ts(1))].valid_to == _ts(3) and not rows[(1, _ts(1))].is_current
    assert rows[(1, _ts(3))].city == "Brooklyn" and rows[(1, _ts(3))].is_current
    assert rows[(2, _ts(1))].phone == "555-0002" and rows[(2, _ts(1))].is_current
    facts = spark.createDataFrame(
        [(10, 1, _ts(2, 9), 100.0), (11, 1, _ts(4, 9), 250.0), (12, 2, _ts(2, 10), 40.0),
         (13, 3, _ts(5, 11), 60.0), (14, 1, _ts(3), 5.0)],
        "trip_id long, driver_id long, pickup_ts timestamp_ntz, revenue double")
    pit = J.point_in_time_join(facts.where("trip_id < 14"), dim, "driver_id", "pickup_ts")
    got = {r.city: r.s for r in pit.groupBy("city").agg({"revenue": "sum"}).withColumnRenamed(
        "sum(revenue)", "s").collect()}
    assert got == {"Brooklyn": 290.0, "Manhattan": 100.0, "Queens": 60.0}
    cur = J.current_row_join(facts.where("trip_id < 14"), dim, "driver_id")
    got = {r.city: r.s for r in cur.groupBy("city").agg({"revenue": "sum"}).withColumnRenamed(
        "sum(revenue)", "s").collect()}
    assert got == {"Brooklyn": 390.0, "Queens": 60.0}
    boundary = facts.where("trip_id = 14")
    assert J.point_in_time_join(boundary, dim, "driver_id", "pickup_ts").count() == 1
    assert J.point_in_time_join(boundary, dim, "driver_id", "pickup_ts", inclusive_end=True).count() == 2
