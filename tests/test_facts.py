"""Trip facts: the as-of join against a plain search, and whole jobs against DuckDB."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.operators.joins import as_of_join
from tidepool.plans import facts
from tidepool.sources.tables import Tables

START = datetime(2024, 1, 1)


def test_as_of_join_keeps_every_fact(spark):
    pick = random.Random(5)
    at = lambda: START + timedelta(hours=pick.randrange(60))
    # Key 0 holds most facts; keys 7 and None have no versions.
    trips = [(i, pick.choice([0, 0, 0, 0, 1, 2, 7, None]), at()) for i in range(500)] + [(9, 0, START)] * 2
    versions = [(k, START + timedelta(hours=h), f"v{k}-{h}" if h % 9 else None, START + timedelta(hours=h + 12) if h % 4 == 0 else None)
                for k in (0, 1, 2, None) for h in (0, 3, 4, 18, 24, 40)]
    want = []
    for i, k, t in trips:
        held = max((v for v in versions if v[0] == k is not None and v[1] <= t), key=lambda v: v[1], default=None)
        want.append((i, k, t, *((held[2], held[1]) if held and not (held[3] and held[3] <= t) else (None, None))))
    fact = spark.createDataFrame(trips, "id int, k int, t timestamp_ntz").repartition(4)
    dim = spark.createDataFrame(versions, "k int, since timestamp_ntz, name string, until timestamp_ntz")
    assert_same_rows(spark_rows(as_of_join(fact, dim, "k", "t", "since", ["name", "since"], "until")), want)
    alone = spark_rows(as_of_join(fact, dim.limit(0), "k", "t", "since", ["name"]))
    assert len(alone) == len(trips) and {r[-1] for r in alone} == {None}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(facts.gold_trip_fact, facts.GOLD_TRIP_FACT_SQL), (facts.closed_week_check, facts.CLOSED_WEEK_CHECK_SQL)], ids=["gold", "weeks"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    rows = spark_rows(job(spark, root))
    assert_same_rows(rows, duck(root, sql))
    if job is facts.closed_week_check:
        assert {r[-1] for r in rows if r[1] == "point_in_time"} == {"unchanged"}


def test_drill_fact_repeats_in_any_order(spark, sf001):
    t = Tables(spark, sf001)
    zones = t.taxi_zones.toDF("LocationID", "Borough", "Zone", "service_zone")
    first = facts.city_trips(t.trip_records, zones)
    again = facts.city_trips(t.trip_records.repartition(7, "total_amount"), zones)
    drivers = lambda df: sorted(map(tuple, df.select("trip_id", "driver_id", "skewed_driver_id").collect()))
    rows = drivers(first)
    assert rows == drivers(again)
    moved = [s == 0 for _, d, s in rows if d > 0]
    assert abs(sum(moved) / len(moved) - 0.6) < 2 / len(moved) ** 0.5
    assert first.select("row_id").distinct().count() == len(rows) == duck(sf001, """
        SELECT count(*) FROM trip_records JOIN taxi_zones ON pulocationid = zone_id
        WHERE total_amount BETWEEN 0 AND 500 AND borough NOT IN ('Unknown', 'N/A')""")[0][0]
    pairs = t.trip_records.select("trip_id", "pulocationid", F.minute("tpep_pickup_datetime").alias("m")).join(first, "trip_id")
    assert pairs.groupBy("driver_id").agg(F.count_distinct("pulocationid", "m").alias("n")).agg(F.max("n")).first()[0] <= 20
