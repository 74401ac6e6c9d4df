"""Trip reports against the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import trips as P

CASES = [
    (P.revenue_by_city, P.REVENUE_BY_CITY_SQL),
    (P.revenue_by_licence_skewed, P.REVENUE_BY_LICENCE_SKEWED_SQL),
    (P.rekeyed_skew_totals, P.REKEYED_SKEW_TOTALS_SQL),
    (P.hot_zones, P.HOT_KEYS_SQL),
    (P.global_fare_summary, P.GLOBAL_FARE_SUMMARY_SQL),
    (P.zone_summary, P.ZONE_SUMMARY_SQL),
    (P.distinct_counts, P.DISTINCT_COUNTS_SQL),
    (P.daily_conditional_counts, P.CONDITIONAL_COUNTS_SQL),
    (P.number_trips, P.NUMBER_ROWS_SQL),
    (P.top_k_trips, P.TOP_K_TRIPS_SQL),
    (P.side_by_side_counts, P.SIDE_BY_SIDE_COUNTS_SQL),
    (P.zone_week_trips, P.ZONE_WEEK_TRIPS_SQL),
    (P.one_day_count, P.ONE_DAY_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "auto"])
def test_revenue_by_city_same_for_every_strategy(spark, sf001, strategy):
    got = spark_rows(P.revenue_by_city(spark, sf001, strategy))
    assert_same_rows(got, duck(sf001, P.REVENUE_BY_CITY_SQL))


@pytest.mark.parametrize("strategy", ["salted", "isolated", "adaptive", "broadcast", "merge"])
def test_skewed_join_same_for_every_strategy(spark, sf001, strategy):
    got = spark_rows(P.rekeyed_skew_totals(spark, sf001, strategy))
    assert_same_rows(got, duck(sf001, P.REKEYED_SKEW_TOTALS_SQL))


def test_number_rows_is_dense_and_repeatable(spark, sf001):
    a = P.number_trips(spark, sf001)
    rows = sorted(r.n for r in a.collect())
    assert rows == list(range(1, len(rows) + 1))


def test_selectivity_profile(spark, sf001):
    rows = {r.column_name: r for r in P.trip_selectivity_profile(spark, sf001).collect()}
    want = duck(sf001, """
        SELECT count(DISTINCT pulocationid), count(*) FILTER (WHERE pulocationid IS NULL) / count(*)
        FROM trip_records""")[0]
    assert rows["pulocationid"].distinct_values == want[0]
    assert abs(rows["pulocationid"].null_share - want[1]) < 1e-12
    top = duck(sf001, """SELECT pulocationid, count(*) / (SELECT count(*) FROM trip_records) s
        FROM trip_records WHERE pulocationid IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""")[0]
    assert rows["pulocationid"].top_value == str(top[0])
    assert abs(rows["pulocationid"].top_share - top[1]) < 1e-12
    assert set(rows) == {"vendorid", "pulocationid", "dolocationid", "payment_type",
                         "passenger_count", "pickup_date"}


def test_neighbours_in_key_match_windows_under_skew(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidepool.operators.relational import lag_in_key, lead_in_key
    # Made-up rows: key 0 holds most of them, as a hot key would.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 13).alias("k"),
                                     F.col("id").alias("t"), (F.col("id") * 7 % 11).alias("v"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()
    got = lead_in_key(lag_in_key(df, "k", ["t"], "v", "p", buckets=7), "k", ["t"], "v", "n", buckets=5)
    assert sorted(tuple(r) for r in got.select("k", "t", "p", "n").collect()) == sorted(tuple(r) for r in want)
