"""Loads and quality checks against DuckDB, plus re-run and interval properties."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import loads as P
from tidepool.plans import quality as Q

CASES = [
    (P.normalize_month_trips, P.NORMALIZE_MONTH_TRIPS_SQL),
    (P.bulk_load_trips, P.BULK_LOAD_TRIPS_SQL),
    (P.update_delete_rows, P.UPDATE_DELETE_ROWS_SQL),
    (P.hourly_interval_extract, P.HOURLY_INTERVAL_EXTRACT_SQL),
    (P.hourly_append_load, P.HOURLY_APPEND_LOAD_SQL),
    (P.hourly_merge_load, P.HOURLY_MERGE_LOAD_SQL),
    (P.backfill_hours, P.BACKFILL_HOURS_SQL),
    (Q.check_unique_key, Q.CHECK_UNIQUE_KEY_SQL),
    (Q.check_required_columns, Q.CHECK_REQUIRED_COLUMNS_SQL),
    (Q.unmatched_references, Q.UNMATCHED_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))


def test_hourly_run_report(spark, sf001):
    rows = P.trips_hourly_run(spark, sf001).orderBy("run").collect()
    first, second, third = rows
    assert second.merge_rows == first.merge_rows == first.staged_rows
    assert second.append_rows == 2 * first.append_rows
    assert third.merge_rows == first.merge_rows + third.staged_rows
    assert all(r.unique_check == "PASS" for r in rows)


def test_zero_width_interval_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        P.staged_interval(spark, sf001, datetime(2024, 1, 15, 8), datetime(2024, 1, 15, 8))


def test_merge_rejects_duplicate_source_keys(spark):
    from tidepool.operators import incremental as I
    batch = spark.createDataFrame([(1, 1.0), (1, 2.0)], "trip_id long, fare double")
    with pytest.raises(ValueError):
        I.merge_upsert(None, batch, "trip_id", ["fare"])


def test_empty_interval_replaces_staging(spark, sf001):
    from tidepool.session import work_dir
    staging = work_dir(spark, "t_staging")
    start, end = datetime(2024, 1, 15, 8), datetime(2024, 1, 15, 9)
    assert P.extract_interval(spark, sf001, staging, start, end) > 0
    # A source with no rows in the interval must leave the partition empty.
    empty_root = sf001.replace("sf0.01", "sf0.001")
    n = P.extract_interval(spark, empty_root, staging, datetime(2030, 1, 1), datetime(2030, 1, 1, 1))
    assert n == 0
