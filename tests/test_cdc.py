"""Change capture jobs against DuckDB, plus replay and idempotence properties."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.operators import cdc
from tidepool.plans import cdc as P

CASES = [
    (P.cdc_to_bronze, P.CDC_TO_BRONZE_SQL),
    (P.cdc_apply_silver, P.CDC_APPLY_SILVER_SQL),
    (P.check_orphans, P.CHECK_ORPHANS_SQL),
    (P.changes_between_snapshots, P.CHANGES_BETWEEN_SNAPSHOTS_SQL),
    (P.high_water_mark_ingest, P.HIGH_WATER_MARK_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))


def test_batches_in_any_order_give_the_same_state(spark, sf001):
    from tidepool.sources.tables import Tables
    changes = Tables(spark, sf001).trip_changes
    whole = cdc.latest_events(changes, "trip_id")
    late = changes.where("position % 3 = 0")
    early = changes.where("position % 3 <> 0")
    state = cdc.latest_events(late, "trip_id")
    state = cdc.merge_state(state, early, "trip_id")
    state = cdc.merge_state(state, late, "trip_id")  # a replayed batch changes nothing
    assert_same_rows(spark_rows(state), spark_rows(whole))


def test_small_fixture(spark):
    # Made-up change events for the test: 200 snapshot rows, one update, one delete sent twice.
    img = "struct<trip_id:bigint,pu_zone_id:int,fare:double,status:string,updated_at:timestamp>"
    rows = [(i, "r", None, (i, 100 + i % 60, 10.0 + i % 40, "complete", None), None) for i in range(801, 1001)]
    rows.append((2000, "u", (812, 112, 22.0, "complete", None), (812, 112, 44.1, "complete", None), None))
    rows.append((2001, "d", (813, 113, 23.0, "complete", None), None, None))
    rows.append((2001, "d", (813, 113, 23.0, "complete", None), None, None))
    df = spark.createDataFrame(rows, f"position long, op string, before {img}, after {img}, source_ts timestamp")
    assert cdc.cdc_to_bronze(df, "trip_id").count() == 202
    silver = cdc.apply_changes(df, "trip_id", P.IMAGE_FIELDS)
    got = {r.trip_id: r.fare for r in silver.collect()}
    assert len(got) == 199 and 813 not in got and got[812] == 44.1
