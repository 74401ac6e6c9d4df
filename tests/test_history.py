"""Table history: daily versions, as-of reads, restore and expiry."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.operators import history as H
from tidepool.plans import history as P

CASES = [
    (P.micro_batch_versions, P.MICRO_BATCH_VERSIONS_SQL),
    (P.read_as_of_version, P.READ_AS_OF_VERSION_SQL),
    (P.restore_version, P.RESTORE_VERSION_SQL),
    (P.expire_history, P.EXPIRE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck(sf001, sql))


def test_short_retention_needs_override(spark, sf001):
    with pytest.raises(ValueError):
        P.expire_history(spark, sf001, override=False)


def test_expired_version_cannot_be_restored(spark):
    log = spark.createDataFrame([(33, datetime(2024, 2, 1, 0, 33), "restore")], H.LOG_SCHEMA)
    with pytest.raises(ValueError, match="expired"):
        H.check_restorable(log, 31)
    with pytest.raises(ValueError, match="unknown"):
        H.check_restorable(log, 34)


def test_micro_batch_fixture(spark):
    # 500 batches of 100 ids each, as in the small-files drill.
    from pyspark.sql import functions as F
    rows = spark.range(100, 50100).select(
        F.col("id").alias("trip_id"), (100 + F.col("id") % 60).alias("pu_zone_id"),
        (10 + (F.col("id") % 40) * 1.5).alias("fare"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.floor(F.col("id") / 100) % 28).cast("int")).alias("dt"),
        F.floor(F.col("id") / 100).cast("int").alias("batch"))
    events = H.tag_events(rows.drop("batch"), F.floor(F.col("trip_id") / 100), H.ADD)
    state = H.state_as_of(events, "trip_id", 500)
    got = state.agg(F.count(F.lit(1)), F.sum("fare")).first()
    assert got[0] == 50000 and got[1] == 1962500.0
    after = H.state_as_of(events.unionByName(H.removal_events(state, F.col("dt") == F.lit("2024-01-05").cast("date"), 501)),
                          "trip_id", 501)
    assert after.count() == 48200
