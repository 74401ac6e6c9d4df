"""Keyed-log jobs against DuckDB."""

from __future__ import annotations

import functools

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import feed as P

CASES = [
    (P.decode_keyed_events, P.DECODE_KEYED_EVENTS_SQL),
    (P.latest_feed_value_per_trip, P.LATEST_FEED_VALUE_PER_TRIP_SQL),
    (P.compact_feed_log, P.COMPACT_FEED_LOG_SQL),
    (P.replay_from_offsets, P.REPLAY_FROM_OFFSETS_SQL),
    (P.feed_partition_balance, P.PARTITION_BALANCE_SQL),
    (P.encode_keyed_events, P.ENCODE_KEYED_EVENTS_SQL),
    (P.window_completeness, P.WINDOW_COMPLETENESS_SQL),
    (P.late_event_report, P.LATE_EVENT_REPORT_SQL),
    (P.closed_window_totals, P.CITY_FARE_WINDOWS_SQL),
    (functools.partial(P.closed_window_totals, allowed_lateness_minutes=10), P.WINDOW_CORRECTIONS_SQL),
]
IDS = ["decode", "latest", "compact", "replay", "balance", "encode", "completeness", "late",
       "windows", "corrections"]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck(sf001, sql)
    if job is P.encode_keyed_events:
        import json
        got = [(n, line.split(":", 1)[0], json.loads(line.split(":", 1)[1])) for n, line in got]
        want = [(n, line.split(":", 1)[0], json.loads(line.split(":", 1)[1])) for n, line in want]
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[7:9], ids=IDS[:4] + IDS[7:9])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))


def test_late_events_exist_and_corrections_only_grow(spark, sf001):
    late = P.late_event_report(spark, sf001).count()
    assert late > 0
    base = {(r.window_start, r.city): r.trips for r in P.closed_window_totals(spark, sf001).collect()}
    corr = {(r.window_start, r.city): r.trips
            for r in P.closed_window_totals(spark, sf001, allowed_lateness_minutes=10).collect()}
    assert all(corr[k] >= v for k, v in base.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gaps_between_stream_and_recount_are_explained(spark, request, folder):
    root = request.getfixturevalue(folder)
    totals = P.closed_window_totals(spark, root)
    rows = P.reconcile_stream(spark, root, totals).collect()
    assert_same_rows([tuple(r) for r in rows], duck(root, P.STREAM_BATCH_RECONCILE_SQL))
    assert all(r.stream_trips + r.late_trips + r.open_trips == r.batch_trips + r.repeated_trips for r in rows)
    assert sum(r.late_trips for r in rows) > 0 and sum(r.repeated_trips for r in rows) > 0


def test_a_window_that_the_stream_lost_breaks_the_sum(spark, sf0001):
    totals = P.closed_window_totals(spark, sf0001)
    lost = totals.orderBy("window_start", "city").limit(1)
    rows = P.reconcile_stream(spark, sf0001, totals.join(lost, ["window_start", "city"], "left_anti")).collect()
    assert sum(r.stream_trips + r.late_trips + r.open_trips != r.batch_trips + r.repeated_trips for r in rows) == 1
