"""Nightly runs that resume from the stored mark."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import nightly
from tidepool.session import work_dir


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = spark_rows(nightly.nightly_mark_runs(spark, root))
    assert_same_rows(got, duck(root, nightly.NIGHTLY_MARK_RUNS_SQL))
    assert len(got) == 17 and all(r[3] - r[5] + r[7] == r[4] for r in got)


def test_runs_resume_and_a_finished_run_changes_nothing(spark):
    # Made-up source rows: 1 is deleted before the second night, 2 changes with an old time, 3 changes, 4 is new without a time.
    schema, state = "id long, fare double, updated_at timestamp", work_dir(spark, "nights")
    day = lambda n: datetime(2024, 1, n)
    first = spark.createDataFrame([(1, 1.0, day(3)), (2, 2.0, day(2)), (3, float("nan"), None)], schema)
    second = spark.createDataFrame([(2, 2.5, day(3)), (3, 3.5, day(4)), (4, 4.0, None)], schema)
    nightly.ingest_after_mark(first, "id", "updated_at", day(5), state)
    nightly.ingest_after_mark(second, "id", "updated_at", day(6), state)
    reports = {tuple(r)[1:2] + tuple(r)[3:8] for r in nightly.run_log(spark, state).collect()}
    assert reports == {(3, 3, 3, 0, 0, 0), (1, 3, 3, 1, 1, 1)}
    held = {r.id: r.fare for r in nightly.loaded_table(spark, state).collect()}
    assert held == {1: 1.0, 2: 2.0, 3: 3.5}
    nightly.ingest_after_mark(first, "id", "updated_at", day(6), state)
    assert {r.id: r.fare for r in nightly.loaded_table(spark, state).collect()} == held
    assert nightly.run_log(spark, state).count() == 2
    with pytest.raises(ValueError):
        nightly.ingest_after_mark(first, "id", "updated_at", day(4), state)
