"""The account of the air network's files against DuckDB, and its quarantine."""

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans.air_files import AIR_FILE_AUDIT_SQL, audit_air_files
from tidepool.session import work_dir
from tidepool.sources.csv import nullify_marker
from tidepool.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_row_has_one_outcome(spark, request, folder):
    root, aside = request.getfixturevalue(folder), work_dir(spark, "t_quarantine")
    t = Tables(spark, root)
    got = spark_rows(audit_air_files(*(nullify_marker(x) for x in (t.airports, t.airlines, t.routes)), aside))
    assert len(got) == 9
    assert_same_rows(got, duck(root, AIR_FILE_AUDIT_SQL))
    rejected = {(r.file, r.reason): r["count"] for r in spark.read.parquet(aside).groupBy("file", "reason").count().collect()}
    assert rejected == {(f, o): n for f, o, n in got if o not in ("loaded", "replaced") and n}


def test_empty_files_count_zero(spark, sf0001):
    t = Tables(spark, sf0001)
    got = spark_rows(audit_air_files(t.airports.limit(0), t.airlines.limit(0), t.routes, work_dir(spark, "t_quarantine")))
    assert {(f, o): n for f, o, n in got} == {**{(f, o): 0 for f in ("airports", "airlines") for o in ("loaded", "replaced", "bad_code")},
                                             ("routes", "loaded"): 0, ("routes", "replaced"): 0, ("routes", "unknown_airport"): t.routes.count()}
