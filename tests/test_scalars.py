"""Scalar function families against DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import scalars as P

CASES = [(P.scalar_string, P.SCALAR_STRING_SQL), (P.scalar_hash, P.SCALAR_HASH_SQL),
         (P.scalar_datetime, P.SCALAR_DATETIME_SQL), (P.scalar_math, P.SCALAR_MATH_SQL),
         (P.scalar_cast, P.SCALAR_CAST_SQL), (P.scalar_conditional, P.SCALAR_CONDITIONAL_SQL),
         (P.scalar_array, P.SCALAR_ARRAY_SQL), (P.scalar_json, P.SCALAR_JSON_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf0001)), duck(sf0001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))
