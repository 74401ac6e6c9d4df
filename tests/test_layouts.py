"""Layouts, inventories, skipping and compaction."""

from __future__ import annotations

import os

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import layouts as P


def test_layouts_answer_alike(spark, sf001):
    assert_same_rows(spark_rows(P.lake_layouts_build(spark, sf001)), duck(sf001, P.LAKE_LAYOUTS_BUILD_SQL))


def test_reconcile_after_compaction(spark, sf001):
    assert_same_rows(spark_rows(P.reconcile_totals(spark, sf001)), duck(sf001, P.RECONCILE_TOTALS_SQL))


def test_file_inventory(spark, sf001):
    rows = {r.table_name: r for r in P.file_inventory(spark, sf001).collect()}
    assert rows["trip_records"].files == 1
    assert rows["trip_records"].rows == duck(sf001, "SELECT count(*) FROM trip_records")[0][0]
    assert rows["trip_records"].total_bytes == os.path.getsize(os.path.join(sf001, "trip_records.parquet"))


def test_skipping_report_prunes(spark, sf001):
    rows = {r.layout: r for r in P.skipping_report(spark, sf001).collect()}
    assert {r.rows_total for r in rows.values()} == {rows["A"].rows_total}
    assert rows["B"].files_read < rows["B"].files_total
    assert rows["C"].rows_read <= rows["B"].rows_read
    assert rows["D"].files_read < rows["D"].files_total


def test_compaction_reduces_files(spark, sf001):
    rows = {r.stage: r for r in P.compact_small_files(spark, sf001).collect()}
    assert rows["after"].files < rows["before"].files
    assert rows["after"].rows == rows["before"].rows


def test_create_table_as_and_series(spark):
    import uuid

    from tidepool.sources.jdbc import create_table_as, generate_series
    nums = generate_series(spark, 801, 1000, "g")
    assert nums.count() == 200 and nums.agg({"g": "max"}).first()[0] == 1000
    name = f"series_{uuid.uuid4().hex[:8]}"
    assert create_table_as(nums, name, empty=True).count() == 0
    assert spark.table(name).columns == ["g"]
