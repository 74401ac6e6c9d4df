"""Delimited files, keys, sorts and limits over small made-up rows; marks and partitionings that are kept."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators import graph as G
from tidepool.operators import relational as R
from tidepool.plans import cdc
from tidepool.session import work_dir
from tidepool.sources import csv


def test_header_file_is_typed_by_its_schema(spark, tmp_path):
    (tmp_path / "zones.csv").write_text('zone_id,name\n1,"Mott Haven, Port Morris"\n2,\n')
    rows = csv.scan_csv_header(spark, str(tmp_path / "zones.csv"), "zone_id int, name string").collect()
    assert [tuple(r) for r in rows] == [(1, "Mott Haven, Port Morris"), (2, None)]


def test_header_file_is_read_by_name(spark, tmp_path):
    (tmp_path / "zones.csv").write_text('name,extra,zone_id\n"The ""Old"" Field, North",x,7\nQueens,y,no number\n')
    path = str(tmp_path / "zones.csv")
    rows = csv.scan_csv_header(spark, path, "zone_id int, name string").collect()
    assert [tuple(r) for r in rows] == [(7, 'The "Old" Field, North'), (None, "Queens")]
    with pytest.raises(ValueError, match="borough"):
        csv.scan_csv_header(spark, path, "zone_id int, borough string")


def test_positional_file_with_null_marker_and_doubled_quotes(spark, tmp_path):
    (tmp_path / "airports.dat").write_text('1,"The ""Old"" Field",\\N,x\nfew,"Plain",ABC,y\n')
    rows = csv.scan_csv_positional(spark, str(tmp_path / "airports.dat"), {0: "id", 1: "name", 2: "iata"}, {"id": "int"}).collect()
    assert [tuple(r) for r in rows] == [(1, 'The "Old" Field', None), (None, "Plain", "ABC")]


def test_sort_and_limit(spark):
    rows = spark.createDataFrame([(2, "a"), (None, "b"), (1, "a"), (2, "c")], "k int, v string")
    ordered = R.sort_rows(rows, [F.col("k").desc_nulls_first(), F.col("v").asc()])
    assert [tuple(r) for r in ordered.collect()] == [(None, "b"), (2, "a"), (2, "c"), (1, "a")]
    assert [tuple(r) for r in R.limit_rows(ordered, 2).collect()] == [(None, "b"), (2, "a")]
    assert R.limit_rows(rows, 9).count() == 4 and R.distinct_rows(rows, ["v"]).count() == 3


def test_buckets_and_surrogate_ids(spark):
    rows = spark.range(0, 8000, 1, 5).withColumn("half", F.col("id") % 4000)
    buckets = R.hash_bucket(rows, ["half"], 8)
    sizes = [r["count"] for r in buckets.groupBy("bucket").count().collect()]
    assert len(sizes) == 8 and min(sizes) > 800
    assert buckets.groupBy("half").agg(F.count_distinct("bucket").alias("n")).where("n > 1").isEmpty()
    assert R.surrogate_id(rows).select("row_id").distinct().count() == 8000


def test_a_seeded_share_of_rows_moves_to_one_key(spark):
    rows = spark.range(20_000).withColumn("zone", F.lit(1))
    moved = lambda seed: {r.id for r in R.rekey_fraction(rows, "zone", 132, 0.3, seed, "id").where("zone = 132").collect()}
    first = moved(7)
    assert abs(len(first) - 6000) < 400 and moved(7) == first != moved(8)


def test_ingest_goes_on_from_the_stored_mark(spark, sf0001):
    first, second = work_dir(spark, "mark"), work_dir(spark, "mark")
    loaded = {tuple(r) for r in cdc.high_water_mark_ingest(spark, sf0001, state=first).collect()}
    again = {tuple(r) for r in cdc.high_water_mark_ingest(spark, sf0001, mark="1990-01-01 00:00:00", state=second, previous=first).collect()}
    mark = lambda folder: spark.read.parquet(f"{folder}/mark").first()
    assert again == loaded and mark(first) == mark(second)


def test_a_checkpoint_in_place_spares_its_side_of_a_join(spark):
    edges = G.cut_in_place(spark.range(1000).select((F.col("id") % 50).alias("src"), "id").repartition(8, "src"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = edges.join(spark.range(50).withColumnRenamed("id", "src"), "src")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
