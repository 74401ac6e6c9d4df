"""Pieces that several corpus operators share: table access, words, and per-text Arrow jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
ROWS_AT_ONCE = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words between ASCII white space, as an array; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def count_words(text: Column) -> Column:
    """How many words a text has; a gap at either end adds no word."""
    core = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(core == "", 0).otherwise(F.size(F.split(core, GAP))).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to an expression that reads it many times."""
    return F.transform(F.array(value), use)[0]


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], fields: list[StructField],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row for each document: its id and what a Python function makes of its text.

    ``start`` runs once in each task and returns the function, so that it can hold models and
    caches.  Only the id and the text are read; further columns of ``docs`` don't matter.  Null
    texts count as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([StructField(id_col, rows.schema["id"].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = zip(*(work(text.as_py()) for text in part.column(1)))
                columns = [pa.array(x, f.type) for x, f in zip(made, list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema=arrow)

    return rows.mapInArrow(run, schema)
