"""Delimited sources: header-named lookups with a declared schema, and headerless positional
files where a literal ``\\N`` stands for null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_MARKER = "\\N"


def scan_csv_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A lookup file read by header name, in whatever order its columns stand, and typed by ``schema``.

    Columns that the schema doesn't name are left out; one that the file lacks is an error.  A value that
    can't be read as its type is null, and a doubled quote inside a quoted field is a quote.
    """
    named = spark.read.option("header", True).option("escape", '"').csv(path)
    fields = StructType.fromDDL(schema).fields
    missing = [f.name for f in fields if f.name not in named.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return named.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields])


def scan_csv_positional(spark: SparkSession, path: str, columns: Mapping[int, str],
                        types: Mapping[str, str] | None = None) -> DataFrame:
    """Headerless rows read by position: ``columns`` maps 0-based positions to names.

    ``\\N`` reads as null, and a doubled quote inside a quoted field is a quote (the default
    escape would split such a field).  Fields are cast with ``try_cast`` so a bad value
    becomes null rather than failing the job.
    """
    raw = (spark.read.option("header", False).option("nullValue", NULL_MARKER)
           .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    types = dict(types or {})
    picks = []
    for pos, name in sorted(columns.items()):
        col = F.col(f"_c{pos}")
        picks.append((col.try_cast(types[name]) if name in types else col).alias(name))
    return raw.select(*picks)


def nullify_marker(df: DataFrame, marker: str = NULL_MARKER, columns: Sequence[str] | None = None) -> DataFrame:
    """Treat the null marker in string columns of an already-landed table as null."""
    targets = set(columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"])
    return df.select(*[F.when(F.col(c) == marker, F.lit(None)).otherwise(F.col(c)).alias(c)
                       if c in targets else F.col(c) for c in df.columns])
