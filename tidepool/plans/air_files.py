"""Loading the air network's text files with an account of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import joins as J


def _account(rows: DataFrame, file: str, rejected: str, keys: list[str]) -> DataFrame:
    """Three rows: how many rows of a file were loaded, replaced by another of their key, and rejected."""
    groups = rows.groupBy("_bad", *keys).agg(F.count(F.lit(1)).alias("n"))
    good = ~F.col("_bad")
    outcomes = {"loaded": F.count_if(good), "replaced": F.sum(F.when(good, F.col("n") - 1)), rejected: F.sum(F.when(F.col("_bad"), F.col("n")))}
    one = groups.agg(F.array(*(F.struct(F.lit(name).alias("outcome"), F.coalesce(n, F.lit(0)).alias("row_count")) for name, n in outcomes.items())).alias("o"))
    return one.select(F.lit(file).alias("file"), F.explode("o").alias("o")).select("file", "o.*")


def audit_air_files(airports: DataFrame, airlines: DataFrame, routes: DataFrame, quarantine: str) -> DataFrame:
    """One outcome for every row of the three files, as counts by file and outcome, nine in all.

    Airports need a code of 3 characters and airlines one of 2, else they are rejected; of rows that share a
    code the one with the largest id is loaded and replaces the others.  Routes need two loaded airports; one
    is loaded for each pair of airports and airline.  Rejected rows go to ``quarantine`` with file and reason.
    """
    coded = lambda rows, size: rows.withColumn("_bad", ~F.coalesce(F.length("iata") == size, F.lit(False)))
    airports, airlines = coded(airports, 3), coded(airlines, 2)
    codes = airports.where("not _bad").select("iata").distinct()
    for end in ("src", "dst"):
        routes = J.lookup_join(routes, codes.select(F.col("iata").alias(end), F.lit(True).alias(f"_{end}")), end, "left")
    flown = routes.withColumn("_bad", F.col("_src").isNull() | F.col("_dst").isNull()).drop("_src", "_dst")
    files = (("airports", airports, "bad_code", ["iata"]), ("airlines", airlines, "bad_code", ["iata"]), ("routes", flown, "unknown_airport", ["src", "dst", "airline"]))
    counts = None
    for file, rows, reason, keys in files:
        aside = rows.where("_bad").drop("_bad")
        (aside.select(F.lit(file).alias("file"), F.lit(reason).alias("reason"), F.to_json(F.struct("*")).alias("row"))
         .write.mode("append").parquet(quarantine))
        part = _account(rows, file, reason, keys)
        counts = part if counts is None else counts.union(part)
    return counts


AIR_FILE_AUDIT_SQL = """
WITH a AS (SELECT CASE WHEN length(iata) = 3 AND iata <> '\\N' THEN iata END AS k FROM airports),
l AS (SELECT CASE WHEN length(iata) = 2 AND iata <> '\\N' THEN iata END AS k FROM airlines),
r AS (SELECT nullif(airline, '\\N') AS airline, src, dst, coalesce(src IN (SELECT k FROM a WHERE k IS NOT NULL), false)
             AND coalesce(dst IN (SELECT k FROM a WHERE k IS NOT NULL), false) AS ok FROM routes),
n AS (SELECT 'airports' AS file, 'bad_code' AS reason, count(*) AS total, count(k) AS good, count(DISTINCT k) AS loaded FROM a
      UNION ALL SELECT 'airlines', 'bad_code', count(*), count(k), count(DISTINCT k) FROM l
      UNION ALL SELECT 'routes', 'unknown_airport', count(*), count(*) FILTER (ok), (SELECT count(*) FROM (SELECT DISTINCT src, dst, airline FROM r WHERE ok)) FROM r)
SELECT file, 'loaded' AS outcome, loaded AS row_count FROM n UNION ALL SELECT file, 'replaced', good - loaded FROM n
UNION ALL SELECT file, reason, total - good FROM n
"""
