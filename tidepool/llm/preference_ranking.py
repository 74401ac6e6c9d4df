"""Document quality by Bradley-Terry ranking.

A good document is preferred to a bad one with a probability that depends on the difference of
their scores.  Scores are linear in a few features of the text, so the weights come from a logistic
regression on feature differences of preference pairs.  Of all documents, those under the score
quantile that matches the share of bad labels are rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import SPACES, table, words_of
from tidepool.llm.quality_rules import STOP_WORDS, SYMBOLS

# Labelled documents that the ranking learns from, and pairs for each of the bad ones.
TRAINING_DOCUMENTS = 10_000
PAIRS = 8
ACCEPTED = 0.7
# The quantile over all documents is off by at most one in this many.
QUANTILE_ACCURACY = 100_000


def features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``words`` and ``x``, an array of text features between 0 and 1.

    Shares of symbols, exclamation marks and capitals, of words equal to the one before, of distinct
    and of frequent words, and the length.  Roots let a little noise weigh more than its share.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, n = F.col("words"), F.greatest(F.size("words"), F.lit(1))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    share = lambda value: F.least(F.lit(1.0), value / n)
    repeats = F.size(F.filter(words, lambda w, i: F.get(words, i - 1) == w))
    stops = F.size(F.filter(words, lambda w: w.isin(STOP_WORDS)))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    noise = (share(without(SYMBOLS)), share(without("!")), share(repeats), F.least(F.lit(1.0), capitals / F.greatest(F.length(F.translate(text, SPACES, "")), F.lit(1))))
    x = F.array(*noise, *map(F.sqrt, noise), share(F.size(F.array_distinct(words))), share(stops), F.least(F.lit(1.0), F.log1p(n) / 12))
    return docs.withColumn("words", words_of(text)).withColumn("x", x)


@dataclass(frozen=True)
class Ranking:
    """Feature weights, and the share of bad ones among the labelled documents."""

    weights: tuple[float, ...]
    bad_share: float

    def raw(self, x: Column) -> Column:
        return sum((x[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))


def learn_ranking(labelled: DataFrame, pairs: int = PAIRS) -> Ranking:
    """Learn from ``labelled`` (x, label 0 or 1), a sample that a single task can hold.

    Each bad document meets ``pairs`` good ones in turn.  Without both labels nothing is preferred,
    and all documents score ACCEPTED.
    """
    turn = Window.partitionBy("label").orderBy(F.xxhash64("x"), "x")
    numbered = labelled.withColumn("turn", F.row_number().over(turn) - 1).checkpoint()
    good, bad = (numbered.where(F.col("label") == k) for k in (1, 0))
    n_good, n_bad = good.count(), bad.count()
    width = len((labelled.first() or {"x": []})["x"])
    if not n_good or not n_bad:
        return Ranking((0.0,) * width, 0.0)
    met = bad.select(F.col("x").alias("worse"), F.explode(F.sequence(F.lit(0), F.lit(pairs - 1))).alias("k"), "turn").select("worse", ((F.col("turn") * pairs + F.col("k")) % n_good).alias("meets"), "k")
    differences = met.join(good, F.col("meets") == F.col("turn")).select(
        F.zip_with("x", "worse", lambda a, b: a - b).alias("gain"), (F.col("k") % 2).cast("double").alias("label"))
    signed = differences.select("label", *(F.when(F.col("label") == 1, F.col("gain")[i]).otherwise(-F.col("gain")[i]).alias(f"d{i}") for i in range(width)))
    rows = VectorAssembler(inputCols=[f"d{i}" for i in range(width)], outputCol="features").transform(signed)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(rows.select("features", "label"))
    return Ranking(tuple(float(w) for w in fitted.coefficients), n_bad / (n_good + n_bad))


def rank_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """A ``score`` (0 to 1) and ``predicted`` (1 if accepted) for each document, from its text only.

    The weights are learnt from up to ``rows`` of ``labels``; the cut is taken over all documents, and
    scores ACCEPTED.  Null labels don't count.  Null and empty texts are scored
    like any other.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("known"), F.col(label_col).alias("label")).distinct()
    sample = known.orderBy(F.xxhash64("known"), "label").limit(rows)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    ranking = learn_ranking(features(texts.join(F.broadcast(sample), F.col(id_col) == F.col("known"))).select("x", "label"))
    raw = features(texts).select(id_col, ranking.raw(F.col("x")).alias("raw")).checkpoint()
    cut, spread = raw.agg(F.percentile_approx("raw", F.lit(ranking.bad_share), F.lit(QUANTILE_ACCURACY)), F.stddev_pop("raw")).first()
    score = 1 / (1 + F.exp(((cut or 0.0) - F.col("raw")) / (spread or 1.0) - math.log(ACCEPTED / (1 - ACCEPTED))))
    return raw.select(id_col, score.alias("score")).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy with."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    ranked = rank_documents(table(spark, folder, "documents"), labels)
    return ranked.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
