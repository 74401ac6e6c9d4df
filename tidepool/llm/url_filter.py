"""URL filter: host and path rules, and boosted trees for the URLs that no rule fits.

The trees learn from labelled URLs what blocked ones look like.  Where no labels are at hand, words
of unwanted trades in the host give them.  All steps are DataFrame operations and Spark's own tree
learner.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import let, table


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, for paths that start with the rule's path."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)
# Words in host names of adult, gambling and spam sites, which label URLs to learn from.
UNWANTED = ("ads", "adult", "bets", "casino", "gambling", "loans", "lottery", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")
FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "suffix_blocked")
# Labelled URLs that the trees learn from; suffix statistics use all of them.
TRAINING_ROWS = 10_000
# Strength of the average block share in a suffix's own.
PRIOR_ROWS = 10
FOLDS = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def first_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def add_lexical_features(urls: DataFrame) -> DataFrame:
    """Features of ``url``, ``host`` and ``path``, with the suffix and the site that they belong to."""
    url = F.coalesce(F.col("url"), F.lit(""))
    without = lambda text, characters: F.length(text) - F.length(F.translate(text, characters, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when((c == "") | (share(c) <= 0), 0.0).otherwise(let(share(c), lambda p: p * F.log2(p))))
    suffix = F.substring_index("host", ".", -1)
    return urls.withColumns({
        "length": F.length(url), "depth": without(F.col("path"), "/"),
        "digit_share": F.coalesce(F.try_divide(without(url, string.digits), F.length(url)), F.lit(0.0)),
        "entropy": entropy, "parameters": without(url, "?&"),
        "suffix": suffix, "site": F.substring_index("host", ".", -3)})


def _add_suffix_share(urls: DataFrame, average: float) -> DataFrame:
    """Add ``suffix_blocked``, the blocked share of labelled URLs with the same suffix on other sites.

    Sites are dealt into FOLDS, and each URL takes the share of the folds that its site isn't in.  All URLs of a
    fold so have the same share, and none gives its own label away.  Few URLs draw the share to the average.
    """
    fold = F.pmod(F.xxhash64("site"), F.lit(FOLDS))
    elsewhere = lambda value: F.array(*(F.sum(F.when(fold != k, value).otherwise(0)) for k in range(FOLDS)))
    suffixes = urls.where("label is not null").groupBy(F.col("suffix").alias("_suffix")).agg(elsewhere(F.col("label")).alias("_bad"), elsewhere(F.lit(1)).alias("_all"))
    of = lambda name: F.coalesce(F.get(name, fold.cast("int")), F.lit(0))
    share = (of("_bad") + PRIOR_ROWS * average) / (of("_all") + PRIOR_ROWS)
    return urls.join(suffixes, F.col("suffix") == F.col("_suffix"), "left").select(*urls.columns, share.alias("suffix_blocked"))


def blocked_probability(urls: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``urls`` with ``blocked``, the probability that a URL is to be blocked.

    ``urls`` has ``url``, ``host``, ``path`` and ``label`` (1 blocked, 0 allowed, null unknown).  The
    trees learn from up to ``rows`` distinct labelled URLs, and see neither their labels nor their hosts' words.
    Without both labels, the probability is the share of blocked URLs among the labelled, 0 if there are none.
    """
    featured = add_lexical_features(urls).checkpoint()
    average = featured.agg(F.avg("label")).first()[0] or 0.0
    featured = _add_suffix_share(featured, average)
    if not 0 < average < 1:
        return featured.withColumn("blocked", F.lit(average))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = (featured.where("label is not null").select("url", F.col("label").cast("double").alias("label"), *FEATURES).distinct()
              .orderBy(F.xxhash64("url"), "url", "label").limit(rows))
    learnt = assembler.transform(sample).select("features", "label").repartition(4)
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=42, cacheNodeIds=False).fit(learnt)
    return trees.transform(assembler.transform(featured)).withColumn("blocked", vector_to_array("probability")[1])


def labelled_by_host(host: Column) -> Column:
    """1 for hosts with a word of UNWANTED, 0 for others, null without a host."""
    words = F.split(host, "[^a-z]+")
    return F.when(host != "", F.arrays_overlap(words, F.array(*map(F.lit, UNWANTED))).cast("int"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict for each URL; null URLs have an empty host and are judged too."""
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host, "path": path})
    ruled = urls.withColumn("ruled", first_rule(rules, F.col("host"), F.col("path")))
    judged = blocked_probability(ruled.withColumn("label", labelled_by_host(F.col("host"))))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")).alias("verdict"), "blocked")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(table(spark, folder, "pages"))
