"""Rule-based quality filter for documents: a threshold table compiled into one projection.

Everything is a Spark expression over the text, so the filter runs in the scan's own stage
without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import SPACES, let, table, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is was that for with on this be as it you are or at from by have not a "
    "der die das und ist nicht von mit ein eine den im zu für auf dem des sich als auch "
    "la le les de et en un une est que qui dans pour sur pas avec au du "
    "el los las una y del por con para su es no se lo al"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``measure`` lies between ``least`` and ``most``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


THRESHOLDS = (
    Rule("chars_per_word", 2, 20),
    Rule("symbols_per_word", most=0.1),
    Rule("exclamations_per_word", most=0.1),
    Rule("stop_word_share", 0.02),
    Rule("repeated_line_share", most=0.5),
)


def _count(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeat_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``hashes`` is in text order.

    Sorting by hash brings equal windows together; their starts, back in text order, then add
    the words that the previous window hasn't covered.
    """
    def covered(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, i: (F.get(ranked, i - 1)["hash"] == x["hash"])
                        | (F.get(ranked, i + 1)["hash"] == x["hash"]))
        starts = F.sort_array(F.transform(same, lambda x: x["at"]))
        empty = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(starts, empty, lambda done, at: F.struct(
            (done["words"] + at + WINDOW - F.greatest(at, done["end"])).alias("words"),
            (at + WINDOW).alias("end")))["words"]

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(distinct, 0).otherwise(let(ranked, covered)).cast("long")


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and ratios of every whole text.

    Null texts count as empty and measure 0 everywhere.  Repeated windows are compared by a
    64-bit hash of their eight words.
    """
    text = F.col("text")
    split = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumns({
        "words": words_of(text),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")})
    words = F.col("words")
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        id_col, F.size(words).cast("long").alias("n_words"),
        (F.length(text) - _count(text, SPACES)).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
        _count(text, "!").alias("exclamations"), F.size("lines").alias("n_lines"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("stop_words"))
    per_word = lambda name: F.coalesce(F.try_divide(F.col(name), F.col("n_words")), F.lit(0.0))
    return counted.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        _repeat_words(F.col("windows")).alias("n_repeat_words"),
        per_word("word_chars").alias("chars_per_word"),
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("exclamations").alias("exclamations_per_word"),
        per_word("stop_words").alias("stop_word_share"),
        F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)).alias("repeated_line_share"))


def judge_quality(docs: DataFrame, thresholds: tuple[Rule, ...] = THRESHOLDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    A text of fewer than 20 words, or with over 30% of its words in repeated eight-word windows,
    fails at once; the others are kept when they meet every row of the threshold table.  Empty
    and null texts fail.  Each input row gives one output row, repeated rows too.
    """
    measured = measure_quality(docs, id_col, text_col)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passed = F.lit(True)
    for rule in thresholds:
        passed &= F.col(rule.measure).between(rule.least, rule.most)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & passed})


def keep_good(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    judged = judge_quality(rows, id_col="row", **options)
    # A row number holds the filter above the measures; pushed below, it would take them anew for each rule.
    return judged.withColumn("number", F.monotonically_increasing_id()).where("kept and number >= 0").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(table(spark, folder, "documents"))
