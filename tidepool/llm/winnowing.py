"""Document fingerprints by winnowing, with Spark expressions only.

The hashes of all runs of GRAM words are cut to the least one in every WINDOW neighbours, so two
texts that share GRAM + WINDOW - 1 words in a row share a fingerprint entry.  An entry is one long:
31 bits of hash above the complement of the position, so that the least entry of a window is the
rightmost among equal hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import table, words_of

GRAM = 4
WINDOW = 5
LOW = 2 ** 32 - 1
# Boundaries in a block of the two-step search for a row's slice.
BLOCK = 64


def word_entries(words: Column) -> Column:
    """Hash and position of each run of GRAM words; a shorter text is one run."""
    runs = F.greatest(F.size(words) - (GRAM - 1), F.lit(1))
    entry = lambda i: (F.shiftleft(F.xxhash64(F.slice(words, i, GRAM)).bitwiseAND(F.lit(2 ** 31 - 1)), 32)
                       + (F.lit(LOW) - i))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(1), runs), entry)).otherwise(F.array().cast("array<bigint>"))


def winnow(entries: Column) -> Column:
    """The least entry of each window of neighbours, each once, in text order."""
    windows = F.greatest(F.size(entries) - (WINDOW - 1), F.lit(1))
    least = F.transform(F.sequence(F.lit(1), windows), lambda i: F.array_min(F.slice(entries, i, WINDOW)))
    return F.when(F.size(entries) > 0, F.array_distinct(least)).otherwise(entries)


def hashes_of(prints: Column) -> Column:
    return F.transform(prints, lambda x: F.shiftright(x, 32).cast("int"))


def positions_of(prints: Column) -> Column:
    """The word position (from 1) at which each entry's run starts."""
    return F.transform(prints, lambda x: F.lit(LOW) - x.bitwiseAND(F.lit(LOW)))


def add_fingerprint(docs: DataFrame, name: str, text: Column) -> DataFrame:
    """``docs`` with two columns, ``name`` (the chosen hashes) and ``name``_at (their positions).

    Null, empty and blank texts have an empty fingerprint; equal texts have equal ones.
    """
    split, runs, chosen = f"{name}_words", f"{name}_runs", f"{name}_chosen"
    return (docs.withColumn(split, words_of(text)).withColumn(runs, word_entries(F.col(split)))
            .withColumn(chosen, winnow(F.col(runs)))
            .withColumns({name: hashes_of(F.col(chosen)), f"{name}_at": positions_of(F.col(chosen))})
            .drop(split, runs, chosen))


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have (0 to 1); 1 if both are empty."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / total)


def as_text(prints: Column) -> Column:
    """The hashes in order as a string of eight hex digits each."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def _slice_of(key: Column, bounds: list[int]) -> Column:
    """Index of the first of ``bounds`` (ascending) that isn't below ``key``, in two short searches."""
    blocks = [bounds[i:i + BLOCK] for i in range(0, len(bounds), BLOCK)]
    below = lambda values: F.size(F.filter(values, lambda x: x < key))
    last = F.array(*(F.lit(b[-1]).cast("long") for b in blocks))
    parts = F.array(*(F.array(*(F.lit(x).cast("long") for x in b)) for b in blocks))
    return F.least(below(last), F.lit(len(blocks) - 1)) * BLOCK + below(F.get(parts, F.least(below(last), F.lit(len(blocks) - 1))))


def with_next(docs: DataFrame, key: str, columns: dict[str, Column], prepare=lambda df: df) -> DataFrame:
    """Add columns of the next row by descending ``key``; the last row is followed by the first.

    The rows go once through a shuffle, into slices of neighbouring keys.  Each slice also gets the
    first row of the slice after it.  ``prepare`` adds columns after the shuffle; ``columns`` maps new
    names to expressions over the next row.  Null keys come last; equal keys follow by text.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("_key", F.coalesce(F.col(key), F.lit(-2 ** 63)))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count + 1)]
    found = keyed.agg(F.percentile_approx("_key", shares, 100 * count), F.max("_key")).first()
    if found[1] is None:
        return prepare(docs.limit(0)).withColumns(columns)
    bounds = sorted({*found[0], found[1]})
    own = _slice_of(F.col("_key"), bounds)
    at = lambda s, guest: F.struct(s.cast("int").alias("slice"), F.lit(guest).alias("guest"))
    # A bound is the first key of its slice, so its row also visits the slice before.
    tops = F.array(*(F.array(*(F.lit(x).cast("long") for x in bounds[i:i + BLOCK])) for i in range(0, len(bounds), BLOCK)))
    placed = keyed.withColumn("_slice", own)
    top = F.get(F.get(tops, F.floor(F.col("_slice") / BLOCK).cast("int")), (F.col("_slice") % BLOCK).cast("int")) == F.col("_key")
    guests = F.when(top, F.array(at(F.col("_slice"), False), at((F.col("_slice") + 1) % len(bounds), True))).otherwise(F.array(at(F.col("_slice"), False)))
    spread = placed.withColumn("_place", F.explode(guests)).withColumn("_slice", F.col("_place.slice"))
    ready = prepare(spread.repartition("_slice"))
    order = Window.partitionBy("_slice").orderBy(F.col("_place.guest"), F.desc("_key"), "text")
    return (ready.withColumns({name: F.lead(value).over(order) for name, value in columns.items()})
            .where("not _place.guest").drop("_key", "_slice", "_place"))


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are.

    The edited copy has its last half replaced by the start of the next document, by descending id;
    it shows how far the fingerprint follows a change.  A single document follows itself.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pairs = with_next(texts, id_col, {"next_text": F.col("text"), "next_print": F.col("print")},
                      lambda rows: add_fingerprint(rows, "print", F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    both = add_fingerprint(pairs.withColumn("edited", edited), "edited_print", F.col("edited"))
    return both.select(
        id_col, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return edited_likeness(table(spark, folder, "documents"))
