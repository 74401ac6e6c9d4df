"""Scores of texts under a byte model of the corpus: context-tree weighting.

Each byte is predicted as eight binary choices from the bytes before it.  Every context of 0 to
DEPTH bytes counts the zeros and ones seen behind it; its Krichevsky-Trofimov estimate is mixed with
those of the longer contexts, by how well each would have coded the corpus.  The score is the
logarithm of a text's probability, and so its code length.

The counts are a table that grows with the corpus, so they are never sent out whole.  Documents are
packed into blocks of bounded size; each block asks for its own distinct words and contexts only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.llm.common import table
from tidepool.session import work_dir

DEPTH = 4
BLOCK_BYTES = 32 << 20
# Bytes of text whose contexts are held at once.
PART_BYTES = 1 << 20
# Neither is ever part of a word: one precedes each text, the other ends it.
START, END = b"\xff", b"\n"
SCORES = "n_tokens long, n_known long, n_bytes long, known_score double, score double"


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (id, train, text) in blocks of neighbouring rows, words in lower case between single spaces."""
    schema = StructType([docs.schema["id"], *StructType.fromDDL("train boolean, text binary, block long").fields])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts, blocks = [], []
            for text in batch.column("text"):
                texts.append(b" ".join(text.as_py().encode("utf-8", "surrogatepass").lower().split()))
                held += len(texts[-1])
                blocks.append(block)
                if held >= block_bytes:
                    block, held = block + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("train"), pa.array(texts, pa.binary()), pa.array(blocks, pa.int64())], schema=arrow)

    return docs.mapInArrow(pack, schema)


def grams_of(texts: list[bytes], depth: int, part_bytes: int = PART_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte of the texts and their ends with its context, the ``depth`` bytes before it, as one number.

    Comes in parts of about ``part_bytes``: the numbers, the places where stretches of one text begin, and
    the index of each stretch's text.
    """
    def pieces():
        for i, text in enumerate(texts):
            whole = START * depth + text + END
            yield from ((i, whole[at:at + part_bytes + depth]) for at in range(0, len(whole) - depth, part_bytes))

    def numbered(part):
        owners, stretches = zip(*part)
        data = np.frombuffer(b"".join(stretches), np.uint8)
        grams = np.zeros(len(data) - depth, np.int64)
        for i in range(depth + 1):
            grams <<= 8
            grams |= data[i:len(grams) + i]
        sizes = np.array([len(x) for x in stretches])
        inside = np.ones(len(data), bool)
        inside[((np.cumsum(sizes) - depth)[:, None] + np.arange(depth)).ravel()] = False
        return grams[inside[:len(grams)]], np.cumsum(sizes - depth) - (sizes - depth), np.array(owners)

    part, held = [], 0
    for piece in pieces():
        part.append(piece)
        held += len(piece[1])
        if held >= part_bytes:
            yield numbered(part)
            part, held = [], 0
    if part:
        yield numbered(part)


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(np.concatenate([v for v, _ in counts]), return_inverse=True)
    return values, np.bincount(place, np.concatenate([n for _, n in counts]), len(values)).astype(np.int64)


def _of_blocks(blocks: DataFrame, part: str, kind: str, count: Callable[[list[bytes], list[bytes]], tuple[pa.Array, pa.Array]]) -> DataFrame:
    """``block``, a ``part`` of its texts and how often the training ones among them have it (``n``).

    ``count`` lists the distinct parts of training and other texts.  A block that two tasks read in halves gives
    the parts of each half.
    """
    schema = StructType.fromDDL(f"block long, {part} {kind}, n long")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send():
            values, n = count(texts[True], texts[False])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(values), block)), pa.array(values, arrow.field(1).type), pa.array(n, pa.int64())], schema=arrow)

        block, texts = None, {True: [], False: []}
        for batch in batches:
            for of, train, text in zip(*(batch.column(c).to_pylist() for c in ("block", "train", "text"))):
                if of != block and block is not None:
                    yield send()
                    texts = {True: [], False: []}
                block = of
                texts[train].append(text)
        if block is not None:
            yield send()

    return blocks.select("block", "train", "text").mapInArrow(run, schema)


def count_words(train: list[bytes]) -> Counter:
    """How often the texts have each word; their ends count as a word."""
    words = Counter({END: len(train)})
    for text in train:
        words.update(text.split())
    return words


def shared_words(blocks: DataFrame) -> DataFrame:
    """For each word of each block its count in all training texts, ``n``, and whether the row is the word's first.

    Most words of a large corpus stand in one block only.  That block knows their count already, so their
    ``word`` is null here.  A word's rows are as many as the blocks that have it, not as its occurrences.
    """
    def count(train: list[bytes], others: list[bytes]):
        words = count_words(train)
        for text in others:
            words.update(dict.fromkeys(text.split(), 0))
        return list(words), list(words.values())

    of_word = Window.partitionBy("word")
    return _of_blocks(blocks, "word", "binary", count).select(
        "block", F.when(F.count("*").over(of_word) > 1, F.col("word")).alias("word"), F.sum("n").over(of_word).alias("n"),
        (F.row_number().over(of_word.orderBy("block")) == 1).alias("first"))


def block_grams(blocks: DataFrame, depth: int) -> DataFrame:
    """The distinct grams of each block with their counts in its training texts."""
    def count(train: list[bytes], others: list[bytes]):
        found = []
        for texts, weight in ((train, 1), (others, 0)):
            for part, _, _ in grams_of(texts, depth):
                values, n = np.unique(part, return_counts=True)
                found.append((values, n * weight))
        values, place = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
        return values, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)

    return _of_blocks(blocks, "gram", "long", count)


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x of 0.5 or more, by Stirling's series from x + 8 on."""
    y, rising = x + 8, x
    for i in range(1, 8):
        rising = rising * (x + i)
    return (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - F.ln(rising)


def _with_estimate(nodes: DataFrame) -> DataFrame:
    """Add ``alone``, the log probability of a node's zeros and ones by its own estimate."""
    return nodes.withColumn("alone", log_gamma(F.col("zeros") + 0.5) + log_gamma(F.col("ones") + 0.5) - log_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi))


def _bits(gram: Column) -> list[Column]:
    """The eight binary choices of a gram's last byte: ``node`` is the bits before it behind a leading 1."""
    byte = gram.bitwiseAND(F.lit(255)).cast("int")
    return [F.struct((F.shiftright(byte, 8 - j) + (1 << j)).alias("node"), F.shiftright(byte, 7 - j).bitwiseAND(F.lit(1)).alias("bit")) for j in range(8)]


def _choices(grams: DataFrame) -> DataFrame:
    return grams.select("*", F.shiftright("gram", 8).alias("context"), F.explode(F.array(*_bits(F.col("gram")))).alias("choice")).select("*", "choice.*")


def _nearest(context: Column, size: int) -> Column:
    return context.bitwiseAND(F.lit(2 ** (8 * size) - 1))


def weigh_contexts(grams: DataFrame, depth: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``cost`` of each of ``grams`` (gram, n): log10 of the last byte's probability behind its context.

    Grams that never occurred (n = 0) get theirs from the shorter contexts.  A node's counts and weight
    come from its children by partial sums.  A node has 256 children at most and a context 255 nodes, so no
    key is hot.  ``stored`` writes a table that is read more than once.
    """
    n = F.col("n")
    level = _choices(grams).groupBy("context", "node").agg(F.sum(n * (1 - F.col("bit"))).alias("zeros"), F.sum(n * F.col("bit")).alias("ones"))
    levels = [stored(_with_estimate(level).withColumns({"weighted": F.col("alone"), "own": F.lit(1.0)}), f"contexts-{depth}")]
    for size in reversed(range(depth)):
        parents = levels[0].groupBy(_nearest(F.col("context"), size).alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("split"))
        gap = F.col("split") - F.col("alone")
        levels.insert(0, stored(_with_estimate(parents).withColumns({
            "weighted": F.greatest("split", "alone") + F.log1p(F.exp(-F.abs(gap))) - math.log(2), "own": 1 / (1 + F.exp(gap))}), f"contexts-{size}"))
    one, rest = F.lit(0.0), F.lit(1.0)
    for size, level in enumerate(levels):
        nodes = level.select("context", "node", "own", ((F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)).alias("estimate"))
        if size:
            above = mixed.select(F.col("context").alias("_context"), F.col("node").alias("_node"), "one", "rest")
            nodes = nodes.join(above, (_nearest(F.col("context"), size - 1) == F.col("_context")) & (F.col("node") == F.col("_node")))
            one, rest = F.col("one"), F.col("rest")
        mixed = nodes.select("context", "node", (one + rest * F.col("own") * F.col("estimate")).alias("one"), (rest * (1 - F.col("own"))).alias("rest"))
    chances = mixed.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("node", "one"))).alias("ones"))
    chance = lambda c: F.when(c["bit"] == 1, F.element_at("ones", c["node"])).otherwise(1 - F.element_at("ones", c["node"]))
    cost = sum((F.log10(chance(c)) for c in _bits(F.col("gram"))), F.lit(0.0))
    return grams.select("gram", F.shiftright("gram", 8).alias("context")).join(chances, "context").select("gram", cost.alias("cost"))


def score_texts(docs: DataFrame, train: Column, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts for which ``train`` holds.

    A-Z are lower-cased and words stand between ASCII white space; each text closes with an end, which counts
    as a token.  ``score`` is the context tree's, ``bits_per_byte`` its code length; ``base_score`` comes from
    smoothed word counts alone, of which ``n_known`` tokens have any and ``train_tokens`` is the sum.  Null,
    empty and blank texts have an end only.  Without training texts all choices are even.  Each row gives one row.
    """
    if not 0 <= depth <= 6:
        raise ValueError("a context and the byte behind it have 7 bytes at most")
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "context-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = stored(pack_blocks(rows, block_bytes), "blocks")
    words, grams = stored(shared_words(blocks), "words"), stored(block_grams(blocks, depth), "grams")
    n_all, n_distinct = words.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    costs = weigh_contexts(grams.groupBy("gram").agg(F.sum("n").alias("n")), depth, stored)
    known = words.where("word is not null").select("block", "word", F.lit(None).cast("long").alias("gram"), F.col("n").cast("double").alias("value"))
    priced = grams.select("block", "gram").join(costs, "gram").select("block", F.lit(None).cast("binary").alias("word"), "gram", F.col("cost").alias("value"))
    schema = StructType([blocks.schema["id"], *StructType.fromDDL(SCORES).fields])
    arrow = to_arrow_schema(schema)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        of_words, of_grams = (answers.filter(answers.column(c).is_valid()) for c in ("word", "gram"))
        lines = texts.column("text").to_pylist()
        often = count_words([line for line, train in zip(lines, texts.column("train").to_pylist()) if train])
        often = {**often, **dict(zip(of_words.column("word").to_pylist(), of_words.column("value").to_pylist()))}
        order = np.argsort(of_grams.column("gram").to_numpy())
        gram, cost = of_grams.column("gram").to_numpy()[order], of_grams.column("value").to_numpy()[order]
        n_tokens, n_known, known_score = [], [], []
        for line in lines:
            seen = np.array([often.get(word, 0) for word in (END, *line.split())])
            n_tokens.append(len(seen))
            n_known.append(np.count_nonzero(seen))
            known_score.append(np.log10(seen + 1).sum())
        total = np.zeros(len(lines))
        for part, starts, owners in grams_of(lines, depth):
            np.add.at(total, owners, np.add.reduceat(cost[np.searchsorted(gram, part)], starts))
        made = [texts.column("id"), n_tokens, n_known, [len(x) + 1 for x in lines], known_score, total]
        return pa.table([x if isinstance(x, pa.ChunkedArray) else pa.array(x, f.type) for x, f in zip(made, arrow)], schema=arrow)

    scored = blocks.groupBy("block").cogroup(known.union(priced).groupBy("block")).applyInArrow(score, schema)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("known_score") - F.col("n_tokens") * math.log10(n_all + n_distinct + 1)).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, so that its score shows what the model has learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    scored = score_texts(table(spark, folder, "documents"), ~held_out(F.col("doc_id")))
    return scored.withColumn("held_out", held_out(F.col("doc_id"))).select("doc_id", "held_out", *scored.columns[1:])
