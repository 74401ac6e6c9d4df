"""Near-duplicate groups of documents by SimHash fingerprints and vantage-point trees.

Fingerprints a few bits apart are found exactly.  Two 64-bit values at most 3 bits apart have
a half (32 bits) with at most one differing bit.  For each half, the top of a vantage-point tree
places a fingerprint by its Hamming distances to a vantage point, measured on eight slices of
four bits: by the triangle inequality, values one bit apart lie in the same shard or in shards
whose distance differs by one in one slice.  Each fingerprint therefore joins its own shard and
visits the neighbouring ones, and a tree within each shard finds the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidepool.llm.common import map_texts, table
from tidepool.llm.links import components

SEED = 42
SLICES = 8
SLICE_BITS = 4
VANTAGE = 0x5BD1E995
LEAF_CELLS = 1 << 20


def simhash(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number; 0 without words.

    A-Z are lower-cased, repeated shingles count each time, and a text with fewer words than a
    shingle is one shingle.  A bit is set when over half the shingles' hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each document and its ``fingerprint`` as a signed long."""
    def start():
        return lambda text: (int(np.uint64(simhash(text, shingle_words)).astype(np.int64)),)

    return map_texts(docs, start, [StructField("fingerprint", LongType())], id_col, text_col)


def _leaf(own: np.ndarray, others: np.ndarray, most_bits: int) -> Iterator[np.ndarray]:
    """Links that connect all fingerprints of a small node, not all its pairs."""
    both = np.concatenate([own, others])
    near = np.bitwise_count(both[:, None] ^ own[None, :]) <= most_bits
    if np.count_nonzero(near) == len(own):
        return
    root, last = np.arange(len(both)), None
    while last is None or not np.array_equal(root, last):
        last = root
        of_own = np.where(near, root[:, None], len(both)).min(axis=0)
        root = np.minimum(root, np.where(near, of_own[None, :], len(both)).min(axis=1))
    linked = np.flatnonzero(root != np.arange(len(both)))
    yield np.stack([both[linked], both[root[linked]]])


def near_links(own: np.ndarray, others: np.ndarray, most_bits: int) -> Iterator[np.ndarray]:
    """Connect fingerprints at most ``most_bits`` apart, within ``own`` and from it to ``others``.

    A node splits at the median distance to its first fingerprint.  The outer branch is also asked
    for those of the inner one whose distance lets the triangle inequality reach across.
    """
    if not len(own):
        return
    if len(own) * (len(own) + len(others)) <= LEAF_CELLS:
        yield from _leaf(own, others, most_bits)
        return
    away, away_others = np.bitwise_count(own ^ own[0]).astype(int), np.bitwise_count(others ^ own[0]).astype(int)
    middle = int(np.median(away))
    inner = away <= middle
    if inner.all():
        inner = away < middle
        middle -= 1
    if not inner.any():  # all equally far from the first: compare in blocks
        step = max(1, LEAF_CELLS // (2 * (len(own) + len(others))))
        for at in range(0, len(own), step):
            rest = np.concatenate([own[at + step:], others])
            for back in range(0, max(1, len(rest)), LEAF_CELLS // step):
                yield from _leaf(own[at:at + step], rest[back:back + LEAF_CELLS // step], most_bits)
        return
    across = own[inner & (away > middle - most_bits)]
    yield from near_links(own[inner], others[away_others <= middle + most_bits], most_bits)
    yield from near_links(own[~inner], np.concatenate([across, others[away_others > middle - most_bits]]), most_bits)


def _shards(prints: DataFrame) -> DataFrame:
    """``shard``, ``fingerprint`` and whether it is a ``guest``, for both halves of each value.

    Visits go to the shard one step farther only, so that two shards meet once.
    """
    def places(half: int):
        bits = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseXOR(F.lit(VANTAGE))
        slices = [F.bit_count(F.shiftrightunsigned(bits, SLICE_BITS * i).bitwiseAND(F.lit(2 ** SLICE_BITS - 1))) for i in range(SLICES)]
        steps = [F.lit((SLICE_BITS + 1) ** i).cast("long") for i in range(SLICES)]
        own = sum((d * s for d, s in zip(slices, steps)), F.lit(half * (SLICE_BITS + 1) ** SLICES).cast("long"))
        place = lambda shard, guest: F.struct(shard.alias("shard"), F.lit(guest).alias("guest"))
        visits = [F.when(d < SLICE_BITS, place(own + s, True)) for d, s in zip(slices, steps)]
        return [place(own, False), *visits]

    spread = prints.select("fingerprint", F.explode(F.array_compact(F.array(*places(0), *places(1)))).alias("place"))
    return spread.select("place.shard", "place.guest", "fingerprint")


def fingerprint_links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints reachable in steps of ``most_bits`` or less."""
    if most_bits > 3:
        raise ValueError("halves one bit apart find pairs of 3 bits at most")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows):
            shard, guest, value = rows
            cuts = np.flatnonzero(np.diff(shard)) + 1
            for g, v in zip(np.split(guest, cuts), np.split(value, cuts)):
                if len(v) > 1 and not g.all():
                    yield from near_links(v[~g], v[g], most_bits)

        def send(found):
            if found:
                a, b = np.concatenate(found, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            new[2] = new[2].view(np.uint64)
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last shard may go on
            yield from send(list(links([x[:whole] for x in held])))
            held = [x[whole:] for x in held]
        if held is not None:
            yield from send(list(links(held)))

    spread = _shards(prints.select("fingerprint").distinct())
    return spread.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents are linked when their fingerprints differ in ``most_bits`` bits at most;
    ``component_id`` is the smallest id that links reach, the document's own included.  Null, empty
    and blank texts have fingerprint 0 and are linked like any other.  Copies meet as one
    fingerprint, so a large group of them costs no more than one.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    least = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    roots = components(fingerprint_links(least, most_bits))
    rooted = least.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select(F.col("fingerprint").alias("of"), "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("of")).select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all its columns as they were.

    The smallest id stays; rows that share an id are told apart by their text.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    groups = near_duplicate_groups(keyed.select("key", F.col(f"row.{text_col}").alias("text")), shingle_words, most_bits, "key", "text")
    first = groups.where("key = component_id").select("key").distinct()
    return keyed.join(first, "key").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of three-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"))
