"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as looped output.

Short periods are scanned directly: words are compared with those ``lag`` places on.  Longer periods
are found by minimizers, scale by scale.  At scale k every block of k words gets a hash, and the least
hash of each k neighbouring blocks marks its place.  Within a run of period 2k or more the marks
repeat at the period's distance, so the distances between equal marks are the only lags to scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidepool.llm.common import map_texts

LEAST_WORDS = 12
# Blocks of the finest scale; periods under twice as many words are scanned directly.
FINEST = 4
# Equal marks closer together than this many in a scale's reach: all its lags are scanned instead.
DENSE = 16
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd; spreads numbers over 64 bits

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return (x ^ (x >> np.uint64(29))) * MIX


def _over_windows(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return x


def _stretches(ids: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``ids`` with period ``lag`` that is long enough for a run."""
    same, least = ids[lag:] == ids[:-lag], max(lag, LEAST_WORDS - lag)
    if np.count_nonzero(same) < least:
        return
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    for at in np.flatnonzero(edges[1::2] - edges[::2] >= least):
        yield int(edges[2 * at]), int(edges[2 * at + 1]) + lag


def _marked_lags(blocks: np.ndarray, k: int) -> Iterator[int]:
    """Distances from 2k to under 4k between equal minimizers, those of all runs with such periods included."""
    least = _over_windows(np.minimum, blocks, k)
    if not len(least):
        return
    edge = np.zeros(k - 1, np.uint64)
    places = np.flatnonzero(_over_windows(np.maximum, np.concatenate([edge, least, edge]), k) == blocks)
    order = np.argsort(blocks[places], kind="stable")
    places, marks, found = places[order], blocks[places][order], set()
    for step in range(1, len(places)):
        away = places[step:] - places[:-step]
        near = away[(marks[step:] == marks[:-step]) & (away < 4 * k)]
        if not len(near):
            break
        if step > DENSE:
            found = range(2 * k, 4 * k)
            break
        found.update(near[near >= 2 * k].tolist())
    yield from sorted(found)


def _pieces(n: int, runs: dict[tuple[int, int], int], k: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Parts of the text that can hold new runs of periods from 2k to under 4k, and the runs cut out.

    Two runs of periods p and q share under p + q words, so a new run reaches into a long one from one
    side only, and not at all where too few words stand beside it.
    """
    pieces, cut, at = [], [], 0
    for (start, end), period in sorted(runs.items()):
        reach = min(4 * k, n // 2 + 1) + period
        left = start + (reach if start >= 2 * k - period else 0)
        right = end - (reach if n - end >= 2 * k - period else 0)
        if end - start >= reach and right > max(left, at):
            pieces.append((at, max(left, at)))
            cut.append((start, end))
            at = right
    return [*pieces, (at, n)], cut


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``words``, by start, then period.

    A run is a stretch of LEAST_WORDS or more, and of two periods or more, that can't be extended on
    either side without breaking its period.
    """
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32)
    n, runs, k = len(ids), {}, FINEST
    if len(numbers) == n:
        return []
    for lag in range(1, min(2 * FINEST, n // 2 + 1)):
        for stretch in _stretches(ids, lag):
            runs.setdefault(stretch, lag)
    blocks, width = _mixed(ids.astype(np.uint64) + np.uint64(1)), 1
    while 4 * k <= n:
        while width < k:
            blocks = _mixed(blocks[:-width] * MIX + blocks[width:])
            width *= 2
        ranked = np.sort(blocks)
        if not (ranked[1:] == ranked[:-1]).any():  # no block of k words occurs twice, so no longer one does
            break
        pieces, cut = _pieces(n, runs, k)
        found = {}
        for a, b in pieces:
            for lag in _marked_lags(blocks[a:max(a, b - k + 1)], k):
                for start, end in _stretches(ids[a:b], lag):
                    # What lies within a run of a shorter period has that period too.
                    if not any(x <= a + start and a + end <= y for x, y in cut):
                        found.setdefault((a + start, a + end), lag)
        runs = found | runs
        k *= 2
    return sorted(((start, end - start, period) for (start, end), period in runs.items()), key=lambda x: (x[0], x[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run repeats: each run keeps its first period, unless another drops it."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, int)
    start, length, period = np.array(runs).T
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``runs`` of each whole text (start, length, period, in words) and the ``collapsed`` text.

    Words stand between ASCII white space; the collapsed text joins those left by single spaces.  Null,
    empty and blank texts have no runs and collapse to an empty text.  Each row gives one row, repeated rows too.
    """
    def start():
        def collapse(text: str) -> tuple[list[dict], str]:
            words = text.encode("utf-8", "surrogatepass").split()
            runs = find_runs(words)
            kept = b" ".join(without_repeats(words, runs)).decode("utf-8", "surrogatepass")
            return [dict(zip(("start", "length", "period"), run)) for run in runs], kept

        return collapse

    return map_texts(docs, start, [StructField("runs", RUNS), StructField("collapsed", StringType())], id_col, text_col)


def longest_run(runs: Column) -> Column:
    """The run of greatest length, the first of them, and of these the one of least period; null without runs."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)


def run_digest(runs: Column) -> Column:
    """SHA-256 of all runs, each as ``start,length,period`` on a line of its own."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return F.sha2(F.array_join(F.transform(runs, line), ""), 256)
