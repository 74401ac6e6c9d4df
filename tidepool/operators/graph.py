"""Property-graph operators on vertex and edge DataFrames.

Traversals are joins: a frontier of vertices joins the edge table on its source, and
``left_anti`` joins drop what was already visited.  Iterative algorithms (breadth-first
and cheapest paths, PageRank, community moves) checkpoint their state each round so the
lineage stays short and a lost executor recomputes one round, not the whole history.
Paths are strings of vertex codes joined by ``-``; with fixed-width codes comparing two
such strings of equal hop count is comparing their code sequences.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_dir, work_dir


# Rounds of an iterative job between two checkpoints.
CHECKPOINT_EVERY = 5
# Community moves made at once: one in ``HALF`` at first, one in ``LEAST_SHARE`` before only independent ones are.
HALF, LEAST_SHARE = 2, 4


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored(df: DataFrame) -> DataFrame:
    """Materialise a round's state as a table of its own.

    A checkpoint keeps the size estimate of the plan behind it, which the joins of each round multiply;
    over many rounds that estimate fills the driver's memory.  A table is as large as its files.
    """
    path = work_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_codes(rows: DataFrame, code: str, length: int, order_by: str, columns: list[str]) -> DataFrame:
    """One vertex per valid code (exactly ``length`` characters, not the ``\\N`` marker); the
    row with the greatest ``order_by`` wins."""
    valid = rows.where((F.length(code) == length) & (F.col(code) != F.lit("\\N")))
    latest = valid.groupBy(code).agg(F.max(F.struct(F.col(order_by), *[F.col(c) for c in columns])).alias("_w"))
    return latest.select(code, *[F.col(f"_w.{c}").alias(c) for c in columns])


def load_edges(rows: DataFrame, vertices: DataFrame, src: str, dst: str, keys: list[str],
               order_by: Column, values: list[str]) -> DataFrame:
    """Edges whose endpoints are both vertices, one per ``keys``; ``values`` come from the
    last row by ``order_by``."""
    ids = vertices.select(F.col("iata").alias("_v"))
    both = (rows.join(ids.withColumnRenamed("_v", src), src, "left_semi")
            .join(ids.withColumnRenamed("_v", dst), dst, "left_semi"))
    latest = both.withColumn("_ord", order_by).groupBy(*keys).agg(
        F.max(F.struct("_ord", *values)).alias("_w"))
    return latest.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def neighbours(edges: DataFrame, origin: str) -> DataFrame:
    """Distinct direct destinations of ``origin``."""
    return edges.where(F.col("src") == origin).select(F.col("dst").alias("v")).distinct()


def two_hop_pairs(edges: DataFrame, origin: str, with_label: str | None = None) -> DataFrame:
    """``(mid, dst)`` (and the label of both legs when asked) of two-leg journeys from ``origin``.

    The first legs are few (one origin), so they are broadcast into the join with the
    second legs instead of shuffling the edge table.
    """
    cols = ["src", "dst"] + ([with_label] if with_label else [])
    first = edges.where(F.col("src") == origin).select(F.col("dst").alias("mid"),
                                                     *([F.col(with_label).alias("_l1")] if with_label else []))
    first = first.distinct()
    second = edges.select(*cols).withColumnRenamed("src", "mid")
    joined = second.join(F.broadcast(first), "mid")
    if with_label:
        joined = joined.withColumn("same_label", F.col("_l1") == F.col(with_label))
    return joined


def shortest_paths(edges: DataFrame, source: str, max_hops: int) -> DataFrame:
    """Breadth-first search from ``source``: per reached vertex its hop count and the
    smallest path string among fewest-hop paths (the source itself at 0 hops)."""
    spark = edges.sparkSession
    pairs = _cut(edges.select("src", "dst").distinct())
    visited = spark.createDataFrame([(source, 0, source)], "v string, hops int, path string")
    frontier = visited
    for hop in range(1, max_hops + 1):
        step = (frontier.join(pairs, frontier.v == pairs.src)
                .select(F.col("dst").alias("v"), F.concat("path", F.lit("-"), "dst").alias("path"))
                .join(visited.select("v"), "v", "left_anti")
                .groupBy("v").agg(F.min("path").alias("path"))
                .select("v", F.lit(hop).alias("hops"), "path"))
        frontier = _cut(step)
        if frontier.isEmpty():
            break
        # A union of materialised frontiers: cheap to re-read, so it needs no checkpoint.
        visited = visited.unionByName(frontier)
    return visited


def cheapest_paths(edges: DataFrame, source: str, weight: Column) -> DataFrame:
    """Cheapest paths from ``source`` by iterative relaxation.

    State per vertex is the least ``(cost, hops, path)``: ties in cost go to fewer hops,
    then to the smaller path string, which also settles zero-cost cycles.  Parallel edges
    count at their cheapest.  Only vertices improved in the last round relax their edges.
    Negative weights are refused.
    """
    spark = edges.sparkSession
    w = _cut(edges.select("src", "dst", weight.cast("double").alias("w"))
             .groupBy("src", "dst").agg(F.min("w").alias("w")))
    if w.where(F.col("w") < 0).limit(1).count():
        raise ValueError("negative edge weight")
    best = spark.createDataFrame([(source, 0.0, 0, source)], "v string, cost double, hops int, path string")
    changed = best
    while True:
        cand = (changed.join(w, changed.v == w.src)
                .select(F.col("dst").alias("v"),
                        F.struct((F.col("cost") + F.col("w")).alias("cost"), (F.col("hops") + 1).alias("hops"),
                                 F.concat("path", F.lit("-"), "dst").alias("path")).alias("s"))
                .groupBy("v").agg(F.min("s").alias("s")))
        old = best.select("v", F.struct("cost", "hops", "path").alias("o"))
        improved = (cand.join(old, "v", "left")
                    .where(F.col("o").isNull() | (F.col("s") < F.col("o")))
                    .select("v", "s.cost", "s.hops", "s.path"))
        changed = _cut(improved)
        if changed.isEmpty():
            break
        # ``best`` feeds both the comparison and the update, so it is materialised every
        # round to keep the plan from re-deriving earlier rounds.
        best = _cut(best.join(changed.select("v"), "v", "left_anti").unionByName(changed))
    return best


def cut_in_place(df: DataFrame) -> DataFrame:
    """A checkpoint that keeps the rows' hash partitioning; adaptive plans don't pass it on."""
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _cut(df)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per vertex, parallel edges and self-loops counted; no row for none."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85,
             partitions: int | None = None) -> DataFrame:
    """Unnormalised PageRank: every vertex starts at ``1 - d``; each round a vertex scores
    ``(1 - d) + d * sum(score(u) / out_degree(u))`` over its in-edges.  Dead ends pass
    nothing on.

    The edges, with each source's out-degree, are hash-partitioned by source once and
    checkpointed with that partitioning, so each round shuffles only the ranks (one row
    per vertex) and the partial sums of contributions.
    """
    n = partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deg = out_degrees(edges)
    weighted = cut_in_place(edges.select("src", "dst").join(deg, "src").repartition(n, "src"))
    ids = vertices.select(F.col("iata").alias("v"))
    ranks = ids.withColumn("score", F.lit(1.0 - damping))
    for i in range(1, iterations + 1):
        contrib = (weighted.join(ranks.withColumnRenamed("v", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("score") / F.col("out_degree")).alias("_in")))
        ranks = (ids.join(contrib.withColumnRenamed("dst", "v"), "v", "left")
                 .select("v", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                         .alias("score")))
        # Each round reads the previous ranks once, so a short chain runs as one job; the
        # chain is cut every few rounds to keep plans and recovery small.
        if i % CHECKPOINT_EVERY == 0 or i == iterations:
            ranks = _cut(ranks)
    return ranks


def detach_delete(vertices: DataFrame, edges: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Remove matching vertices and every edge touching one; returns ``(vertices, edges)``."""
    gone = vertices.where(F.coalesce(predicate, F.lit(False))).select(F.col("iata").alias("_g"))
    kept_v = vertices.join(gone, vertices.iata == gone._g, "left_anti")
    kept_e = (edges.join(gone, edges.src == gone._g, "left_anti")
              .join(gone, edges.dst == gone._g, "left_anti"))
    return kept_v, kept_e


def _undirected(edges: DataFrame) -> DataFrame:
    """Symmetric weighted adjacency ``(u, v, w)``: each directed edge adds weight 1 to both
    directions of its pair; self-loops are left out of the moves."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    w = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    return w.select(F.col("a").alias("u"), F.col("b").alias("v"), "w").unionByName(
        w.select(F.col("b").alias("u"), F.col("a").alias("v"), "w"))


def modularity(adj: DataFrame, comm: DataFrame) -> float:
    """Newman modularity of a partition ``(v, c)`` of the symmetric adjacency, loops included."""
    of = comm.select(F.col("v").alias("u"), F.col("c").alias("cu"))
    links = adj.join(of, "u").join(comm.select("v", F.col("c").alias("cv")), "v")
    per = links.groupBy("cu").agg(F.sum("w").cast("double").alias("t"), F.sum(F.when(F.col("cu") == F.col("cv"), F.col("w"))).alias("inside"))
    all_w, inside, squares = per.agg(F.sum("t"), F.sum("inside"), F.sum(F.col("t") * F.col("t"))).first()
    return (inside or 0) / all_w - squares / all_w ** 2 if all_w else 0.0


def _best_moves(adj: DataFrame, deg: DataFrame, comm: DataFrame, two_m: int) -> DataFrame:
    """Each vertex's best move: ``(v, c, new_c, more, inside, k, tot)``; ``more`` is above 0 if it alone would raise modularity.

    A vertex can join a neighbour's community or leave for one of its own.  ``more`` is the
    rise times a constant; whole numbers keep it exact.  ``inside`` is the vertex's weight within its
    community and ``tot`` that community's degree: they tell the modularity of ``comm`` without another join.
    """
    own = comm.join(deg.withColumnRenamed("u", "v"), "v", "left").select("v", "c", F.coalesce("k", F.lit(0)).alias("k"))
    loop = F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0)
    links = (adj.join(comm.select(F.col("v").alias("u"), F.col("c").alias("cn")), "u")
             .select("v", "cn", (F.col("w") - loop).alias("w"), loop.alias("loop"))
             .unionByName(own.select("v", F.col("c").alias("cn"), F.lit(0).cast("long").alias("w"), F.lit(0).cast("long").alias("loop")))
             .groupBy("v", "cn").agg(F.sum("w").alias("k_in"), F.sum("loop").alias("loop")))
    tot = own.groupBy(F.col("c").alias("cn")).agg(F.sum("k").alias("tot"))
    stays = F.col("cn") == F.col("c")
    gain = F.col("k_in") * two_m - F.col("k") * (F.col("tot") - F.when(stays, F.col("k")).otherwise(0))
    best = (links.join(tot, "cn").join(own, "v").withColumn("gain", gain).groupBy("v")
            .agg(F.max(F.struct("gain", "cn")).alias("b"),
                 F.max(F.when(stays, F.struct("gain", "c", (F.col("k_in") + F.col("loop")).alias("inside"), "k", "tot"))).alias("stay")))
    alone = F.md5(F.concat_ws(":", "v", "stay.c"))
    return best.select("v", "stay.c", F.when(F.col("b.gain") >= 0, F.col("b.cn")).otherwise(alone).alias("new_c"),
                       (F.greatest("b.gain", F.lit(0)) - F.col("stay.gain")).alias("more"), "stay.inside", "stay.k", "stay.tot")


def _apart(moves: DataFrame) -> DataFrame:
    """Moves of which no two touch the same community, so that their rises add up; the best one is among them."""
    rise = F.struct("more", "v")
    raising = moves.where("more > 0")
    top = (raising.select(F.explode(F.array("c", "new_c")).alias("at"), rise.alias("rise"))
           .groupBy("at").agg(F.max("rise").alias("rise")))
    first = top.groupBy("rise").agg(F.count(F.lit(1)).alias("n")).where("n = 2")
    return first.select("rise.v", F.lit(True).alias("goes"))


def _move_until_settled(adj: DataFrame, comm: DataFrame, rounds: int | None = None) -> tuple[DataFrame, bool]:
    """Move vertices between the communities of ``comm`` while that raises modularity.

    Each round a hashed half of the vertices make their best moves at once.  The next round's weights show
    whether modularity rose; if not, the moves are taken back and a smaller share is tried, at last only moves
    that don't affect each other, which always raise it.  Returns the communities and whether any vertex moved.
    """
    deg = _stored(adj.groupBy("u").agg(F.sum("w").alias("k")))
    two_m = deg.agg(F.sum("k")).first()[0] or 0
    kept, best, share, moved = None, None, HALF, False
    for n in itertools.count() if rounds is None else range(rounds + 1):
        moves = _stored(_best_moves(adj, deg, comm, two_m))
        inside, squares, raising = moves.agg(F.sum("inside"), F.sum(F.col("k") * F.col("tot")), F.count_if(F.col("more") > 0)).first()
        score = (inside or 0) * two_m - (squares or 0)
        if kept is None or score > best:
            moved, kept, best, left, share = kept is not None, moves, score, raising, max(HALF, share // 2)
        else:
            share *= 2
        if not left:
            break
        if share > LEAST_SHARE:
            chosen, goes = kept.join(_apart(kept), "v", "left"), F.col("goes").isNotNull()
        else:
            chosen, goes = kept, (F.col("more") > 0) & (F.pmod(F.xxhash64("v", F.lit(n)), F.lit(share)) == 0)
        comm = chosen.select("v", F.when(goes, F.col("new_c")).otherwise(F.col("c")).alias("c"))
    return kept.select("v", "c"), moved


def _own_communities(vertices: DataFrame) -> DataFrame:
    return vertices.select(F.col("iata").alias("v")).withColumn("c", F.col("v"))


def louvain_local_moves(vertices: DataFrame, edges: DataFrame, rounds: int | None = None) -> tuple[DataFrame, float]:
    """Modularity communities by the local-moving phase of Louvain (Blondel et al., 2008).

    Ends when no vertex's move is left that raises modularity, or after ``rounds`` if given.
    Returns ``(v, c)`` and the final modularity.
    """
    adj = _stored(_undirected(edges))
    comm, _ = _move_until_settled(adj, _stored(_own_communities(vertices)), rounds)
    return comm, modularity(adj, comm)


def contract(adj: DataFrame, comm: DataFrame) -> DataFrame:
    """The adjacency between communities: links within one become its loop, so all degrees add up."""
    of = comm.select(F.col("v").alias("u"), F.col("c").alias("cu"))
    return (adj.join(of, "u").join(comm.select("v", F.col("c").alias("cv")), "v")
            .groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")))


def louvain(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, float]:
    """Communities by Louvain's two phases in turn: ``(v, c)`` and the final modularity.

    Vertices move until none raises modularity.  Each community then becomes one weighted vertex, and these
    move in the same way, so that whole communities merge.  Both repeat until neither changes anything.
    """
    adj, comm = _stored(_undirected(edges)), _stored(_own_communities(vertices))
    while True:
        comm, _ = _move_until_settled(adj, comm)
        merged, moved = _move_until_settled(_stored(contract(adj, comm)), comm.select(F.col("c").alias("v"), "c").distinct())
        if not moved:
            return comm, modularity(adj, comm)
        comm = _stored(comm.join(merged.toDF("c", "whole"), "c").select("v", F.col("whole").alias("c")))
