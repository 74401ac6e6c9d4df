"""Merkle manifest of a document table: one root that stands for every row, and a proof for each.

Each document is a leaf.  The documents of a language form a tree whose nodes have up to FANOUT
children, and the languages' roots form one more tree above them.  A parent's children are spread
into FANOUT columns by conditional aggregates: all of them together give the parent's digest, and all
but one give that child's siblings.  Whoever holds a document and its siblings can recompute the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.relational import range_buckets

FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{i}" for i in range(FANOUT)]
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_of(values: list[Column]) -> Column:
    """Digest of a row: each value after its length in bytes, nulls as ``-``, so that no two rows run together."""
    as_text = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in as_text))


def place_leaves(leaves: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order_by``) and ``size``, the number of leaves, within each ``tree``.

    Leaves are dealt into ranges, so a tree with a third of all rows spreads over many tasks.
    """
    dealt, _ = range_buckets(leaves, ["tree", *order_by])
    part = F.struct("_bucket", "tree")
    earlier = Window.partitionBy("tree").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_bucket", "tree").count().select(
        part.alias("part"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy("tree")).alias("size"))
    within = dealt.withColumn("part", part).withColumn("nth", F.row_number().over(Window.partitionBy("part").orderBy(*order_by)))
    return within.join(starts, "part").withColumn("place", F.col("start") + F.col("nth") - 1).drop("part", "_bucket", "start", "nth")


def build_levels(nodes: DataFrame) -> list[DataFrame]:
    """The parents of ``nodes`` (tree, place, size, digest), their parents and so on, to each tree's root.

    A parent holds its children's digests in SLOTS.  A tree with one node left grows no further.
    """
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        spread = (F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(name) for i, name in enumerate(SLOTS))
        nodes = (nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"))
                 .agg(*spread).withColumn("digest", digest(*map(F.col, SLOTS))).checkpoint())
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def add_siblings(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add ``siblings``: from each node up to its tree's root, the digests before and after it in its family.

    Works from the roots down, so a row of one level meets FANOUT rows of the next at most.
    """
    none = F.array().cast(SIBLINGS)
    if not levels:
        return nodes.withColumn("siblings", none)
    parents = add_siblings(levels[0], levels[1:]).select(F.struct("tree", "place").alias("family"), F.struct(*SLOTS).alias("kin"), F.col("siblings").alias("further"))
    slot = F.col("place") % FANOUT
    kin = [F.col(f"kin.{name}") for name in SLOTS]
    own = F.struct(F.concat_ws("", *(F.when(slot > i, c) for i, c in enumerate(kin))).alias("before"),
                   F.concat_ws("", *(F.when(slot < i, c) for i, c in enumerate(kin))).alias("after"))
    family = F.struct("tree", F.floor(F.col("place") / FANOUT).alias("place"))
    return (nodes.withColumn("family", family).join(parents, "family", "left")
            .withColumn("siblings", F.coalesce(F.concat(F.array(own), "further"), none)).drop("family", "kin", "further"))


def tree_roots(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of each tree's last node."""
    last = [level.where("size = 1").select("tree", "digest") for level in [nodes, *levels]]
    roots = last[0]
    for more in last[1:]:
        roots = roots.union(more)
    return roots


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, family: digest(family["before"], node, family["after"]))


def manifest(docs: DataFrame, received: dict[str, Column] | None = None, columns: tuple[str, ...] = LEAF_COLUMNS,
             id_col: str = "doc_id", tree_col: str = "lang") -> DataFrame:
    """Leaf, ``subroot`` of its language, ``root`` and ``siblings`` of every row, and a check of a received copy.

    ``received`` gives the values of columns as they came back from elsewhere; the others count as
    unchanged.  ``folded_root`` is what the received row and the original siblings lead to, and
    ``verified`` tells whether that is the root.  Rows stand by id within their language, null
    first; rows that share an id by their digests, equal rows in any order.  Null languages form a tree of
    their own.  Columns other than ``columns`` don't matter.  An empty table gives no rows.
    """
    values = {c: F.col(c) for c in columns}
    leaves = docs.select(F.struct(F.col(tree_col).alias("key")).alias("tree"), F.col(id_col).alias("id"), leaf_of(list(values.values())).alias("digest"),
                         leaf_of(list((values | (received or {})).values())).alias("received"))
    nodes = place_leaves(leaves, ["id", "digest"])
    levels = build_levels(nodes)
    subroots = tree_roots(nodes, levels).select(F.lit(0).alias("tree"), F.col("tree").alias("of"), "digest")
    tops = place_leaves(subroots, ["of"]).checkpoint()
    top_levels = build_levels(tops)
    root = tree_roots(tops, top_levels).select("tree", F.col("digest").alias("root"))
    above = add_siblings(tops, top_levels).join(root, "tree").select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("siblings").alias("above"))
    proven = add_siblings(nodes, levels).join(above, "tree").withColumn("siblings", F.concat("siblings", "above"))
    return (proven.withColumn("folded_root", fold(F.col("received"), F.col("siblings")))
            .select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "siblings", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def proof_digest(siblings: Column) -> Column:
    """One digest over all siblings, from the leaf's family up to the root."""
    return digest(F.array_join(F.transform(siblings, lambda family: F.concat(family["before"], family["after"])), ""))
