"""Join strategies: size-checked broadcast, adaptive skew split, salting, hot-key isolation
and validity-interval (point-in-time) joins.

Broadcasting is only ever chosen behind a proof of size: fixed lookups are bounded by
construction, and a dimension that grows with the data is counted (reading at most
``max_rows + 1`` rows) before it is broadcast.  Beyond the bound the join is shuffled and
AQE may still split a skewed partition at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.relational import bounded_rows, range_buckets

# Rows a dimension may hold and still be broadcast; a few hundred bytes a row keeps the
# broadcast far below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(fact: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column,
                how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Equi-join a lookup onto a fact table, broadcasting the lookup when it is proven small."""
    side = F.broadcast(lookup) if bounded_rows(lookup, max_rows) else lookup
    return fact.join(side, on=on if isinstance(on, Column) else _keys(on), how=how)


def join_with_strategy(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                       strategy: str = "auto", how: str = "inner",
                       max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The same join planned as ``broadcast``, ``merge`` (sort-merge) or ``auto``.

    ``auto`` broadcasts the dimension only when :func:`bounded_rows` proves it small and
    otherwise leaves the choice to AQE; ``broadcast`` shuffles a larger dimension, too.  Every strategy returns the same rows.
    """
    keys = _keys(on)
    if strategy == "broadcast":
        return fact.join(F.broadcast(dim) if bounded_rows(dim, max_rows) else dim, keys, how)
    if strategy == "merge":
        return fact.hint("merge").join(dim.hint("merge"), keys, how)
    if strategy == "auto":
        return lookup_join(fact, dim, keys, how, max_rows)
    raise ValueError(f"unknown join strategy {strategy!r}")


def skew_join_adaptive(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                       how: str = "inner") -> DataFrame:
    """Sort-merge join left to AQE's skew handling.

    The session's ``spark.sql.adaptive.skewJoin.*`` settings decide when a partition is
    split; they are read when the plan executes, so callers set them around the action.
    """
    return fact.hint("merge").join(dim.hint("merge"), _keys(on), how)


def skew_join_salted(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                     salts: int = 16, salt_by: Sequence[str] | None = None,
                     how: str = "inner") -> DataFrame:
    """Spread every key over ``salts`` partitions: salt the facts, replicate the dimension.

    The fact salt is a hash of ``salt_by`` (default: all fact columns), so it is
    repeatable; each dimension row is copied once per salt value.  The join key becomes
    ``(key, salt)``, so a hot key is shared by ``salts`` tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("salting keeps inner and left joins only")
    keys = _keys(on)
    basis = list(salt_by or fact.columns)
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64(*basis), F.lit(salts)).cast("int"))
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def skew_join_isolated(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                       hot_keys: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast-join the rows of a few hot keys, sort-merge the rest, union the two.

    ``hot_keys`` is a small frame of key values (for example from
    :func:`tidepool.operators.relational.hot_keys`); it and the dimension rows for those
    keys are broadcast, so the bound is the number of hot keys, not the data.
    """
    keys = _keys(on)
    hot = F.broadcast(hot_keys.select(*keys).distinct())
    fact_hot = fact.join(hot, keys, "left_semi")
    fact_rest = fact.join(hot, keys, "left_anti")
    dim_hot = dim.join(hot, keys, "left_semi")
    dim_rest = dim.join(hot, keys, "left_anti")
    hot_part = fact_hot.join(F.broadcast(dim_hot), keys, how)
    rest_part = fact_rest.join(dim_rest, keys, how)
    return hot_part.unionByName(rest_part)


def point_in_time_join(fact: DataFrame, dim: DataFrame, key: str, ts: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       inclusive_end: bool = False,
                       open_end: str = "9999-12-31 00:00:00") -> DataFrame:
    """Match each fact to the dimension version valid at its time.

    Half-open by default (``valid_from <= ts < valid_to``), closed with
    ``inclusive_end``; a null ``valid_to`` is open.  The join is an equi-join on ``key``
    with a range residual, so it shuffles (or broadcasts) by key and never forms pairs
    across keys.
    """
    end = F.coalesce(dim[valid_to], F.to_timestamp_ntz(F.lit(open_end)))
    upper = (fact[ts] <= end) if inclusive_end else (fact[ts] < end)
    cond = (fact[key] == dim[key]) & (dim[valid_from] <= fact[ts]) & upper
    return fact.join(dim, cond, "inner").drop(dim[key])


def current_row_join(fact: DataFrame, dim: DataFrame, key: str,
                     is_current: str = "is_current") -> DataFrame:
    """Attribute every fact to its key's current version, whatever its time."""
    return fact.join(dim.where(F.col(is_current)), key, "inner")


def as_of_join(fact: DataFrame, versions: DataFrame, key: str, ts: str, valid_from: str,
               values: Sequence[str], valid_to: str | None = None) -> DataFrame:
    """Every fact once, with ``values`` of its key's newest version opened at or before ``ts``.

    The values are null where the key is null or unknown, where ``ts`` precedes the first version,
    and where the version found has ended (``valid_to`` at or before ``ts``).  Of versions opened at
    the same time the greatest by ``values`` counts.

    Facts and versions are laid out in one order of key and time and dealt into ranges; each range
    carries its last version per key forward, also into the ranges after it.  A key that holds a
    third of the facts so spreads over many tasks, and no fact is paired with more than one version.
    """
    packed = F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate([*values, *([valid_to] if valid_to else [])])])
    opened = (versions.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_key"), F.col(valid_from).alias("_at")).agg(F.max(packed).alias("_version")))
    row = F.struct(*fact.columns)
    facts = fact.select(F.col(key).alias("_key"), F.col(ts).alias("_at"), row.alias("_row"), F.xxhash64(row).alias("_tie"))
    events = facts.withColumn("_kind", F.lit(1)).unionByName(opened.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    order = ["_at", "_kind", "_tie"]
    dealt, _ = range_buckets(events, ["_key", *order])
    part = F.struct("_bucket", "_key")
    latest = F.max(F.when(F.col("_kind") == 0, F.struct("_at", "_version")))
    before = Window.partitionBy("_part._key").orderBy("_part._bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.where("_key is not null").groupBy(part.alias("_part")).agg(latest.alias("_last"))
               .select("_part", F.max("_last").over(before)["_version"].alias("_carried")).where("_carried is not null"))
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (dealt.withColumn("_part", part).withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
             .where("_kind = 1").join(carried, "_part", "left").withColumn("_version", F.coalesce("_version", "_carried")))
    if valid_to:
        ended = F.col("_at") >= F.col(f"_version.v{len(values)}")
        found = found.withColumn("_version", F.when(~F.coalesce(ended, F.lit(False)), F.col("_version")))
    return found.select("_row.*", *[F.col(f"_version.v{i}").alias(c) for i, c in enumerate(values)])
