"""Projections, filters, aggregations, sorts and set operations over DataFrames.

Every function takes column names as arguments and returns a lazy DataFrame, so Catalyst
sees the whole plan: filters reach the Parquet scan, unused columns are pruned and
aggregations run partially on the map side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_dir


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal; comparing wall-clock columns with it needs no zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.to_timestamp_ntz(F.lit(text))


def utc(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant given as UTC wall-clock text."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.to_timestamp(F.lit(f"{text} +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def filter_time_range(df: DataFrame, ts: str, start: Column, end: Column,
                      equals: Mapping[str, object] | None = None) -> DataFrame:
    """Rows with ``start <= ts < end`` and, optionally, key columns equal to given values.

    Written as plain comparisons so both bounds are pushed to the scan.  A null key never
    matches.
    """
    cond = (F.col(ts) >= start) & (F.col(ts) < end)
    for name, value in (equals or {}).items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_day(df: DataFrame, ts: str, day: date) -> DataFrame:
    """Rows whose wall-clock ``ts`` falls on ``day``, emitted as a range so it prunes."""
    nxt = day + timedelta(days=1)
    return filter_time_range(df, ts, ntz(f"{day} 00:00:00"), ntz(f"{nxt} 00:00:00"))


def filter_valid(df: DataFrame, ranges: Mapping[str, tuple[float, float]] | None = None,
                 exclude: Mapping[str, Sequence[object]] | None = None,
                 required: Sequence[str] = ()) -> DataFrame:
    """Keep rows inside inclusive ranges, outside excluded values and with required keys.

    A null in a ranged or excluded column fails the test, as SQL three-valued logic does.
    """
    cond = F.lit(True)
    for name, (lo, hi) in (ranges or {}).items():
        cond = cond & F.col(name).between(lo, hi)
    for name, values in (exclude or {}).items():
        cond = cond & ~F.col(name).isin(list(values))
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return df.where(cond)


def hash_bucket(df: DataFrame, columns: Sequence[str], n: int, name: str = "bucket") -> DataFrame:
    """A stable bucket in ``[0, n)`` from the hash of ``columns``."""
    return df.withColumn(name, F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int"))


def surrogate_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique, not necessarily dense, id per row; use :func:`number_rows` when it must repeat."""
    return df.withColumn(name, F.monotonically_increasing_id())


def rekey_where(df: DataFrame, key: str, value: object, predicate: Column) -> DataFrame:
    """Move the rows matching ``predicate`` onto one key value, as a skew drill does."""
    return df.withColumn(key, F.when(predicate, F.lit(value)).otherwise(F.col(key)))


def rekey_fraction(df: DataFrame, key: str, value: object, fraction: float, seed: int,
                   by: str) -> DataFrame:
    """Move a repeatable ``fraction`` of rows to one key, chosen by a seeded hash of ``by``."""
    pick = (F.pmod(F.xxhash64(F.col(by), F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000))
    return rekey_where(df, key, value, pick)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Duplicate-free projection."""
    return df.select(*columns).distinct()


def global_summary(df: DataFrame, predicate: Column, measure: str,
                   names: Mapping[str, str] | None = None) -> DataFrame:
    """Count, sum, average and maximum of ``measure`` over matching rows: always one row."""
    names = {"count": "count", "sum": "sum", "avg": "avg", "max": "max", **(names or {})}
    return df.where(predicate).agg(
        F.count(F.lit(1)).alias(names["count"]),
        F.sum(measure).alias(names["sum"]),
        F.avg(measure).alias(names["avg"]),
        F.max(measure).alias(names["max"]),
    )


def group_summary(df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]) -> DataFrame:
    """Aggregates per key; partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(*aggregates)


def count_distinct(df: DataFrame, columns: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Exact distinct count of a column or tuple, as one row ``value``.

    With ``null_safe`` rows with nulls count too and nulls compare equal; otherwise only
    tuples without nulls count, like SQL ``count(DISTINCT a, b)``.
    """
    projected = df.select(*columns)
    if not null_safe:
        projected = projected.dropna()
    return projected.distinct().agg(F.count(F.lit(1)).alias("value"))


def conditional_counts(df: DataFrame, keys: Sequence[str], predicates: Mapping[str, Column]) -> DataFrame:
    """``count(*) FILTER (WHERE p)`` for several predicates per key; a null predicate is false."""
    aggs = [F.count(F.lit(1)).alias("trips")] if "trips" not in predicates else []
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()]
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order; Spark plans a distributed take-ordered.

    ``order_by`` must break every tie so the answer repeats.  With ``rank`` set the rows
    carry their 1-based position.
    """
    head = df.orderBy(*order_by).limit(k)
    if rank is None:
        return head
    # k rows only: the single-partition window runs over the limited result.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Multi-column sort with the null order spelled out by the caller."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def hot_keys(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of ``key`` (null included) with their share of rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("trips"))
    total = df.agg(F.count(F.lit(1))).scalar()
    top = top_k(counts, [F.col("trips").desc(), F.col(key).asc_nulls_last()], k)
    return top.select("rank", key, "trips", (F.col("trips") / total).alias("share"))


def partition_balance(df: DataFrame, key: str, count_name: str = "records") -> DataFrame:
    """Rows per partition or bucket and the ratio of the fullest one to the median."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    ratio = counts.agg(F.max(count_name) / F.median(count_name)).scalar()
    return counts.withColumn("max_over_median", ratio)


def selectivity_profile(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Per candidate column: distinct non-null values, top value share and null share.

    The columns are unpivoted into ``(column_name, value)`` pairs so one pass and one
    shuffle on ``(column_name, value)`` serve every column; the second aggregation runs
    over distinct values only.  Ties for the top value go to the smallest value in the
    column's own type (numbers and dates compare as such, not as text).
    """
    names = list(columns)
    typed = df.select(*[c.alias(n) for n, c in columns.items()])
    order_keys = []
    for field in typed.schema.fields:
        kind = field.dataType.typeName()
        if kind == "date":
            order_keys.append(F.unix_date(F.col(field.name)).cast("double"))
        elif kind in ("string", "binary", "boolean", "timestamp", "timestamp_ntz"):
            order_keys.append(F.lit(None).cast("double"))
        else:
            order_keys.append(F.col(field.name).cast("double"))
    packed = typed.select(*[F.struct(F.col(n).cast("string").alias("v"), k.alias("o")).alias(n)
                            for n, k in zip(names, order_keys)])
    long = packed.unpivot([], names, "column_name", "cell")
    per_value = (long.groupBy("column_name", F.col("cell.v").alias("value"),
                              F.col("cell.o").alias("order_key"))
                 .agg(F.count(F.lit(1)).alias("n")))
    ranked = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.max(F.when(F.col("value").isNotNull(),
                     F.struct(F.col("n"), F.negative(F.col("order_key")).alias("k"),
                              F.col("value")))).alias("_top_num"),
        F.min(F.when(F.col("value").isNotNull(),
                     F.struct(F.negative(F.col("n")).alias("m"), F.col("value")))).alias("_top_txt"),
    )
    top_value = F.when(F.col("_top_num.k").isNotNull(), F.col("_top_num.value")).otherwise(F.col("_top_txt.value"))
    top_n = F.when(F.col("_top_num.k").isNotNull(), F.col("_top_num.n")).otherwise(-F.col("_top_txt.m"))
    return ranked.select(
        "column_name",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        top_value.alias("top_value"),
        (top_n / F.col("rows")).alias("top_share"),
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def range_buckets(df: DataFrame, order_by: Sequence[str], buckets: int | None = None) -> tuple[DataFrame, int]:
    """Tag rows with ``_bucket``: contiguous ranges of the ``order_by`` tuple, about equal in size.

    Spark's range partitioning deals the rows out; the tagged rows are checkpointed, so every
    branch of a plan sees the same buckets.  A run of equal leading values is split across
    buckets, since the whole tuple counts.  Returns the tagged frame and the bucket count.
    """
    checkpoint_dir(df.sparkSession)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order_by).withColumn("_bucket", F.spark_partition_id()).checkpoint(), n


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "n",
                buckets: int | None = None) -> DataFrame:
    """Dense, repeatable 1-based numbering in a total order without a one-partition window.

    Rows are split into sampled key ranges, numbered inside each range by a window
    partitioned on the range, and shifted by the row counts of all earlier ranges (one
    count per range, prefix-summed and broadcast).  ``order_by`` must be a total order
    (end it with a key).
    """
    tagged, _ = range_buckets(df, order_by, buckets)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + local)
            .drop("_bucket", "_offset"))


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (later wins), skew-safe.

    ``max(struct(order..., columns...))`` aggregates partially on the map side, so a key
    holding a third of all rows never lands whole in one task.  Rows equal in ``order``
    are settled by the remaining columns, so the pick repeats.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_v_{c}") for c in columns])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest._v_{c}").alias(c) for c in columns])


def union_labelled(frames: Mapping[str, DataFrame], label: str = "method") -> DataFrame:
    """``UNION ALL`` of frames with the same columns, each row tagged with its frame's label."""
    tagged = [df.select(F.lit(name).alias(label), *df.columns) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def side_by_side(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Put one-row, one-value aggregates in one row, one column per name, without a join.

    Each input is a one-row frame with a single column; they are unioned as
    ``(name, value)`` pairs and pivoted back into a row.
    """
    pairs = [df.select(F.lit(name).alias("name"), F.col(df.columns[0]).alias("value"))
             for name, df in counts.items()]
    union = pairs[0]
    for p in pairs[1:]:
        union = union.unionByName(p)
    names = list(counts)
    return union.groupBy().pivot("name", names).agg(F.first("value")).select(*names)


def anti_join(left: DataFrame, right: DataFrame, on: Iterable[str] | Column) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (``NOT EXISTS``)."""
    return left.join(right, on=on if isinstance(on, Column) else list(on), how="left_anti")


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``.

    Used as the size proof before broadcasting a side whose size is not fixed.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def pass_fail(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _neighbour_in_key(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                      forward: bool, buckets: int | None) -> DataFrame:
    tagged, _ = range_buckets(df, [key, *order], buckets)
    inside = Window.partitionBy("_bucket", key).orderBy(*order)
    neighbour = F.lead if forward else F.lag
    # Both columns come from one sort, so that rows equal in ``order`` have one edge too.
    tagged = tagged.withColumns({"_nb": neighbour(value).over(inside), "_nb_edge": neighbour(F.lit(True)).over(inside).isNull()})
    # One row per (bucket, key): the value at the bucket's first (for lead) or last (for lag)
    # row of the key, then the neighbouring bucket's value for the same key.  A key spans at
    # most as many rows here as there are buckets.
    pick = F.min if forward else F.max
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_val"))
    ends = tagged.groupBy("_bucket", key).agg(pick(packed).alias("_end"))
    across = Window.partitionBy(key).orderBy("_bucket")
    ends = ends.withColumn("_nb_other", neighbour(F.col("_end._val")).over(across))
    ends = ends.select(F.col("_bucket").alias("_nb_bucket"), F.col(key).alias("_nb_key"), "_nb_other")
    joined = tagged.join(ends, (F.col("_bucket") == F.col("_nb_bucket")) & F.col(key).eqNullSafe(F.col("_nb_key")))
    return (joined.withColumn(out, F.when(F.col("_nb_edge"), F.col("_nb_other")).otherwise(F.col("_nb")))
            .drop("_bucket", "_nb", "_nb_edge", "_nb_other", "_nb_bucket", "_nb_key"))


def lag_in_key(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
               buckets: int | None = None) -> DataFrame:
    """``lag(value)`` within each key in ``order`` (a total order per key), skew-safe.

    Rows are split into sampled ranges of ``(key, order)``, so a key holding a third of the
    rows spans many tasks; the first row of a key in a range takes its value from the last
    row of the same key in the previous range.  Null keys form one key.
    """
    return _neighbour_in_key(df, key, order, value, out, False, buckets)


def lead_in_key(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                buckets: int | None = None) -> DataFrame:
    """``lead(value)`` within each key in ``order``, skew-safe like :func:`lag_in_key`."""
    return _neighbour_in_key(df, key, order, value, out, True, buckets)
