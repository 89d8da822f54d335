"""Ranking, top-k and k-th largest.

A dense rank only depends on the distinct values of a group, so it is ranked
over the distinct (group, value) pairs and joined back: a group holding a
third of all rows then costs one partial-aggregate row per task instead of one
task sorting a third of the table. Top-k keeps a bounded k rows per task
before its single merge (`TakeOrderedAndProject`), never a global row number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.session import materialize


# Distinct values per group up to which one task ranks a group with a window.
WINDOW_VALUES = 1_000_000


# Quantiles between which the k-th largest number is looked for.
QUANTILES = 5000


def dense_rank_within(df: DataFrame, by: list[str], order: str, descending: bool = True,
                      name: str = "rank", window_values: int = WINDOW_VALUES) -> DataFrame:
    """Dense rank of `order` within each `by` group: ties share a rank, no gaps.

    Highest first when `descending`; NULL values rank after all others and a
    NULL group is a group of its own. Every input row is kept. Ranks are
    computed on the distinct (group, value) pairs and joined back. When no
    group has more than `window_values` distinct values, a window per group
    ranks them; otherwise the pairs are range-sorted across tasks and each
    rank is the count of the group's pairs before it (see `_sorted_ranks`),
    so no task holds more than one sorted range.
    """
    keys = by + [order]
    # The distinct pairs are small next to `df` and are used twice, so they
    # are written once to the shared checkpoint folder.
    pairs = materialize(df.select(*keys).distinct())
    widest = pairs.groupBy(*by).count().agg(F.max("count")).collect()[0][0] or 0
    if widest <= window_values:
        sort = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
        ranks = pairs.withColumn(name, F.dense_rank().over(Window.partitionBy(*by).orderBy(sort)))
    else:
        ranks = _sorted_ranks(pairs, by, order, descending, name)
    ranks = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(name).cast("int"))
    # No broadcast hint: the distinct pairs are measured at run time, and
    # adaptive execution broadcasts them only if they are actually small.
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return df.join(ranks, cond, "inner").select(*df.columns, name)


def _sorted_ranks(pairs: DataFrame, by: list[str], order: str, descending: bool,
                  name: str) -> DataFrame:
    """Dense ranks of distinct (group, value) pairs from a distributed sort.

    After a range sort on (group, value) the pairs of one group lie in
    consecutive partitions, in rank order. A pair's rank is the number of
    its group's pairs in earlier partitions, plus its place within its own
    partition (from the monotonically increasing row id), plus one.
    """
    sort = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    ordered = materialize(pairs.orderBy(*[F.col(b).asc_nulls_first() for b in by], sort))
    idx = ordered.select("*", F.spark_partition_id().alias("_p"),
                         F.monotonically_increasing_id().alias("_m"))
    pieces = idx.groupBy("_p", *by).agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0"))
    # A group spans at most all partitions, so each window holds few rows.
    before = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_p", *[F.col(b).alias(f"_o_{b}") for b in by], "_m0",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o"))
    match = reduce(lambda a, b: a & b,
                   [F.col(b).eqNullSafe(F.col(f"_o_{b}")) for b in by],
                   idx["_p"] == offsets["_p"])
    joined = idx.join(offsets, match, "inner")
    rank = F.col("_o") + (idx["_m"] - F.col("_m0")) + 1
    return joined.select(*[idx[k] for k in by + [order]], rank.alias(name))


# Largest k answered by one ordered take, which sends up to k rows per task to a single one.
TAKE_LIMIT = 10_000


def top_k(df: DataFrame, c: str, k: int, position: str = "position",
          value: str = "value", take_limit: int = TAKE_LIMIT) -> DataFrame:
    """The k largest non-NULL values (duplicates kept) with their 1-based position.

    Works on any type that sorts. Up to `take_limit`, one bounded ordered take;
    for a larger k, a distributed sort (see `_numbered`) with the same result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vals = df.where(F.col(c).isNotNull()).select(F.col(c).alias("_v"))
    if k <= take_limit:
        # At most k rows remain, so this window runs on a bounded input.
        best = vals.orderBy(F.col("_v").desc()).limit(k).withColumn(
            "_n", F.row_number().over(Window.orderBy(F.col("_v").desc())))
    else:
        best = _numbered(vals).where(F.col("_n") <= k)
    return best.select(F.col("_n").cast("int").alias(position), F.col("_v").alias(value))


def kth_largest(df: DataFrame, c: str, k: int, take_limit: int = TAKE_LIMIT) -> DataFrame:
    """One row (k, value) with the k-th largest non-NULL value, duplicates counted.

    No row when there are fewer than k values. Up to `take_limit`, one bounded
    ordered take. For a larger k, numbers are narrowed down (see `_narrowed`), and
    values of other types come from a distributed sort. All ways give the same value.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vals = df.where(F.col(c).isNotNull()).select(F.col(c).alias("_v"))
    kth = F.lit(k).cast("int").alias("k"), F.col("_v").alias("value")
    if k <= take_limit:
        return vals.orderBy(F.col("_v").desc()).offset(k - 1).limit(1).select(*kth)
    if not isinstance(vals.schema["_v"].dataType, T.NumericType):
        return _numbered(vals).where(F.col("_n") == k).select(*kth)
    vals.persist()  # the numbers are read several times; lost ones are computed again
    try:
        part, place = _narrowed(vals, k, take_limit)
        if place <= take_limit:
            found = part.orderBy(F.col("_v").desc()).offset(place - 1).limit(1).select(*kth)
        else:
            found = _numbered(part).where(F.col("_n") == place).select(*kth)
        return df.sparkSession.createDataFrame(found.collect(), found.schema)
    finally:
        vals.unpersist()


def _narrowed(vals: DataFrame, k: int, take_limit: int) -> tuple[DataFrame, int]:
    """A part of the numbers `_v` that holds the k-th largest of all, and its place from the top there.

    Approximate quantiles give two bounds close to the k-th value, and exact counts
    tell whether it is one of them or lies above, between or below them. Each round
    reads the numbers twice and keeps about a two-thousandth of them, so nothing is
    sorted. The bounds themselves are left out of what is kept, so repeated values
    don't stop the progress. Quantiles are doubles: it ends early, with a larger
    place, where the numbers left are too close together for them.
    """
    value = F.col("_v")
    while k > take_limit:
        n, bounds = vals.agg(F.count(F.lit(1)), F.percentile_approx(
            "_v", F.array(*(F.lit(step / QUANTILES) for step in range(QUANTILES + 1))), F.lit(2 * QUANTILES))).first()
        if n < k:
            return vals.limit(0), 1
        place = round((1 - k / n) * QUANTILES)
        low, high = bounds[max(place - 1, 0)], bounds[min(place + 1, QUANTILES)]
        low, high = (F.lit(bound).cast(vals.schema["_v"].dataType) for bound in (low, high))
        parts = [value > high, value == high, (value < high) & (value > low), (value < high) & (value == low), value < low]
        sizes = vals.agg(*(F.count_if(part).alias(str(place)) for place, part in enumerate(parts))).first()
        chosen = 0
        while k > sizes[chosen]:
            k, chosen = k - sizes[chosen], chosen + 1
        if sizes[chosen] == n:
            break
        vals = vals.where(parts[chosen])
        if chosen in (1, 3):  # one of the bounds
            return vals.limit(1), 1
    return vals, k


def _numbered(vals: DataFrame) -> DataFrame:
    """The values `_v` with their position `_n` from the largest down, from a distributed sort.

    The sorted rows are checkpointed; a row's position is its place within its
    partition plus the rows of all partitions before it.
    """
    ordered = materialize(vals.orderBy(F.col("_v").desc()))
    idx = ordered.select("_v", F.spark_partition_id().alias("_p"),
                         F.monotonically_increasing_id().alias("_m"))
    sizes = idx.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition, so this unpartitioned window is bounded.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return idx.join(F.broadcast(offsets), "_p").select("_v", (F.col("_o") + local + 1).alias("_n"))
