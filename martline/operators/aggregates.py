"""Aggregates: exact sums, grouped statistics and conditional counts.

All are plain `groupBy(...).agg(...)` plans, so Spark runs a partial
(map-side) aggregate before the shuffle: a hot group costs one partial row
per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.numbers import mean_half_up
from martline.functions.text import col_of

_LIMB = 10 ** 10


def exact_sum(df: DataFrame, c: str, name: str = "total") -> DataFrame:
    """One row: the exact sum of a long column as decimal(38,0); NULL when empty."""
    return df.agg(F.sum(F.col(c).cast("decimal(38,0)")).cast("decimal(38,0)").alias(name))


def _exact_div(a: Column, b: int) -> Column:
    """Integer quotient of a non-negative decimal(38,0) by a positive constant."""
    d = F.lit(b).cast("decimal(38,0)")
    return ((a - a % d) / d).cast("decimal(38,0)")


def exact_sum_squares(df: DataFrame, c: str, name: str = "sum_squares") -> DataFrame:
    """One row: the exact sum of x * x over a long column, as a decimal string.

    The result can pass 38 digits, so each |x| is split as h * 10^10 + l and
    the sums of h*h, h*l and l*l (each well inside decimal(38,0)) are taken
    in one aggregate; the three partial sums are then carried into base-10^10
    limbs and printed. NULL when there are no values.
    """
    a = F.abs(F.col(c).cast("decimal(20,0)"))
    limb = F.lit(_LIMB).cast("decimal(20,0)")
    h = _exact_div(a, _LIMB).cast("decimal(20,0)")
    lo = (a % limb).cast("decimal(20,0)")
    sums = df.select(h.alias("_h"), lo.alias("_l")).agg(
        F.sum(F.col("_h") * F.col("_h")).alias("_hh"),
        F.sum(F.col("_h") * F.col("_l")).alias("_hl"),
        F.sum(F.col("_l") * F.col("_l")).alias("_ll"))
    big = F.lit(_LIMB).cast("decimal(38,0)")
    c0 = F.col("_ll") % big
    mid = F.col("_hl") * F.lit(2).cast("decimal(1,0)") + _exact_div(F.col("_ll"), _LIMB)
    b0 = mid % big
    top = F.col("_hh") + _exact_div(mid, _LIMB)

    def digits(x: Column) -> Column:
        return x.cast("decimal(38,0)").cast("string")

    def pad(x: Column) -> Column:
        return F.lpad(digits(x), 10, "0")

    text = (F.when(top > 0, F.concat(digits(top), pad(b0), pad(c0)))
            .when(b0 > 0, F.concat(digits(b0), pad(c0)))
            .otherwise(digits(c0)))
    return sums.select(text.alias(name))


def group_stats(df: DataFrame, by: list[str], c: str, scale: int | None = None,
                prefix: str = "") -> DataFrame:
    """Mean, min and max of `c` per group over non-NULL values.

    scale=None gives the unrounded mean (a double); an integer scale gives the
    exact half-up rounded mean, computed from the integer sum and count.
    """
    x = F.col(c)
    if scale is None:
        mean = F.avg(x)
    else:
        mean = mean_half_up(F.sum(x), F.count(x), scale)
    return df.groupBy(*by).agg(
        mean.alias(f"avg_{prefix or c}"),
        F.min(x).alias(f"min_{prefix or c}"),
        F.max(x).alias(f"max_{prefix or c}"))


def distinct_counts(df: DataFrame, by: list[str], c: str, name: str = "total") -> DataFrame:
    """Number of distinct non-NULL values of `c` per group (0 when all are NULL).

    Spark rewrites a single distinct count into an aggregate over distinct
    (group, value) pairs followed by a count, both with partial aggregation,
    so a hot group is never collected into one task.
    """
    return df.groupBy(*by).agg(F.count_distinct(F.col(c)).alias(name))


def count_and_max(df: DataFrame, by: list[str], c: str,
                  count_name: str = "row_count", max_name: str | None = None) -> DataFrame:
    """Rows per group and the greatest non-NULL value of `c` (code-point order for text)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name),
                               F.max(c).alias(max_name or f"max_{c}"))


def conditional_counts(df: DataFrame, by: Column | str, cond: Column,
                       name: str = "category", total: str = "category_count",
                       hits: str = "mans") -> DataFrame:
    """Per group: all rows, and rows where `cond` is true."""
    return df.groupBy(col_of(by).alias(name)).agg(
        F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(cond, F.lit(False))).alias(hits))
