"""Running totals over a whole table, without bringing its rows into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.session import materialize


def with_totals_before(df: DataFrame, order: Sequence[Column], values: Mapping[str, Column]) -> DataFrame:
    """`df` with one column per entry of `values`: the sum of that value over all rows that stand earlier in `order`.

    The rows are sorted into ranges. Each range adds up its own rows, and the
    totals of the ranges, of which there are as many as shuffle partitions, are
    added up among themselves. The values must not be NULL. Rows equal in
    `order` stand one after another, in any order.
    """
    keys = [f"_key{n}" for n in range(len(order))]
    ranges = materialize(df.withColumns(dict(zip(keys, order)) | {f"_add_{name}": v for name, v in values.items()})
                         .repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))

    def before(value: Column, window: Window) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranges.groupBy("_range").agg(*(F.sum(f"_add_{name}").alias(f"_all_{name}") for name in values))
    starts = totals.select("_range", *(before(F.col(f"_all_{name}"), Window.orderBy("_range")).alias(f"_start_{name}")
                                       for name in values))
    inside = Window.partitionBy("_range").orderBy(*keys)
    summed = ranges.withColumns({f"_before_{name}": before(F.col(f"_add_{name}"), inside) for name in values})
    return summed.join(F.broadcast(starts), "_range").select(
        *df.columns, *((F.col(f"_start_{name}") + F.col(f"_before_{name}")).alias(name) for name in values))
