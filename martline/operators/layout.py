"""Even spreading of rows over an exact number of partitions (and so files).

`repartition(n)` deals rows round-robin from each input partition with its own
starting point, so totals per output partition can differ by more than one.
Here every row gets a global index instead: the input is checkpointed to the
shared folder so its partitions are fixed, per-partition counts give each
partition an offset, and row i goes to bucket i mod n. Buckets are then
hash-distributed under labels observed to land each in its own partition.
Nothing but the per-partition counts (one row per partition) and the n labels
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.session import materialize


def _partition_labels(df: DataFrame, n: int) -> list[int]:
    """For each target partition p, a long that `repartition(n, col)` sends to p.

    Found by observation: a small range of longs is hash-repartitioned into n
    partitions the same way the data will be, and each partition's smallest
    value becomes its label (n values reach the driver).
    """
    spark = df.sparkSession
    probe = (spark.range(0, 64 * n).repartition(n, "id")
             .select("id", F.spark_partition_id().alias("p"))
             .groupBy("p").agg(F.min("id").alias("label")))
    labels = {r["p"]: r["label"] for r in probe.collect()}
    if len(labels) != n:
        raise RuntimeError(f"could not find {n} partition labels")
    return [labels[p] for p in range(n)]


def spread_evenly(df: DataFrame, n: int) -> DataFrame:
    """`df` in exactly n partitions whose row counts differ by at most one."""
    if n < 1:
        raise ValueError("n must be at least 1")
    cols = df.columns
    base = materialize(df)
    idx = base.select("*", F.spark_partition_id().alias("_p"),
                      F.monotonically_increasing_id().alias("_m"))
    sizes = idx.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # One row per input partition, so this unpartitioned window is bounded.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    bucket = F.pmod(F.col("_o") + local, F.lit(n)).cast("int")
    # Labels must be longs, the type they were observed with: ints hash differently.
    labels = F.array(*[F.lit(v).cast("bigint") for v in _partition_labels(df, n)])
    placed = (idx.join(F.broadcast(offsets), "_p")
              .withColumn("_label", F.element_at(labels, bucket + 1)))
    return placed.repartition(n, "_label").select(*cols)
