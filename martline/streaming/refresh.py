"""Rebuild the hourly snapshot and band mart whenever account files arrive.

For every micro-batch of newly landed files:

1. the batch's lines are staged in partition `batch_id` of a staging table,
   replacing it, so a replayed batch stages the same rows again;
2. for each hour H in which a file of the batch landed, the wide snapshot of
   H (all staged lines landed before the end of H, joined to persons, cards
   and addresses) and the mart of H are rewritten, and no other partition. All
   these hours are written together, so a batch takes two writes, however many
   hours it touches.

Shares do not add up across batches, so each touched hour is recomputed from
all staged rows rather than updated incrementally. The result for an hour
does not depend on how files were grouped into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.functions.time import hour_key
from martline.plans.warehouse import band_marts, wide_rows
from martline.sources.catalog import write_partitions, write_snapshot
from martline.streaming.ingest import landed_accounts


@dataclass
class RefreshTargets:
    """Tables of the refresh job; person, card and address are the static dimensions."""

    person: DataFrame
    card: DataFrame
    address: DataFrame
    staging_table: str
    snapshot_table: str
    mart_table: str


def refresh_batch(spark: SparkSession, targets: RefreshTargets, batch: DataFrame,
                  batch_id: int) -> list[int]:
    """Stage one batch and rebuild every hour it touches; returns those hours."""
    rows = batch.select("guid", "account", "landed_at",
                        hour_key("landed_at").alias("landed_hour"))
    write_snapshot(rows, targets.staging_table, batch_id, column="batch_id")
    staged = spark.table(targets.staging_table)
    hours = sorted(r[0] for r in staged.where(F.col("batch_id") == batch_id)
                   .select("landed_hour").distinct().collect())
    if not hours:
        return hours
    upto = F.filter(F.array(*(F.lit(h).cast("bigint") for h in hours)), lambda h: h >= F.col("landed_hour"))
    rows = wide_rows(targets.person, targets.card, targets.address, staged, "landed_hour")
    wide = rows.withColumn("hour", F.explode(upto)).drop("landed_hour")
    if not spark.catalog.tableExists(targets.snapshot_table):
        write_snapshot(wide.limit(0), targets.snapshot_table, hours[0])  # creating it later would end the observation
    written = Observation()
    # Observed after the shuffle: of a shuffle without rows, Spark drops all that comes before it.
    observed = wide.hint("rebalance", "hour").observe(written, F.min("hour").alias("first"))
    write_partitions(observed, targets.snapshot_table, ["hour"])
    marts = band_marts(spark.table(targets.snapshot_table).where(F.col("hour").isin(hours)))
    write_partitions(marts, targets.mart_table, ["hour"])
    # Hours before the first client's line have no rows, whatever an earlier run left there.
    first = written.get["first"]
    for hour in hours:
        if first is None or hour < first:
            write_snapshot(wide.limit(0), targets.snapshot_table, hour)
            write_snapshot(marts.limit(0), targets.mart_table, hour)
    return hours


def start_mart_refresh(spark: SparkSession, landing_dir: str, targets: RefreshTargets,
                       checkpoint: str, glob: str = "account*.csv",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the refresh stream over the landing folder (available-now trigger)."""
    stream = landed_accounts(spark, landing_dir, glob, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch.sparkSession, targets, batch, batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each).trigger(availableNow=True).start())
