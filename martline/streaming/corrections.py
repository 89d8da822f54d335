"""Keep the hourly band marts right when account files land late.

An hour's mart is published from the lines that landed by its end. A file that
belongs to the hour but lands later changes the mart of that hour and of every
later one. Counts add up over account lines, so each micro-batch stores only
what its own lines add per hour, in its own partition of a small table of
counts; the marts of all hours from the earliest one touched follow from running
sums over that table. No batch reads the lines of another, and a replayed batch
replaces its partition, so neither replays nor the grouping of files into
batches change the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.functions.time import hour_key, named_hour
from martline.plans.warehouse import band_counts, running_marts, wide_factors
from martline.session import materialize
from martline.sources.catalog import write_partitions, write_snapshot
from martline.streaming.ingest import landed_accounts


def corrected_marts(counts: DataFrame) -> DataFrame:
    """Both marts of every hour to which a line belongs, side by side.

    `counts` are rows of (belongs, landed, category, n, men). Returns hour, category,
    published_weight and published_mans_weight (over what landed by the hour's end),
    weight and mans_weight (over what belongs to the hour or an earlier one). A mart
    without a category has NULL shares in its row.
    """
    hours = counts.select(F.col("belongs").alias("hour")).distinct()
    published, corrected = (running_marts(counts.withColumn("hour", F.col(of)), hours) for of in ("landed", "belongs"))
    published = published.withColumnsRenamed({"weight": "published_weight", "mans_weight": "published_mans_weight"})
    stacked = published.unionByName(corrected, allowMissingColumns=True)
    shares = ("published_weight", "published_mans_weight", "weight", "mans_weight")
    return stacked.groupBy("hour", "category").agg(*(F.max(name).alias(name) for name in shares))


def correct_batch(factors: DataFrame, counts_table: str, mart_table: str, batch: DataFrame, batch_id: int) -> None:
    """Store what one batch of landed lines adds, and rewrite the marts of its earliest hour and all later ones."""
    spark, landed = batch.sparkSession, hour_key("landed_at")
    lines = batch.select("guid", "account", F.coalesce(named_hour("file_name", "account_"), landed).alias("belongs"),
                         landed.alias("landed"))
    # Lines without a client add nothing, but their hour has a mart all the same.
    seen = lines.select("belongs", "landed", F.lit(None).cast("string").alias("category"), F.lit(0).alias("n"),
                        F.lit(0).alias("men")).distinct()
    write_snapshot(band_counts(factors, lines, "belongs", "landed").unionByName(seen), counts_table, batch_id, "batch_id")
    counts = spark.table(counts_table)
    first = counts.where(F.col("batch_id") == batch_id).agg(F.min(F.least("belongs", "landed"))).first()[0]
    if first is not None:
        write_partitions(corrected_marts(counts).where(F.col("hour") >= first), mart_table, ["hour"])


def start_mart_corrections(spark: SparkSession, landing_dir: str, person: DataFrame, card: DataFrame, address: DataFrame,
                           counts_table: str, mart_table: str, checkpoint: str, glob: str = "account*.csv",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the correction stream over the landing folder (available-now trigger).

    Clients, cards and addresses are those of the start. Start it again with the
    same tables and checkpoint to take the files that have landed since.
    """
    factors = materialize(wide_factors(person, card, address))

    def each(batch: DataFrame, batch_id: int) -> None:
        correct_batch(factors, counts_table, mart_table, batch, batch_id)

    stream = landed_accounts(spark, landing_dir, glob, max_files_per_trigger)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each).trigger(availableNow=True).start())
