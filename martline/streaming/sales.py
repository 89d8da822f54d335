"""Load the fruit sales feed as its files arrive, each sale once.

A sale may be delivered again in a later file. The table of loaded sales is
partitioned by sale day, and it is all that the job remembers: a micro-batch
looks up its sales only in the days that it has sales of. What is read to find
repeats therefore does not grow with the age of the feed, and a sale that first
arrives very late is still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.plans.fruit import parse_sale_time, typed_sales
from martline.sources.catalog import write_partitions, write_snapshot
from martline.streaming.ingest import MAX_FILE_AGE

SALES_SCHEMA = "order_uuid string, name string, sale_datetime string, quantity int, price double"


def load_sales_batch(table: str, quarantine: str, batch: DataFrame, batch_id: int) -> None:
    """Add the sales of one batch that no earlier batch has; put rows without a valid time in the quarantine table.

    Both tables keep a batch's rows in partitions of its own, which a replay
    replaces with the same rows. Each of the two writes reads the files of the
    batch once; the first also notes the days that the second looks up.
    """
    spark, seen = batch.sparkSession, Observation()
    accepted, rejected = typed_sales(batch)
    if not spark.catalog.tableExists(quarantine):
        write_snapshot(rejected.limit(0), quarantine, batch_id, "batch_id")  # creating it later would end the observation
    _, rejected = typed_sales(batch.observe(seen, F.collect_set(F.to_date(parse_sale_time())).alias("days")))
    write_snapshot(rejected, quarantine, batch_id, "batch_id")
    accepted = accepted.withColumns({"sale_date": F.to_date("sale_ts"), "batch_id": F.lit(batch_id).cast("bigint")})
    if spark.catalog.tableExists(table):
        known = spark.table(table).where(F.col("sale_date").isin(seen.get["days"]) & (F.col("batch_id") < batch_id))
        accepted = accepted.join(known.select("order_uuid"), "order_uuid", "left_anti")
    write_partitions(accepted, table, ["sale_date", "batch_id"])


def start_sales_load(spark: SparkSession, feed_dir: str, table: str, quarantine: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading the Parquet files of the feed folder, oldest first (available-now trigger).

    The checkpoint remembers the files taken; start again with it to go on.
    """
    reader = spark.readStream.schema(SALES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        load_sales_batch(table, quarantine, batch, batch_id)

    return (reader.parquet(feed_dir).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each).trigger(availableNow=True).start())
