"""Load newly landed account CSV files into a staging table, each file exactly once.

The landing folder is read as a Structured Streaming file source: the
checkpoint remembers which files were taken, so a stopped job resumes with the
files that arrived since and never loads a file twice. Each micro-batch is
stamped with its own batch time (`current_timestamp()` is fixed per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martline.functions.text import blank_to_null
from martline.functions.time import stamp
from martline.sources.files import EXACT_CSV

ACCOUNT_SCHEMA = "guid string, account string"

#: How much older than the newest file taken a file may be when it is first seen. The stream
#: remembers the names of files for that long; older ones would be passed over without an error.
MAX_FILE_AGE = "3650d"


def landed_accounts(spark: SparkSession, landing_dir: str, glob: str = "account*.csv",
                    max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Streaming rows (guid, account, landed_at, file_name) of account files in landing order.

    `landed_at` is the file's modification time, i.e. when it landed.
    Empty values are NULL. Files up to `max_file_age` older than the newest one are taken.
    """
    reader = (spark.readStream.schema(ACCOUNT_SCHEMA).option("header", True)
              .option("pathGlobFilter", glob).option("maxFileAge", max_file_age).options(**EXACT_CSV))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(landing_dir)
    return raw.select(blank_to_null("guid").alias("guid"), blank_to_null("account").alias("account"),
                      raw["_metadata.file_modification_time"].alias("landed_at"),
                      raw["_metadata.file_name"].alias("file_name"))


def start_account_ingest(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                         glob: str = "account*.csv", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream: (guid, account, ts) appended to `table`.

    With `available_now`, the query takes every file present, in batches, and
    stops; run it again later to pick up new files. Otherwise it polls.
    """
    rows = landed_accounts(spark, landing_dir, glob, max_files_per_trigger).select("guid", "account")
    writer = stamp(rows).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.toTable(table)
