"""Compare two versions of a table that has no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.sources.catalog import read_table


def snapshot_changes(spark, table: str, old_hour: int, new_hour: int, column: str = "hour") -> DataFrame:
    """Rows whose number of copies differs between two partitions of a snapshot table.

    Returns the table's other columns with old_copies and new_copies (0 where a row
    is absent). Rows are equal if all columns are, NULL being equal to NULL. Both
    partitions are read in one scan and counted in one aggregate, so a row that is
    repeated very often reaches the shuffle once per task.
    """
    both = read_table(spark, table).where(F.col(column).isin(int(old_hour), int(new_hour)))
    copies = [F.count_if(F.col(column) == int(hour)).alias(name)
              for hour, name in ((old_hour, "old_copies"), (new_hour, "new_copies"))]
    return both.groupBy(*(c for c in both.columns if c != column)).agg(*copies).where("old_copies != new_copies")
