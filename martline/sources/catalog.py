"""Warehouse (catalog) tables: full replace, append, and hourly snapshots.

Snapshot tables are partitioned by an hour key. Writing an hour uses a static
`INSERT OVERWRITE ... PARTITION (hour = h)`, which replaces exactly that
partition, clears it when the new rows are empty, and leaves every other hour
alone, so an hourly job can be rerun safely.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.layout import spread_evenly


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by (qualified) name."""
    return spark.table(name)


def read_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Any SQL text; pass table names as `IDENTIFIER(:name)` parameters, not by formatting."""
    return spark.sql(query, args=args)


def read_table_by_parameter(spark: SparkSession, table: str) -> DataFrame:
    """All columns of the table named by a parameter, through parameterised SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": table})


def read_snapshot(spark: SparkSession, table: str, hour: int, column: str = "hour") -> DataFrame:
    """One hourly partition of a snapshot table; the filter prunes partitions at planning time."""
    return spark.table(table).where(F.col(column) == F.lit(int(hour)).cast("bigint"))


def columns_of(table: str, df: DataFrame, besides: tuple[str, ...] = ()) -> list[str]:
    """The table's columns in order, without `besides`; an error if `df` has others, which would be lost."""
    columns = [c for c in df.sparkSession.table(table).columns if c not in besides]
    known = {c.lower() for c in columns}
    new = [c for c in df.columns if c.lower() not in known]
    if new:
        raise ValueError(f"table {table} has no column {', '.join(new)}; add it to the table or drop it from the rows")
    return columns


def write_table(df: DataFrame, name: str) -> None:
    """Replace a table's rows with `df` and refresh cached metadata for readers.

    An existing table keeps its definition and location (INSERT OVERWRITE);
    a missing one is created.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.select(*columns_of(name, df)).write.insertInto(name, overwrite=True)
    else:
        df.write.mode("overwrite").saveAsTable(name)
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table (partitioned by `partition_by`) if absent."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.select(*columns_of(name, df)).write.insertInto(name, overwrite=False)
    else:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
    spark.catalog.refreshTable(name)


def write_snapshot(df: DataFrame, table: str, hour: int, column: str = "hour") -> None:
    """Replace partition `column = hour` of `table` with the rows of `df`.

    The table is created (partitioned by `column`, a bigint) on first use. An
    empty `df` leaves the hour empty; other hours are never touched.
    """
    spark = df.sparkSession
    data = df.drop(column) if column in df.columns else df
    if not spark.catalog.tableExists(table):
        (data.limit(0).withColumn(column, F.lit(int(hour)).cast("bigint"))
         .write.partitionBy(column).saveAsTable(table))
    cols = columns_of(table, data, (column,))
    view = f"_snapshot_{uuid.uuid4().hex}"
    data.select(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {int(hour)}) "
                  f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def write_partitions(df: DataFrame, table: str, partition_by: list[str]) -> None:
    """Replace the partitions of `table` for which `df` has rows; others stay as they are.

    The table is created on first use. Writing the same rows again changes nothing.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.limit(0).write.partitionBy(*partition_by).saveAsTable(table)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode, "static")
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*columns_of(table, df)).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    spark.catalog.refreshTable(table)


def write_even_table(df: DataFrame, name: str, files: int) -> None:
    """Replace table `name` with exactly `files` data files whose row counts differ by at most one."""
    spread_evenly(df, files).write.mode("overwrite").saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)
