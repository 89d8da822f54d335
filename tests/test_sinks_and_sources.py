"""Round trips and rerun behaviour of files, catalog tables and JDBC."""

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from martline.operators import conform, spread_evenly
from martline.plans.hr import EMPLOYEE_SCHEMA
from martline.session import fresh_database, work_dir
from martline.sources import (
    append_table, read_csv, read_lines, read_numbers, read_snapshot,
    read_table_by_parameter, write_csv, write_even_table, write_lines,
    write_snapshot, write_table)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_snapshot_rerun_replaces_only_that_hour(spark):
    table = f"{fresh_database(spark, 't_snap')}.cards"
    df = spark.range(0, 30).select(F.col("id").alias("card_id"))
    for i, hour in enumerate((2024030100, 2024030101, 2024030102)):
        write_snapshot(df.where(F.col("card_id") % 3 == i), table, hour)
    write_snapshot(df.where(F.col("card_id") % 6 == 1), table, 2024030101)
    write_snapshot(df.where(F.col("card_id") % 6 == 1), table, 2024030101)
    write_snapshot(df.limit(0), table, 2024030102)
    got = spark.table(table)
    assert got.schema["hour"].dataType.simpleString() == "bigint"
    assert rows(read_snapshot(spark, table, 2024030100), "card_id") == [(i,) for i in range(0, 30, 3)]
    assert rows(read_snapshot(spark, table, 2024030101), "card_id") == [(i,) for i in range(1, 30, 6)]
    assert read_snapshot(spark, table, 2024030102).count() == 0


def test_append_keeps_repeated_batches(spark):
    table = f"{fresh_database(spark, 't_append')}.cards"
    df = spark.range(0, 9).select(F.col("id").alias("card_id"),
                                  (F.lit(2024030100) + F.col("id") % 3).alias("hour"))
    for h in (2024030100, 2024030101, 2024030102, 2024030102):
        append_table(df.where(F.col("hour") == h), table, partition_by=["hour"])
    counts = dict(spark.table(table).groupBy("hour").count().collect())
    assert counts == {2024030100: 3, 2024030101: 3, 2024030102: 6}


def test_overwrite_is_seen_by_an_earlier_cached_reader(spark):
    table = f"{fresh_database(spark, 't_over')}.people"
    df = spark.range(0, 10).select(F.col("id").alias("age"))
    write_table(df.where(F.col("age") < 4), table)
    reader = spark.table(table).cache()
    assert reader.count() == 4
    write_table(df, table)
    assert reader.count() == 10
    assert spark.table(table).count() == 10


def test_even_files_have_exact_count_and_balance(spark):
    table = f"{fresh_database(spark, 't_even')}.t"
    df = spark.range(0, 1003, numPartitions=7)
    write_even_table(df, table, 10)
    per_file = spark.table(table).groupBy(F.input_file_name()).count().collect()
    sizes = sorted(r["count"] for r in per_file)
    assert len(sizes) == 10 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 1003
    assert spread_evenly(df, 4).rdd.getNumPartitions() == 4


def test_text_sink_replaces_folder(spark):
    path = work_dir(spark, "t_text")
    os.makedirs(path)
    with open(os.path.join(path, "old.txt"), "w") as f:
        f.write("stale\n")
    lines = spark.createDataFrame([(" a\t",), ("",), ("б в",)], "sentence string")
    with pytest.raises(Exception):
        write_lines(lines, path)
    write_lines(lines, path, replace=True)
    assert rows(read_lines(spark, path), "sentence") == [("",), (" a\t",), ("б в",)]
    assert not os.path.exists(os.path.join(path, "old.txt"))
    one = work_dir(spark, "t_text_one")
    write_lines(lines.repartition(3), one, single_file=True)
    assert len(glob.glob(os.path.join(one, "part-*"))) == 1


def test_number_file_reports_bad_tokens(spark):
    src, rej = work_dir(spark, "t_nums"), work_dir(spark, "t_rej")
    # Made-up number-file lines with bad tokens.
    write_lines(spark.createDataFrame([("1;2",), ("x1",), (" 3 ;",)], "line string"), src)
    assert rows(read_numbers(spark, src, rejects=rej), "value") == [(1,), (2,), (3,)]
    assert rows(spark.read.json(rej), "line", "token") == [("x1", "x1")]


def test_csv_binds_by_name_and_reads_empty_as_null(spark):
    path = work_dir(spark, "t_csv")
    cols = [f.name for f in EMPLOYEE_SCHEMA.fields]
    row = {c: "1" for c in cols}
    row.update(department="d", region="r", education="", gender="m", recruitment_channel="x")
    df = spark.createDataFrame([tuple(row[c] for c in reversed(cols))], [c.upper() for c in reversed(cols)])
    write_csv(df, path)
    got = read_csv(spark, path, schema=EMPLOYEE_SCHEMA).collect()[0]
    assert got["education"] is None and got["employee_id"] == 1 and got["gender"] == "m"


def test_conform_fails_on_null_required_field(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.StringType(), False), T.StructField("b", T.LongType())])
    ok = spark.createDataFrame([("x", "1")], "A string, b string")
    assert conform(ok, schema).collect()[0]["b"] == 1
    bad = spark.createDataFrame([("x", "1"), (None, "2")], "a string, b string")
    with pytest.raises(Exception):
        conform(bad, schema).collect()
    with pytest.raises(Exception):
        conform(bad, schema).count()


def test_sql_scan_by_parameter(spark):
    table = f"{fresh_database(spark, 't_sql')}.addr"
    write_table(spark.range(3).select(F.col("id").alias("address_id")), table)
    assert rows(read_table_by_parameter(spark, table), "address_id") == [(0,), (1,), (2,)]


def test_csv_directory_reads_only_matching_files(spark):
    path = work_dir(spark, "t_land")
    os.makedirs(path)
    for name, text in (("account_1.csv", "guid,account\na,x\nb,\n"), ("other.csv", "guid,account\nz,z\n"),
                       ("notes.txt", "hello\n")):
        with open(os.path.join(path, name), "w") as f:
            f.write(text)
    got = rows(read_csv(spark, path, glob="account*.csv"), "guid", "account")
    assert got == [("a", "x"), ("b", None)]
    assert len(glob.glob(os.path.join(path, "*"))) == 3
