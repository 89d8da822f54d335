"""Totals up to a moment, status periods, snapshot comparison and late corrections on small rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martline.operators.changes import snapshot_changes
from martline.operators.timeline import status_periods, totals_before
from martline.plans import warehouse
from martline.session import fresh_database
from martline.sources.catalog import read_table, write_partitions, write_snapshot
from martline.streaming.corrections import correct_batch
from martline.streaming.sales import SALES_SCHEMA, load_sales_batch


def day(number: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=number, seconds=second)


def test_totals_before_equal_a_sum_over_pairs(spark):
    draw = random.Random(4)

    def events(n):
        return [(draw.choice("aaab") if draw.random() < 0.95 else None, day(draw.randint(0, 4), draw.randint(0, 30)),
                 draw.randint(1, 5)) for _ in range(n)]

    facts, moments = events(300), events(200) + [("c", day(1), 0), ("a", None, 0)]
    schema = "name string, at timestamp_ntz, rating int"
    got = totals_before(spark.createDataFrame(moments, schema), spark.createDataFrame(facts, schema), "name", "at",
                        {"n": F.lit(1), "total": F.col("rating")})
    expected = {}
    for name, at, _ in moments:
        if name and at:
            before = [rating for other, then, rating in facts if other == name and then < at]
            expected[name, at] = (len(before), sum(before))
    assert {(r.name, r.at): (r.n, r.total) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_totals_before_read_moments_and_facts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    schema = "name string, at timestamp_ntz, rating int"
    moments, facts = (spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema) for rows in (
        [("a", day(2), 0), ("b", day(0), 0), (None, day(1), 0)], [("a", day(0), 3), ("a", day(1), 4), ("b", None, 5), ("c", day(1), 6)]))
    got = totals_before(moments, facts, "name", "at", {"n": F.lit(1), "total": F.col("rating")}).collect()
    assert sorted(map(tuple, got)) == [("a", day(2), 2, 7), ("b", day(0), 0, 0)]
    assert read.value == 7


def test_a_status_that_returns_opens_a_new_period(spark):
    rows = [("g", "A", day(0)), ("g", "A", day(1)), ("g", None, day(2)), ("g", None, day(3)), ("g", "", day(4)),
            ("g", "A", day(5)), ("g", "B", day(5)), ("g", None, day(5)), ("g", "A", day(6)), ("g", "A", day(6)),
            ("h", None, day(1)), (None, "A", day(1))]
    got = status_periods(spark.createDataFrame(rows, "guid string, account string, at timestamp_ntz"), "guid", "account", "at")
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2])) == [
        ("g", "A", day(0), day(2)), ("g", None, day(2), day(4)), ("g", "", day(4), day(5)), ("g", "B", day(5), day(6)),
        ("g", "A", day(6), None), ("h", None, day(1), None)]


def test_snapshot_changes_count_copies(spark):
    table = f"{fresh_database(spark, 'changes')}.t"
    old, new = [("a", 1)] * 3 + [("b", None), ("c", 1)], [("a", 1)] + [("b", None)] * 2 + [("c", 1), ("C", 1)]
    for hour, rows in ((1, old), (2, new), (3, [("other", 0)])):
        write_snapshot(spark.createDataFrame(rows, "x string, y int"), table, hour)
    got = {tuple(r) for r in snapshot_changes(spark, table, 1, 2).collect()}
    assert got == {("a", 1, 3, 1), ("b", None, 1, 2), ("C", 1, 0, 1)}
    assert {(x, y, new, old) for x, y, old, new in got} == {tuple(r) for r in snapshot_changes(spark, table, 2, 1).collect()}


def test_partitions_without_new_rows_stay(spark):
    table = f"{fresh_database(spark, 'partitions')}.t"
    for rows in ([(1, 1), (2, 2)], [(3, 2), (4, 3)], [(3, 2), (4, 3)]):
        write_partitions(spark.createDataFrame(rows, "v int, p int"), table, ["p"])
    assert sorted(map(tuple, read_table(spark, table).collect())) == [(1, 1), (3, 2), (4, 3)]


#: (guid, account, landing hour of the day, file name). The second file belongs to hour 0 but lands in hour 2.
LANDED = [("p", warehouse.FOREIGN_ACCOUNT, 0, "account_2024010100_1.csv"), ("q", None, 2, "account_2024010100_2.csv"),
          ("q", None, 1, "account_2024010101_1.csv"), ("unknown", None, 3, "account_2024013303_1.csv")]


@pytest.mark.parametrize("batches", [[[0], [2], [1], [3]], [[0, 1, 2, 3]], [[0], [2, 1], [2, 1], [3]]])
def test_a_late_file_corrects_all_later_hours(spark, batches):
    person = spark.createDataFrame([("p", "Male"), ("q", "Female")], "guid string, gender string")
    card = spark.createDataFrame([("p", 100), ("q", 700)], "guid string, amount int")
    address = spark.createDataFrame([("p",), ("q",), ("q",)], "guid string")
    factors, db = warehouse.wide_factors(person, card, address), fresh_database(spark, "corrections")
    numbers = {}
    for batch in batches:
        rows = [(guid, account, dt.datetime(2024, 1, 1, hour, 30, tzinfo=dt.timezone.utc), name)
                for guid, account, hour, name in (LANDED[n] for n in batch)]
        landed = spark.createDataFrame(rows, "guid string, account string, landed_at timestamp, file_name string")
        # The same files again are a replay, with the same number.
        correct_batch(factors, f"{db}.counts", f"{db}.mart", landed, numbers.setdefault(tuple(batch), len(numbers)))
    got = {(r.hour % 100, r.category): tuple(None if x is None else float(x) for x in
                                             (r.published_weight, r.published_mans_weight, r.weight, r.mans_weight))
           for r in read_table(spark, f"{db}.mart").collect()}
    low, high = "i. <500", "ii. 500-1000"
    assert got == {
        (0, low): (100.0, 100.0, 33.33, 100.0), (0, high): (None, None, 66.67, 0.0),
        (1, low): (33.33, 100.0, 20.0, 100.0), (1, high): (66.67, 0.0, 80.0, 0.0),
        (3, low): (20.0, 100.0, 20.0, 100.0), (3, high): (80.0, 0.0, 80.0, 0.0)}


def test_sales_delivered_again_are_loaded_once(spark):
    db = fresh_database(spark, "sales")
    first, late, again = (("a", "fig", "2024-01-05 10:00:00", 1, 1.0), ("b", "fig", "2023-01-01 10:00:00", 1, 1.0),
                          ("c", None, "2024-01-06 00:00:00", None, None))
    bad = ("d", "fig", "yesterday", 1, 1.0)
    for number, rows in ((0, [first, first, bad]), (1, [first, late, again]), (1, [first, late, again]), (2, [late, again, bad])):
        load_sales_batch(f"{db}.sales", f"{db}.rejected", spark.createDataFrame(rows, SALES_SCHEMA), number)
    assert Counter(r.order_uuid for r in read_table(spark, f"{db}.sales").collect()) == {"a": 1, "b": 1, "c": 1}
    rejected = read_table(spark, f"{db}.rejected").drop("batch_id")
    assert [*map(tuple, rejected.collect())] == [bad, bad]


def test_a_batch_of_sales_is_read_once_for_each_table(spark):
    db, read = fresh_database(spark, "sales_read"), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    first, again, unnamed, bad = (("a", "fig", "2024-01-05 10:00:00", 1, 1.0), ("b", "fig", "2024-01-06 10:00:00", 1, 1.0),
                                  (None, None, "2024-01-06 10:00:00", None, None), ("d", "fig", None, 1, 1.0))
    load_sales_batch(f"{db}.sales", f"{db}.rejected", spark.createDataFrame([first, unnamed], SALES_SCHEMA), 0)
    # A batch without rows, one without a valid time, and one whose quarantine table is gone.
    for number, rows in ((1, []), (2, [bad]), (3, [first, first, again, unnamed, bad])):
        if number == 3:
            spark.sql(f"DROP TABLE {db}.rejected")
        batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SALES_SCHEMA)
        read.value = 0
        load_sales_batch(f"{db}.sales", f"{db}.rejected", batch, number)
        assert read.value == 2 * len(rows)
    assert Counter(r.order_uuid for r in read_table(spark, f"{db}.sales").collect()) == {"a": 1, "b": 1, None: 2}
    assert [*map(tuple, read_table(spark, f"{db}.rejected").drop("batch_id").collect())] == [bad]
