"""The hourly warehouse on a tiny made-up bank: fan-out, bands, reruns, export, streams."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from martline.plans import warehouse
from martline.session import fresh_database, work_dir
from martline.sources import read_snapshot
from martline.streaming import RefreshTargets, start_account_ingest
from martline.streaming.refresh import refresh_batch

UTC = dt.timezone.utc
# Made-up persons, cards, addresses and account files.
PERSONS = [("p1", "A", "Male", 40), ("p2", "B", "Female", 55), ("p3", "C", "Male", 30)]
CARDS = [(1, "p1", "debit", Decimal("499.99")), (2, "p1", "credit", Decimal("1000.50")),
         (3, "p2", "debit", Decimal("6000.00")), (4, "p3", "debit", None), (5, None, "x", Decimal("1"))]
ADDRESSES = [(10, "p1", "QC", "81000", "X"), (11, "p1", "ON", "10000", "Y"),
             (12, "p2", "QC", "82000", "Z"), (13, "p3", "BC", "90000", "W")]
FILES = [  # (name, landed_at, lines)
    ("account_2024030100_0.csv", dt.datetime(2024, 3, 1, 0, 10, tzinfo=UTC),
     "guid,account\np1,Has Account in foreign bank\np2,None\n"),
    ("account_2024030100_1.csv", dt.datetime(2024, 3, 1, 1, 30, tzinfo=UTC),
     "guid,account\np3,Has Account in foreign bank\np1,\n"),
]


def land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, at, text in files:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(path, (at.timestamp(), at.timestamp()))


def marts(df):
    return sorted((r["hour"], r["category"] or "", str(r["weight"]), str(r["mans_weight"]))
                  for r in df.collect())


def test_audit_reports_missing_and_empty(spark):
    db = fresh_database(spark, "t_audit")
    spark.range(0).write.saveAsTable(f"{db}.empty")
    spark.range(3).write.saveAsTable(f"{db}.three")
    got = {r[0]: (r[1], r[2]) for r in warehouse.audit(spark, ["empty", "three", "nope"], db).collect()}
    assert got == {"empty": (True, 0), "three": (True, 3), "nope": (False, None)}


def test_ingest_resumes_without_reloading(spark):
    folder, table = work_dir(spark, "t_ingest"), f"{fresh_database(spark, 't_ing')}.ods_account"
    ckpt = work_dir(spark, "t_ingest_ckpt")
    land(folder, FILES[:1])
    start_account_ingest(spark, folder, table, ckpt).awaitTermination()
    start_account_ingest(spark, folder, table, ckpt).awaitTermination()
    land(folder, FILES[1:])
    start_account_ingest(spark, folder, table, ckpt).awaitTermination()
    got = spark.table(table)
    assert sorted((r["guid"], r["account"] or "") for r in got.collect()) == [
        ("p1", ""), ("p1", "Has Account in foreign bank"), ("p2", "None"),
        ("p3", "Has Account in foreign bank")]
    assert got.select("ts").distinct().count() == 2


def test_refresh_joins_the_clients_once(spark):
    read, db = spark.sparkContext.accumulator(0), fresh_database(spark, "t_refresh_reads")

    def counted(row):
        read.add(1)
        return row

    person = spark.createDataFrame(spark.sparkContext.parallelize(PERSONS, 2).map(counted), "guid string, full_name string, gender string, age int")
    card = spark.createDataFrame(CARDS, "card_id bigint, guid string, card_type string, amount decimal(12,2)")
    address = spark.createDataFrame(ADDRESSES, "address_id bigint, guid string, province string, zip string, city string")
    targets = RefreshTargets(person, card, address, f"{db}.staged", f"{db}.wide", f"{db}.mart")
    # The first batch has no known client; the second is then replayed with the same lines.
    for number, guids, hours in ((0, ["p9", None], []), (1, ["p8", "p1", "p1"], [2, 3]), (1, ["p8", "p1", "p1"], [2, 3])):
        lines = [(guid, None, dt.datetime(2024, 3, 1, number + n, 5, tzinfo=UTC)) for n, guid in enumerate(guids)]
        read.value = 0
        refresh_batch(spark, targets, spark.createDataFrame(lines, "guid string, account string, landed_at timestamp"), number)
        assert read.value == len(PERSONS)
        for table in (targets.snapshot_table, targets.mart_table):
            assert {r["hour"] for r in spark.table(table).collect()} == {2024030100 + h for h in hours}


def test_band_mart_history_per_hour_and_empty(spark):
    person = spark.createDataFrame(PERSONS, "guid string, full_name string, gender string, age int")
    card = spark.createDataFrame(CARDS, "card_id bigint, guid string, card_type string, amount decimal(12,2)")
    address = spark.createDataFrame(ADDRESSES, "address_id bigint, guid string, province string, zip string, city string")
    lines = spark.createDataFrame(
        [("p1", "Has Account in foreign bank", 2024030100), ("p2", "None", 2024030100),
         ("p3", "Has Account in foreign bank", 2024030101), ("p1", None, 2024030101)],
        "guid string, account string, landed_hour bigint")
    got = marts(warehouse.band_mart_history(person, card, address, lines, [2024030100, 2024030101]))
    assert [m for m in got if m[0] == 2024030100] == [
        (2024030100, "i. <500", "40.00", "100.00"), (2024030100, "iii. 1001-2000", "40.00", "100.00"),
        (2024030100, "vii. 5001-6000", "20.00", "0.00")]
    assert sum(1 for m in got if m[0] == 2024030101) == 4
    assert warehouse.band_mart_history(person, card, address, lines.limit(0), []).count() == 0
