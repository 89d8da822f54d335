"""Bank clients: their profile, the history of their foreign-account status, and rows that a wide join loses.

Each query is a function of (spark, root), where root is a folder of Parquet
tables named person, card, person_address and account_lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.timeline import status_periods
from martline.session import load

SOURCES = ("person", "card", "person_address", "account_lines")

CLIENT_PROFILE_SQL = """WITH c AS (SELECT guid, count(*) AS n, sum(amount) AS balance FROM card GROUP BY guid),
a AS (SELECT guid, count(*) AS n FROM person_address GROUP BY guid),
t AS (SELECT guid, account FROM account_lines
      QUALIFY row_number() OVER (PARTITION BY guid ORDER BY landed_at DESC, account DESC NULLS LAST) = 1)
SELECT p.guid, p.full_name, p.gender, p.age, coalesce(c.n, 0) AS cards, CAST(c.balance AS DECIMAL(22,2)) AS balance,
  coalesce(a.n, 0) AS addresses, t.account
FROM person p LEFT JOIN c ON c.guid = p.guid LEFT JOIN a ON a.guid = p.guid LEFT JOIN t ON t.guid = p.guid"""

ACCOUNT_STATUS_HISTORY_SQL = """WITH s AS (SELECT guid, landed_at, max(account) AS account FROM account_lines
           WHERE guid IS NOT NULL GROUP BY guid, landed_at),
c AS (SELECT *, row_number() OVER w = 1 OR lag(account) OVER w IS DISTINCT FROM account AS changed
      FROM s WINDOW w AS (PARTITION BY guid ORDER BY landed_at))
SELECT guid, account, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY guid ORDER BY landed_at) AS valid_to
FROM c WHERE changed"""

WIDE_JOIN_LOSSES_SQL = "WITH " + ", ".join(
    f"{t}_ids AS (SELECT DISTINCT guid FROM {t} WHERE guid IS NOT NULL)" for t in SOURCES) + " UNION ALL ".join(
    f""" SELECT '{t}' AS table_name, {', '.join(f'{o}_ids.guid IS NOT NULL AS in_{o}' for o in SOURCES)},
  count(*) AS source_rows
FROM {t} t {' '.join(f'LEFT JOIN {o}_ids ON {o}_ids.guid = t.guid' for o in SOURCES)} GROUP BY ALL""" for t in SOURCES)


def client_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per person: cards, exact balance, addresses and the latest foreign-account status.

    Every other table is reduced to one row per guid before it is joined, so its
    rows never multiply a person or each other. Of account lines that landed at the
    same time the greatest status counts, NULL being the lowest.
    """
    person, card, address, lines = (load(spark, root, name) for name in SOURCES)
    cards = card.groupBy("guid").agg(F.count(F.lit(1)).alias("cards"), F.sum("amount").cast("decimal(22,2)").alias("balance"))
    addresses = address.groupBy("guid").agg(F.count(F.lit(1)).alias("addresses"))
    latest = lines.groupBy("guid").agg(F.max(F.struct("landed_at", "account")).alias("latest"))
    joined = reduce(lambda left, right: left.join(right, "guid", "left"), (cards, addresses, latest), person)
    return joined.select("guid", "full_name", "gender", "age", F.coalesce("cards", F.lit(0)).alias("cards"), "balance",
                         F.coalesce("addresses", F.lit(0)).alias("addresses"), F.col("latest.account").alias("account"))


def account_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The dated foreign-account statuses of every client that account lines name."""
    return status_periods(load(spark, root, "account_lines"), "guid", "account", "landed_at")


def wide_join_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, how many rows find their client in which of the others.

    All rows are tagged with their table and counted per guid in one aggregate; the
    counts tell both where a guid occurs and how many rows it stands for.
    """
    tagged = reduce(DataFrame.unionByName, (load(spark, root, name).select("guid", F.lit(name).alias("table_name"))
                                            for name in SOURCES))
    per_guid = tagged.groupBy("guid").agg(*(F.count_if(F.col("table_name") == name).alias(name) for name in SOURCES))
    flags = [(F.col("guid").isNotNull() & (F.col(name) > 0)).alias(f"in_{name}") for name in SOURCES]
    totals = per_guid.groupBy(*flags).agg(*(F.sum(name).alias(name) for name in SOURCES))
    rows = F.array(*(F.struct(F.lit(name).alias("table_name"), F.col(name).alias("source_rows")) for name in SOURCES))
    in_tables = [f"in_{name}" for name in SOURCES]
    return (totals.select(*in_tables, F.inline(rows)).where("source_rows > 0")
            .select("table_name", *in_tables, "source_rows"))
