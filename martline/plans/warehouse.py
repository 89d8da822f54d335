"""The bank warehouse: staging, hourly wide snapshot, balance-band mart, export.

Layers, each a catalog table in one database:

* staging (`ods_person`, `ods_card`, `ods_person_address`, `ods_account`):
  full copies of the database tables and of the landed account CSV files,
  each row stamped with the load time `ts`;
* `person_wide`: the hourly snapshot, the inner join of the four staging
  tables on guid without load stamps, partitioned by `hour` (yyyyMMddHH);
* `datamart`: per balance band, the band's share of the hour's wide rows
  (`weight`) and the share of men with a foreign bank account within the
  band (`mans_weight`), partitioned by `hour`;
* an external export table that receives each hour's mart rows.

Every step of a run takes the one hour given by the caller, and every write
replaces exactly that hour, so rerunning an hour changes nothing but the
staging load stamps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions.bands import BAND_LABELS, amount_band
from martline.functions.numbers import percent
from martline.functions.time import hour_end, stamp
from martline.operators.filters import segment
from martline.operators.joins import widen
from martline.sources.catalog import read_snapshot, read_table, write_snapshot, write_table
from martline.sources.files import EXACT_CSV
from martline.sources.jdbc import quote, read_jdbc, replace_slice

MALE = "Male"
FOREIGN_ACCOUNT = "Has Account in foreign bank"
SOURCE_TABLES = ("person", "card", "person_address")
# Column types of the export table: percentages that hold 100.00, a 10-digit hour.
EXPORT_COLUMN_TYPES = "weight DECIMAL(5,2), mans_weight DECIMAL(5,2), hour DECIMAL(10,0)"


def first_character_ranges(column: str, starts: str = "2468ace") -> list[str]:
    """SQL conditions that cut a text key into ranges at the given first characters; each row meets exactly one.

    The first range takes NULL keys too. The default suits keys that begin with a hexadecimal digit.
    """
    # Some databases compare only bounded strings.
    name, edges = f"CAST({quote(column)} AS VARCHAR(100))", [f"'{start}'" for start in starts]
    middle = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(edges, edges[1:])]
    return [f"{name} < {edges[0]} OR {name} IS NULL", *middle, f"{name} >= {edges[-1]}"]


@dataclass
class WarehouseConfig:
    """Where one warehouse reads from and writes to."""

    database: str
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    # Numeric key per source table for parallel range reads (None: one read).
    split_columns: dict = field(default_factory=lambda: {"card": "card_id",
                                                         "person_address": "address_id"})
    # SQL conditions per source table without a numeric key, one read each; every row must meet exactly one.
    split_conditions: dict = field(default_factory=lambda: {"person": first_character_ranges("guid")})
    landing_dir: str | None = None
    account_glob: str = "account*.csv"
    export_table: str = "datamart"

    def staged(self, name: str) -> str:
        return f"{self.database}.ods_{name}"

    @property
    def snapshot_table(self) -> str:
        return f"{self.database}.person_wide"

    @property
    def mart_table(self) -> str:
        return f"{self.database}.datamart"


def wide_rows(person: DataFrame, card: DataFrame, address: DataFrame,
              account: DataFrame | None = None, *keep: str) -> DataFrame:
    """Inner equi-join on guid, guid once, load stamps dropped; `keep` are further columns of the account lines.

    Every matching combination is a row: a person with two cards and two
    addresses gives four. NULL guids never match (Spark filters them before
    the shuffle).
    """
    others = [card, address]
    if account is not None:
        others.append(account.select("guid", "account", *keep))
    return widen(person, others, "guid", drop=("ts",))


def is_foreign_man(gender: Column | str = "gender", account: Column | str = "account") -> Column:
    """Exact test, case and spaces included: a man with a foreign bank account."""
    g = F.col(gender) if isinstance(gender, str) else gender
    a = F.col(account) if isinstance(account, str) else account
    return (g == F.lit(MALE)) & (a == F.lit(FOREIGN_ACCOUNT))


def band_mart(wide: DataFrame, hour: int) -> DataFrame:
    """Mart rows of one hour from its wide rows: (category, weight, mans_weight, hour)."""
    return band_marts(wide.withColumn("hour", F.lit(int(hour)).cast("bigint")))


def band_marts(wide: DataFrame) -> DataFrame:
    """Mart rows of every `hour` from its wide rows: (category, weight, mans_weight, hour).

    One row per hour and band present, a NULL-amount band included. The grouping
    is a partial aggregate down to at most nine rows an hour, so the grand totals
    are a window over those few rows only.
    """
    counts = wide.groupBy("hour", amount_band("amount").alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(is_foreign_man(), F.lit(False))).alias("men"))
    total = F.sum("n").over(Window.partitionBy("hour"))
    return counts.select(
        "category",
        percent(F.col("n"), total).alias("weight"),
        percent(F.col("men"), F.col("n")).alias("mans_weight"),
        "hour")


def wide_factors(person: DataFrame, card: DataFrame, address: DataFrame) -> DataFrame:
    """Per guid and band, the wide rows that one account line gives, and those of men: (guid, category, n, men).

    Wide rows of one guid are every (person, card, address, account line)
    combination, so their number is the product of the per-guid counts. Each
    table is first reduced to one row per guid (per guid and band for cards) by a
    partial aggregate, and only those rows are joined: the fan-out is never built,
    and a guid with a huge number of rows costs no more than any other.
    """
    people = person.groupBy("guid").agg(F.count(F.lit(1)).alias("_people"),
                                        F.count_if(F.col("gender") == MALE).alias("_men"))
    cards = card.groupBy("guid", amount_band("amount").alias("category")).agg(F.count(F.lit(1)).alias("_cards"))
    addresses = address.groupBy("guid").agg(F.count(F.lit(1)).alias("_addresses"))
    places = F.col("_cards") * F.col("_addresses")
    return cards.join(people, "guid").join(addresses, "guid").select(
        "guid", "category", (places * F.col("_people")).alias("n"), (places * F.col("_men")).alias("men"))


def band_counts(factors: DataFrame, account: DataFrame, *by: str) -> DataFrame:
    """Wide rows, and those of men with a foreign account, per band and `by`: (*by, category, n, men).

    `by` are columns of the account lines, over which the counts add up.
    """
    lines = account.groupBy("guid", *by).agg(F.count(F.lit(1)).alias("_lines"),
                                             F.count_if(F.col("account") == FOREIGN_ACCOUNT).alias("_foreign"))
    return factors.join(lines, "guid").groupBy(*by, "category").agg(
        F.sum(F.col("n") * F.col("_lines")).alias("n"), F.sum(F.col("men") * F.col("_foreign")).alias("men"))


def band_counts_from_sources(person: DataFrame, card: DataFrame, address: DataFrame,
                             account: DataFrame) -> DataFrame:
    """Per band, wide rows and rows of men with a foreign account, without building the wide table."""
    return band_counts(wide_factors(person, card, address), account).select(
        "category", F.col("n").alias("category_count"), F.col("men").alias("mans"))


def running_marts(added: DataFrame, hours: DataFrame) -> DataFrame:
    """The band mart of each of the `hours`, from the counts that every hour added: (hour, category, n, men).

    An hour's mart is the running sum of all hours up to it. There are at most nine
    bands an hour, so the running sums take few rows, however many lines were counted.
    """
    bands = F.explode(F.array(*map(F.lit, BAND_LABELS), F.lit(None)))
    wanted = hours.select("hour", bands.alias("category"), F.lit(0).alias("n"), F.lit(0).alias("men"), F.lit(True).alias("_wanted"))
    cells = (added.select("hour", "category", "n", "men", F.lit(False).alias("_wanted")).unionByName(wanted)
             .groupBy("hour", "category").agg(F.sum("n").alias("n"), F.sum("men").alias("men"), F.max("_wanted").alias("_wanted")))
    upto = Window.partitionBy("category").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = cells.select("hour", "category", "_wanted", F.sum("n").over(upto).alias("n"),
                           F.sum("men").over(upto).alias("men")).where("_wanted AND n > 0")
    total = F.sum("n").over(Window.partitionBy("hour"))
    return running.select("category", percent(F.col("n"), total).alias("weight"),
                          percent(F.col("men"), F.col("n")).alias("mans_weight"), F.col("hour").cast("bigint").alias("hour"))


def band_mart_history(person: DataFrame, card: DataFrame, address: DataFrame,
                      account: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """The band mart of every hour in `hours` (default: each with a landing), over the lines landed by its end.

    `account` carries `landed_hour` (the hour key of its file's landing). Counts
    add up over account lines, so each landing hour is counted once and no hour is
    recomputed from scratch.
    """
    lines = account.withColumn("hour", F.col("landed_hour"))
    if hours is None:
        wanted = lines.select("hour").distinct()
    else:
        wanted = account.sparkSession.createDataFrame([(int(h),) for h in hours], "hour bigint")
    return running_marts(band_counts(wide_factors(person, card, address), lines, "hour"), wanted)


# --- pipeline steps -------------------------------------------------------

def load_time(at: dt.datetime | None) -> dt.datetime:
    return at if at is not None else dt.datetime.now(dt.timezone.utc)


def read_source(spark: SparkSession, cfg: WarehouseConfig, table: str) -> DataFrame:
    return read_jdbc(spark, cfg.jdbc_url, table, cfg.jdbc_properties,
                     partition_column=cfg.split_columns.get(table), predicates=cfg.split_conditions.get(table))


def read_landed_accounts(spark: SparkSession, cfg: WarehouseConfig,
                         landed_before: dt.datetime | None = None) -> DataFrame:
    """guid and account of every landed account*.csv file, as text, empty as NULL.

    With `landed_before`, only files whose modification (landing) time is
    earlier are listed; the filter applies while listing, before any read.
    """
    reader_opts = {}
    if landed_before is not None:
        utc = landed_before.astimezone(dt.timezone.utc)
        reader_opts = {"modifiedBefore": utc.strftime("%Y-%m-%dT%H:%M:%S"), "timeZone": "UTC"}
    reader = spark.read
    for k, v in reader_opts.items():
        reader = reader.option(k, v)
    raw = (reader.option("header", True).option("pathGlobFilter", cfg.account_glob)
           .schema("guid string, account string").options(**EXACT_CSV).csv(cfg.landing_dir))
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("guid", "account")])


def stage_sources(spark: SparkSession, cfg: WarehouseConfig, at: dt.datetime | None = None,
                  landed_before: dt.datetime | None = None) -> DataFrame:
    """Replace the four staging tables with stamped full copies; report their row counts."""
    at = load_time(at)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {cfg.database}")
    for table in SOURCE_TABLES:
        write_table(stamp(read_source(spark, cfg, table), at), cfg.staged(table))
    write_table(stamp(read_landed_accounts(spark, cfg, landed_before), at), cfg.staged("account"))
    return staging_report(spark, cfg)


def staging_report(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    parts = [spark.table(cfg.staged(name)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in (*SOURCE_TABLES, "account")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_snapshot(spark: SparkSession, cfg: WarehouseConfig, hour: int) -> None:
    """Write partition `hour` of the wide snapshot from all staged rows."""
    staged = [spark.table(cfg.staged(n)) for n in (*SOURCE_TABLES, "account")]
    write_snapshot(wide_rows(*staged), cfg.snapshot_table, hour)


def load_mart(spark: SparkSession, cfg: WarehouseConfig, hour: int) -> None:
    """Write partition `hour` of the mart from that hour of the snapshot."""
    write_snapshot(band_mart(read_snapshot(spark, cfg.snapshot_table, hour), hour),
                   cfg.mart_table, hour)


def export_mart(spark: SparkSession, cfg: WarehouseConfig, hour: int) -> None:
    """Replace hour `hour` of the external export table by the mart's rows of that hour."""
    rows = read_snapshot(spark, cfg.mart_table, hour).select(
        "category", "weight", "mans_weight", "hour")
    replace_slice(rows, cfg.jdbc_url, cfg.export_table, f"{quote('hour')} = {int(hour)}",
                  cfg.jdbc_properties, EXPORT_COLUMN_TYPES)


def read_export(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    """The export table read back with the mart's column types."""
    df = read_jdbc(spark, cfg.jdbc_url, cfg.export_table, cfg.jdbc_properties)
    return df.select(F.col("category").cast("string"), F.col("weight").cast("decimal(5,2)"),
                     F.col("mans_weight").cast("decimal(5,2)"), F.col("hour").cast("bigint"))


def run_hour(spark: SparkSession, cfg: WarehouseConfig, hour: int,
             at: dt.datetime | None = None) -> None:
    """One hourly run: stage, snapshot, mart and export for `hour`, in that order.

    Only account files landed before the end of the hour are staged, so a
    later rerun of the same hour rebuilds the same snapshot.
    """
    stage_sources(spark, cfg, at, landed_before=hour_end(hour))
    load_snapshot(spark, cfg, hour)
    load_mart(spark, cfg, hour)
    export_mart(spark, cfg, hour)


def run_segment(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    """Copy the three person tables, save their wide join and the target segment; return the segment."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {cfg.database}")
    copies = {}
    for table in SOURCE_TABLES:
        name = f"{cfg.database}.{table}"
        write_table(read_source(spark, cfg, table), name)
        copies[table] = read_table(spark, name)
    wide = wide_rows(copies["person"], copies["card"], copies["person_address"])
    write_table(wide, f"{cfg.database}.person_wide")
    write_table(segment(read_table(spark, f"{cfg.database}.person_wide")),
                f"{cfg.database}.segment")
    return read_table(spark, f"{cfg.database}.segment")


def audit(spark: SparkSession, tables: list[str], database: str | None = None) -> DataFrame:
    """(table_name, table_exists, row_count) per listed name; row_count NULL when missing.

    Names are looked up in `database` when given (else as written) and are
    reported as given. Existence is a catalog lookup; counts of existing
    tables run as one union of count aggregates. Errors other than a missing
    table propagate.
    """
    def qualified(t: str) -> str:
        return f"{database}.{t}" if database else t

    present = [t for t in tables if spark.catalog.tableExists(qualified(t))]
    missing = [t for t in tables if t not in present]
    parts = [spark.table(qualified(t)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.lit(True).alias("table_exists"), "row_count")
             for t in present]
    absent = spark.createDataFrame([(t,) for t in missing], "table_name string").select(
        "table_name", F.lit(False).alias("table_exists"), F.lit(None).cast("bigint").alias("row_count"))
    out = absent
    for p in parts:
        out = out.unionByName(p)
    return out


def write_audit(report: DataFrame, path: str, replace: bool = False) -> None:
    """Save the audit report as text lines 'name,exists,count'.

    With `replace`, the folder's previous report is removed first; otherwise
    the write fails if the folder exists.
    """
    line = F.concat_ws(",", F.col("table_name"), F.col("table_exists").cast("string"),
                       F.coalesce(F.col("row_count").cast("string"), F.lit("")))
    report.select(line.alias("value")).write.mode("overwrite" if replace else "errorifexists").text(path)
