"""People-register queries: filters, contact cleaning, composite joins and statistics.

Each query is a function of (spark, root) over the Parquet table `people`
(fio, age, city, hobby, phone). "Town dwellers" are people whose city starts
with the town abbreviation 'г.' exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions.cleaning import expand_place_prefix, national_phone
from martline.operators.aggregates import count_and_max, distinct_counts, group_stats
from martline.operators.filters import filter_people, format_violations, in_town, outside_town
from martline.operators.ranking import dense_rank_within
from martline.operators.schema import project
from martline.operators.udf import map_column
from martline.session import fresh_database, load
from martline.sources.catalog import read_table, write_even_table

COOKING = "кулинария"

FILTER_PEOPLE_SQL = """SELECT * FROM people
WHERE contains(fio, 'Петр') AND age BETWEEN 20 AND 30 AND starts_with(city, 'г.')"""

VALIDATE_PHONE_FORMAT_SQL = r"""SELECT * FROM people
WHERE NOT coalesce(regexp_full_match(phone, '\+7[0-9]{10}'), false)"""

_NATIONAL = """CASE WHEN length(d) = 10 OR (length(d) = 11 AND left(d, 1) IN ('7', '8'))
  THEN '8-(' || substr(right(d, 10), 1, 3) || ')-' || substr(right(d, 10), 4, 3) || '-'
       || substr(right(d, 10), 7, 2) || '-' || substr(right(d, 10), 9, 2) END"""
_WITH_DIGITS = "(SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM people)"

CLEAN_PHONE_SQL = f"SELECT phone, {_NATIONAL} AS phone_national FROM {_WITH_DIGITS}"

_CITY_FULL = """CASE WHEN lower(left(city, 2)) = 'г.' THEN 'город' || substr(city, 3)
  WHEN lower(left(city, 2)) = 'д.' THEN 'деревня' || substr(city, 3)
  WHEN lower(left(city, 3)) = 'клх' THEN 'колхоз' || substr(city, 4)
  WHEN lower(left(city, 2)) = 'с.' THEN 'село' || substr(city, 3)
  WHEN lower(left(city, 2)) = 'п.' THEN 'поселок' || substr(city, 3)
  ELSE city END"""

CLEAN_PLACE_PREFIX_SQL = f"SELECT city, {_CITY_FULL} AS city_full FROM people"

PEOPLE_CONTACT_CLEANUP_SQL = f"""SELECT fio, age, {_CITY_FULL} AS city, hobby, {_NATIONAL} AS phone
FROM {_WITH_DIGITS}"""

_TOWN = "starts_with(city, 'г.')"
_PAIRS = f"SELECT DISTINCT hobby, age FROM people WHERE NOT coalesce({_TOWN}, false)"
JOIN_INNER_COMPOSITE_SQL = f"""SELECT l.*, r.hobby AS right_hobby, r.age AS right_age
FROM (SELECT * FROM people WHERE {_TOWN}) l JOIN ({_PAIRS}) r ON l.hobby = r.hobby AND l.age = r.age"""

JOIN_LEFT_COMPOSITE_SQL = f"""SELECT l.*, r.hobby AS right_hobby, r.age AS right_age
FROM (SELECT * FROM people WHERE {_TOWN}) l LEFT JOIN ({_PAIRS}) r
  ON l.hobby = r.hobby AND l.age = r.age"""

AGG_JOIN_STATS_SQL = f"""SELECT hobby, avg(age) AS avg_age, max(age) AS max_age
FROM ({JOIN_INNER_COMPOSITE_SQL}) GROUP BY hobby"""

UNION_ALL_SQL = f"""SELECT * FROM people WHERE age < 40
UNION ALL SELECT * FROM people WHERE {_TOWN}
UNION ALL SELECT * FROM people WHERE hobby = 'кулинария'"""

DISTINCT_HOBBY_AGE_PAIRS_SQL = "SELECT DISTINCT hobby, age FROM people"

HOBBY_DISTINCT_AGES_SQL = f"""SELECT hobby, count(DISTINCT age) AS total FROM people WHERE {_TOWN}
GROUP BY hobby ORDER BY total DESC"""

HOBBY_AGE_STATS_SQL = f"""SELECT hobby, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM ({UNION_ALL_SQL}) GROUP BY hobby"""

SORT_PEOPLE_SQL = "SELECT * FROM people ORDER BY hobby ASC NULLS FIRST, age DESC NULLS LAST"

PROJECT_COLUMNS_SQL = "SELECT fio, age, phone FROM people"

PEOPLE_AGE_RANK_SQL = """SELECT *, CAST(dense_rank() OVER (PARTITION BY hobby ORDER BY age DESC NULLS LAST)
  AS INTEGER) AS age_rank FROM people"""

UDF_MAP_COLUMN_SQL = "SELECT hobby, CAST(length(hobby) AS INTEGER) AS hobby_length FROM people"

CITY_COUNT_MAX_NAME_SQL = """SELECT city, count(*) AS row_count, max(fio) AS max_fio
FROM people GROUP BY city"""


def _people(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "people")


def people_filter(spark: SparkSession, root: str) -> DataFrame:
    """Town dwellers aged 20..30 whose name contains 'Петр'."""
    return filter_people(_people(spark, root))


def phone_format_violations(spark: SparkSession, root: str) -> DataFrame:
    """People whose phone is not '+7' and ten digits (NULL included)."""
    return format_violations(_people(spark, root))


def clean_phone(spark: SparkSession, root: str) -> DataFrame:
    """Each phone with its national form '8-(XXX)-XXX-XX-XX', or NULL."""
    return _people(spark, root).select("phone", national_phone("phone").alias("phone_national"))


def clean_place_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each city with its settlement abbreviation written out."""
    return _people(spark, root).select("city", expand_place_prefix("city").alias("city_full"))


def people_contact_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Every person with a national-format phone and a written-out city."""
    p = _people(spark, root)
    return p.select("fio", "age", expand_place_prefix("city").alias("city"), "hobby",
                    national_phone("phone").alias("phone"))


def _town_and_pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = _people(spark, root)
    pairs = (outside_town(p).select(F.col("hobby").alias("right_hobby"),
                                    F.col("age").alias("right_age")).distinct())
    return in_town(p), pairs


def _composite(spark: SparkSession, root: str, how: str) -> DataFrame:
    town, pairs = _town_and_pairs(spark, root)
    cond = (F.col("hobby") == F.col("right_hobby")) & (F.col("age") == F.col("right_age"))
    return town.join(pairs, cond, how).select(*town.columns, "right_hobby", "right_age")


def join_inner_composite(spark: SparkSession, root: str) -> DataFrame:
    """Town dwellers matched to the (hobby, age) pairs seen outside towns."""
    return _composite(spark, root, "inner")


def join_left_composite(spark: SparkSession, root: str) -> DataFrame:
    """As the inner match, keeping unmatched town dwellers with NULL pair columns."""
    return _composite(spark, root, "left")


def agg_join_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and maximum age per hobby over the matched rows."""
    return join_inner_composite(spark, root).groupBy("hobby").agg(
        F.avg("age").alias("avg_age"), F.max("age").alias("max_age"))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Three overlapping subsets stacked by position, duplicates kept."""
    p = _people(spark, root)
    parts = [p.where(F.col("age") < 40), in_town(p), p.where(F.col("hobby") == COOKING)]
    return reduce(DataFrame.union, parts)


def distinct_hobby_age_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (hobby, age) pairs, NULL counted as a value."""
    return _people(spark, root).select("hobby", "age").distinct()


def hobby_distinct_ages(spark: SparkSession, root: str) -> DataFrame:
    """Per hobby, the number of distinct ages among town dwellers, largest first."""
    counts = distinct_counts(in_town(_people(spark, root)), ["hobby"], "age", "total")
    return counts.orderBy(F.col("total").desc())


def hobby_age_stats(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean, min and max age per hobby over the stacked subsets."""
    return group_stats(union_all(spark, root), ["hobby"], "age").select(
        "hobby", "avg_age", "min_age", "max_age")


def sort_people(spark: SparkSession, root: str) -> DataFrame:
    """All people by hobby ascending (NULL first), then age descending (NULL last)."""
    return _people(spark, root).orderBy(F.col("hobby").asc_nulls_first(),
                                        F.col("age").desc_nulls_last())


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Name, age and phone, bound ignoring case."""
    return project(_people(spark, root), ["FIO", "Age", "phone"])


def people_age_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of age within each hobby, oldest first, NULL ages last."""
    return dense_rank_within(_people(spark, root), ["hobby"], "age", True, "age_rank")


def udf_map_column(spark: SparkSession, root: str) -> DataFrame:
    """A caller's Python function (here: text length in code points) applied to hobby."""
    p = _people(spark, root).select("hobby")
    return map_column(p, "hobby", len, T.IntegerType(), "hobby_length")


def city_count_max_name(spark: SparkSession, root: str, files: int = 10) -> DataFrame:
    """Per city, people count and greatest name, saved as `files` even files and read back."""
    stats = count_and_max(_people(spark, root), ["city"], "fio", "row_count", "max_fio")
    table = f"{fresh_database(spark, 'city_stats')}.city_count_max_name"
    write_even_table(stats, table, files)
    return read_table(spark, table)
