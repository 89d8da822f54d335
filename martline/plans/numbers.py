"""Number-file queries over the `number_lines` table (one raw line per row).

A line holds one or more ';'-separated tokens; valid tokens are optional sign
and ASCII digits that fit a signed 64-bit integer. Everything else is a bad
token and takes no part in sums or rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.aggregates import exact_sum, exact_sum_squares
from martline.operators.ranking import kth_largest, top_k
from martline.session import load
from martline.sources.files import number_tokens, read_numbers, write_lines

TOP_K = 55

_WS = r"[\s\pZ\x{85}\x{0B}]"
VALUES_SQL = f"""SELECT CAST(t AS BIGINT) AS value FROM (
  SELECT regexp_replace(unnest(string_split(line, ';')), '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM number_lines)
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL"""

NUMBER_SUM_SQL = f"""SELECT CAST(sum(CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM ({VALUES_SQL})"""

TOP_K_SQL = f"""SELECT position, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS position, value
  FROM ({VALUES_SQL}))
WHERE position <= {TOP_K}"""

SCAN_NUMBER_FILE_SQL = VALUES_SQL

KTH_LARGEST_SQL = f"""SELECT CAST({TOP_K} AS INTEGER) AS k, value FROM ({TOP_K_SQL})
WHERE position = {TOP_K}"""


def values(spark: SparkSession, root: str) -> DataFrame:
    """Valid values of the number lines, one row per token occurrence."""
    return number_tokens(load(spark, root, "number_lines")).where(
        F.col("value").isNotNull()).select("value")


def number_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact total of all valid values, decimal(38,0)."""
    return exact_sum(values(spark, root), "value", "total")


def number_sum_squares(spark: SparkSession, root: str) -> DataFrame:
    """Exact sum of squares of all valid values, as decimal text (may pass 38 digits)."""
    return exact_sum_squares(values(spark, root), "value", "sum_squares")


def largest_values(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k largest valid values with their positions, duplicates kept."""
    return top_k(values(spark, root), "value", k)


def kth_largest_of_arrays(spark: SparkSession, root: str, k: int = 1_000_000) -> DataFrame:
    """The k-th largest valid value of the large number file, without sorting it."""
    numbers = number_tokens(load(spark, root, "number_arrays")).where(F.col("value").isNotNull())
    return kth_largest(numbers, "value", k)


def kth_largest_job(spark, path: str, output: str, rejects: str, k: int = TOP_K,
                    replace: bool = False) -> DataFrame:
    """The batch job: read a number file, write its k-th largest value and its bad tokens.

    The value goes to `output` as one text line; bad tokens go with their
    line to `rejects`. With `replace`, both folders' previous content is
    removed first. Returns the (k, value) row, or no row when the file holds
    fewer than k values.
    """
    result = kth_largest(read_numbers(spark, path, rejects=rejects, replace=replace), "value", k)
    write_lines(result.select(F.col("value").cast("string")), output, replace=replace,
                single_file=True)
    return result
