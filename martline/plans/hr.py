"""HR queries over the `employees` table.

A missing education is reported as 'No info' in every grouping, so
employees without one form their own group instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martline.operators.aggregates import group_stats
from martline.operators.ranking import dense_rank_within
from martline.operators.schema import fill_missing
from martline.session import load

NO_INFO = "No info"
PREVIEW_ROWS = 10

# The HR export's record: required fields are not nullable.
EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType(), False),
    T.StructField("department", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("education", T.StringType(), True),
    T.StructField("gender", T.StringType(), False),
    T.StructField("recruitment_channel", T.StringType(), False),
    T.StructField("no_of_trainings", T.IntegerType(), True),
    T.StructField("age", T.IntegerType(), True),
    T.StructField("previous_year_rating", T.IntegerType(), True),
    T.StructField("length_of_service", T.IntegerType(), True),
    T.StructField("KPIs_met_80", T.IntegerType(), False),
    T.StructField("awards_won", T.IntegerType(), False),
    T.StructField("avg_training_score", T.IntegerType(), False),
])

_COLS = ", ".join(f.name for f in EMPLOYEE_SCHEMA.fields)
_FILLED = _COLS.replace("education", "coalesce(education, 'No info') AS education")

FILL_MISSING_SQL = f"SELECT {_FILLED} FROM employees"

EMPLOYEE_SCORE_RANK_SQL = f"""SELECT *, CAST(dense_rank() OVER (PARTITION BY education, gender
  ORDER BY avg_training_score DESC) AS INTEGER) AS rank FROM ({FILL_MISSING_SQL})"""

EMPLOYEE_AGE_GROUPS_SQL = f"""SELECT department, education, gender, min(age) AS min_age, max(age) AS max_age,
  CAST((200 * sum(age) + count(age)) // (2 * count(age)) AS DOUBLE) / 100 AS avg_age
FROM ({FILL_MISSING_SQL}) GROUP BY department, education, gender
ORDER BY department, education, gender"""

EMPLOYEE_TYPED_LOAD_SQL = f"SELECT {_COLS} FROM employees"


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "employees")


def education_filled(spark: SparkSession, root: str) -> DataFrame:
    """Employees with a missing education shown as 'No info'."""
    return fill_missing(_employees(spark, root), {"education": NO_INFO})


def employee_score_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of training score (highest first) per education and gender."""
    return dense_rank_within(education_filled(spark, root), ["education", "gender"],
                             "avg_training_score", True, "rank")


def employee_age_groups(spark: SparkSession, root: str) -> DataFrame:
    """Youngest, oldest and mean age (half up, 2 places) per department, education, gender."""
    keys = ["department", "education", "gender"]
    stats = group_stats(education_filled(spark, root), keys, "age", scale=2)
    return stats.select(*keys, "min_age", "max_age", "avg_age").orderBy(*keys)


def preview(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n employee rows, in no particular order."""
    return _employees(spark, root).limit(n)
