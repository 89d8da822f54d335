"""Send one side of a join whole to every task, if it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.session import materialize


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """`df` written to the shared folder, and marked for broadcasting if it has at most `most_rows` rows.

    For rows of a few numbers, whose size is known from their count. A larger
    one is left to a join by shuffle.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= most_rows else df
