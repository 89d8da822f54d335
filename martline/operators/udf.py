"""Apply a caller's own Python function to a column.

This is the one place where rows go to Python workers. Values travel in Arrow
batches through a pandas UDF; NULLs are passed through without calling the
function, so callers need not guard against None.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PANDAS_DTYPES = {
    T.ByteType: "Int8", T.ShortType: "Int16", T.IntegerType: "Int32", T.LongType: "Int64",
    T.FloatType: "Float32", T.DoubleType: "Float64", T.BooleanType: "boolean",
}


def map_column(df: DataFrame, c: str, fn: Callable[[object], object],
               return_type: T.DataType, name: str | None = None) -> DataFrame:
    """Add `name` (default: replace `c`) holding fn(value) per row, NULL for NULL."""
    dtype = _PANDAS_DTYPES.get(type(return_type), "object")

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        out = values.map(fn, na_action="ignore")
        return out.astype(dtype) if dtype != "object" else out.where(values.notna(), None)

    return df.withColumn(name or c, apply(F.col(c)))
