"""Column binding, typing and required-field checks.

`conform` is the DataFrame counterpart of reading into a typed record: columns
bind by name ignoring case, values are cast to the declared types, and a NULL
in a required field fails the job. The check is a filter with `raise_error`,
so it runs inside the same scan as the cast and survives column pruning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bind(df: DataFrame, name: str) -> str:
    """The stored column name matching `name` ignoring case."""
    hits = [c for c in df.columns if c.lower() == name.lower()]
    if len(hits) != 1:
        raise ValueError(f"column {name!r} matches {hits or 'nothing'} in {df.columns}")
    return hits[0]


def project(df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Select columns by name ignoring case; output uses the stored names."""
    return df.select(*[bind(df, n) for n in keep])


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def require(df: DataFrame, required: Iterable[str], what: str = "row") -> DataFrame:
    """Fail the job if any row has NULL in a required column; rows pass unchanged."""
    required = list(required)
    if not required:
        return df
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    msg = F.lit(f"{what}: NULL in a required field of ({', '.join(required)})")
    return df.where(F.when(missing, F.raise_error(msg)).otherwise(F.lit(True)))


def conform(df: DataFrame, schema: T.StructType,
            casts: Mapping[str, Column] | None = None) -> DataFrame:
    """Bind `df` to `schema`: by name ignoring case, cast, required fields checked.

    Fields with nullable=False are required. `casts` may give a custom
    conversion for a field, as a function of the bound source column.
    """
    casts = dict(casts or {})
    cols = []
    for f in schema.fields:
        src = F.col(bind(df, f.name))
        conv = casts[f.name](src) if f.name in casts else src.cast(f.dataType)
        cols.append(conv.cast(f.dataType).alias(f.name))
    typed = df.select(*cols)
    return require(typed, [f.name for f in schema.fields if not f.nullable], "conform")
