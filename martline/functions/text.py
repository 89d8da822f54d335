"""Text expressions: Unicode-aware tokenising and trimming.

Everything here is a native Column expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `(?U)` switches Java regex classes to Unicode: `\s` then covers the no-break
# space and other Unicode white space, not only ASCII blanks.
TOKEN_PATTERN = r"(?U)\S+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order.

    Case and punctuation stay in the token, and a blank line gives an empty
    array rather than empty strings (which a plain `split` would leave).
    """
    return F.regexp_extract_all(col_of(c), F.lit(TOKEN_PATTERN), 0)


def letter_runs(c: Column | str) -> Column:
    """Maximal runs of Unicode letters, combining marks and decimal digits, in order, as written."""
    return F.regexp_extract_all(col_of(c), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, as CSV readers report missing values."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)
