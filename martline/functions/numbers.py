"""Numeric parsing and exact rounding expressions.

Text numbers arrive from CSV feeds and number files. Parsing is strict and
never raises: a malformed value becomes NULL, so one bad record cannot fail a
job over a whole table. Rounding of ratios is done in integer arithmetic, so
"half up" is exact instead of depending on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martline.functions.text import col_of, trim_space

# An integer token: optional sign and ASCII digits only (no other scripts).
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
# A decimal text: optional sign, ASCII digits and an optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_long(c: Column | str) -> Column:
    """A trimmed integer token as a 64-bit value; NULL when malformed or out of range."""
    t = trim_space(c)
    return F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint"))


def to_long(c: Column | str) -> Column:
    """Text such as '12345' or '-12345.9' as a long, truncated toward zero.

    Only the integer part is cast, so long fractions cannot round the value
    up. 'n/a', empty text, other shapes and NULL give NULL.
    """
    t = trim_space(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("bigint"))


def to_decimal(c: Column | str, scale: int = 18) -> Column:
    """Decimal text as decimal(38, scale); the fraction is cut (not rounded) at `scale`."""
    t = trim_space(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]+)", 1)
    frac = F.regexp_extract(t, r"\.([0-9]+)$", 1)
    text = F.concat(sign, whole, F.lit("."), F.rpad(F.substring(frac, 1, scale), scale, "0"))
    return F.when(t.rlike(DECIMAL_TEXT), text.try_cast(f"decimal(38,{scale})"))


def ratio_half_up(part: Column | str, whole: Column | str, scale: int = 2,
                  factor: int = 1) -> Column:
    """round(factor * part / whole, scale) with exact half-up rounding.

    Works on non-negative integer inputs (counts and sums of counts):
    floor((2 * 10^scale * factor * part + whole) / (2 * whole)) / 10^scale,
    all in decimal(38, 0), so no step is inexact. NULL when whole is 0 or NULL.
    """
    p = col_of(part).cast("decimal(20,0)")
    w = col_of(whole).cast("decimal(20,0)")
    unit = 10 ** scale
    num = p * F.lit(2 * unit * factor).cast("decimal(12,0)") + w
    den = w * F.lit(2).cast("decimal(1,0)")
    # (num - num % den) / den is an exact integer quotient; a plain decimal
    # division would round at six places first and could cross an integer.
    units = ((num - num % den) / den).cast("decimal(38,0)")
    return F.when(w > 0, (units / F.lit(unit)).cast(f"decimal(38,{scale})"))


def percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """Share of `whole` in percent, half up, as decimal(3 + scale, scale); holds 100.00."""
    return ratio_half_up(part, whole, scale, factor=100).cast(f"decimal({3 + scale},{scale})")


def mean_half_up(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Mean of non-negative integers rounded half up, exactly, as a double."""
    return ratio_half_up(total, count, scale).cast("double")
