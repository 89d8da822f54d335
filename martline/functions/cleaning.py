"""Record-cleaning expressions for the people and HR feeds.

All are native Column expressions: regular expressions, substrings and
`when` chains, evaluated in the JVM with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martline.functions.text import col_of

# A valid stored phone: '+7' and exactly ten ASCII digits. `\z` anchors at the
# very end (Java's `$` would also accept a trailing line break).
PHONE_PATTERN = r"\A\+7[0-9]{10}\z"

# Settlement-type abbreviations at the start of a place name and their full
# words: town, village, collective farm, rural village, settlement.
PLACE_PREFIXES = (
    ("г.", "город"),
    ("д.", "деревня"),
    ("клх", "колхоз"),
    ("с.", "село"),
    ("п.", "поселок"),
)


def national_phone(c: Column | str, compat: bool = False) -> Column:
    """Phone digits as '8-(XXX)-XXX-XX-XX', or NULL when not a Russian number.

    Only ASCII digits are kept. Ten digits, or eleven starting with 7 or 8,
    are accepted and their last ten are formatted; anything else is NULL.
    With `compat`, the older rule is reproduced instead: a 7 is put in front
    of every digit string and characters 2..11 are formatted, so a full
    '+7' number shifts right and loses its last digit.
    """
    d = F.regexp_replace(col_of(c), "[^0-9]", "")
    if compat:
        s = F.concat(F.lit("7"), d)
        return F.concat(F.lit("8-("), F.substring(s, 2, 3), F.lit(")-"), F.substring(s, 5, 3),
                        F.lit("-"), F.substring(s, 8, 2), F.lit("-"), F.substring(s, 10, 2))
    n = F.length(d)
    ok = (n == 10) | ((n == 11) & (F.substring(d, 1, 1).isin("7", "8")))
    t = F.substring(d, -10, 10)
    formatted = F.concat(
        F.lit("8-("), F.substring(t, 1, 3), F.lit(")-"), F.substring(t, 4, 3),
        F.lit("-"), F.substring(t, 7, 2), F.lit("-"), F.substring(t, 9, 2))
    return F.when(ok, formatted)


def phone_is_valid(c: Column | str) -> Column:
    """True for '+7' and ten digits; NULL phones count as invalid (False)."""
    return F.coalesce(col_of(c).rlike(PHONE_PATTERN), F.lit(False))


def expand_place_prefix(c: Column | str, prefixes=PLACE_PREFIXES, compat: bool = False) -> Column:
    """Replace a leading settlement abbreviation by its full word, ignoring case.

    The prefix is compared literally (its dot is a dot), so 'ст. Луга' or
    'Самара' stay unchanged; the rest of the text is kept as it is. With
    `compat`, a dot matches any character, as in the older rule, so
    'Самара' becomes 'селомара'.
    """
    c = col_of(c)
    out = c
    for abbr, word in reversed(prefixes):
        n = len(abbr)
        head = F.lower(F.substring(c, 1, n))
        rest = F.substring(c, n + 1, 1 << 30)
        if compat and abbr.endswith("."):
            hit = (F.lower(F.substring(c, 1, n - 1)) == F.lit(abbr[:-1].lower())) & (F.length(c) >= n)
        else:
            hit = head == F.lit(abbr.lower())
        out = F.when(hit, F.concat(F.lit(word), rest)).otherwise(out)
    return out


def suffix_with_id(name: Column | str, ident: Column | str, sep: str = "-") -> Column:
    """'name-id'; a NULL name reads as empty text, giving '-id'."""
    return F.concat(F.coalesce(col_of(name), F.lit("")), F.lit(sep), col_of(ident).cast("string"))
