"""Column expressions: parsing, cleaning, bands, hour keys and tokens."""
from martline.functions.cleaning import (
    PLACE_PREFIXES, expand_place_prefix, national_phone, phone_is_valid, suffix_with_id)
from martline.functions.numbers import (
    mean_half_up, parse_long, percent, ratio_half_up, to_decimal, to_long)
from martline.functions.text import blank_to_null, tokens, trim_space

__all__ = [
     "PLACE_PREFIXES", "blank_to_null",
    "expand_place_prefix", "mean_half_up",
    "national_phone", "parse_long", "percent", "phone_is_valid",
    "ratio_half_up", "suffix_with_id", "to_decimal", "to_long", "tokens",
    "trim_space",
]
