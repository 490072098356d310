"""Column-level helpers: text cleaning, parsing, exact statistics."""

from fuellake.functions.parse import (
    DECIMAL_TYPE,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_month,
    parse_year,
    utc_date,
)
from fuellake.functions.stats import exact_quantiles, ratio, round_half_away, round_ratio
from fuellake.functions.text import (
    UNBRANDED_LABEL,
    clean_text,
    digits_only,
    is_state_code,
    match_key,
)

__all__ = [
    "DECIMAL_TYPE",
    "UNBRANDED_LABEL",
    "clean_text",
    "digits_only",
    "exact_quantiles",
    "is_state_code",
    "match_key",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_month",
    "parse_year",
    "ratio",
    "round_half_away",
    "round_ratio",
    "utc_date",
]
