"""Column expressions that clean and parse raw text fields.

Every function maps Columns (or column names) to a Column built from Spark's
built-in expressions, so it stays inside whole-stage code generation.
"""

from donorlens.functions.clean import (
    amount_shape,
    fallback,
    fold_label,
    fold_text,
    iso_date,
    month_part,
    normalize_code,
    parse_amount,
    parse_int,
    postal_area,
    round_half_up,
    slashed_date,
    trim_spaces,
    trim_white,
    utc_date,
    year_part,
)

__all__ = [
    "amount_shape",
    "fallback",
    "fold_label",
    "fold_text",
    "iso_date",
    "month_part",
    "normalize_code",
    "parse_amount",
    "parse_int",
    "postal_area",
    "round_half_up",
    "slashed_date",
    "trim_spaces",
    "trim_white",
    "utc_date",
    "year_part",
]
