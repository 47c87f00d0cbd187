"""Cleaning and parsing expressions for raw text fields."""

from __future__ import annotations

import sys
import re
import unicodedata

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
register_pickle_by_value(sys.modules[__name__])

ColumnOrName = Column | str

# An ISO date at the start of the text: 'YYYY', 'YYYY-M[M]' or
# 'YYYY-M[M]-D[D]', optionally followed by a space or 'T' and anything.
ISO_DATE_PATTERN = r"(?s)^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[ T].*)?\z"

# Characters other than ASCII letters, digits, underscore and white space.
NON_WORD_PATTERN = r"[^A-Za-z0-9_ \t\n\x0B\f\r]"

# Amount shapes, tested in this order; the first match names the shape.
AMOUNT_SHAPES: tuple[tuple[str, str], ...] = (
    ("plain", r"^-?\d+(\.\d{1,2})?\z"),
    ("padded", r"^\s*-?\d+(\.\d{1,2})?\s*\z"),
    ("sub_cent", r"^\s*-?\d+\.\d{3,}\s*\z"),
    ("thousands", r"^-?\d{1,3}(,\d{3})+(\.\d+)?\z"),
    ("currency", r"^\$(-?\d+(\.\d{1,2})?|-?\d{1,3}(,\d{3})+(\.\d+)?)\z"),
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fallback(*cols: ColumnOrName) -> Column:
    """First non-null of the given texts, chosen before any parsing, so a
    present but malformed value does not fall back."""
    return F.coalesce(*[_col(c) for c in cols])


def iso_date(c: ColumnOrName) -> Column:
    """Date of an ISO date text, null for anything else (never an error)."""
    return F.regexp_extract(_col(c), ISO_DATE_PATTERN, 1).try_cast("date")


def slashed_date(c: ColumnOrName) -> Column:
    """Date of a text 'YYYY/MM/DD' or 'DD/MM/YYYY', null for anything else."""
    c = _col(c)
    year_first = F.regexp_replace(c, r"^(\d{4})/(\d{2})/(\d{2})\z", "$1-$2-$3")
    day_first = F.regexp_replace(c, r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
    return F.when(year_first != c, year_first).when(day_first != c, day_first).try_cast("date")


def trim_white(c: ColumnOrName) -> Column:
    """Outer white space of any kind removed, no-break spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def normalize_code(c: ColumnOrName) -> Column:
    """Province code: lower-case, drop everything but ASCII word characters and
    white space, then trim outer spaces (tabs stay). ' B.C.' gives 'bc'."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), NON_WORD_PATTERN, ""))


def trim_spaces(c: ColumnOrName) -> Column:
    """Outer spaces removed; case and inner text kept."""
    return F.trim(_col(c))


def parse_amount(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Decimal amount of a text, outer white space ignored and rounded half
    away from zero to ``scale`` digits; null for text such as '1,000.00'."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_int(c: ColumnOrName) -> Column:
    """Integer of a text of digits (optionally signed, outer white space
    ignored); null for anything else, including decimals."""
    return _col(c).try_cast("int")


def year_part(c: ColumnOrName) -> Column:
    """Integer of the first four characters of a 'YYYY-MM' period."""
    return parse_int(F.substring(_col(c), 1, 4))


def month_part(c: ColumnOrName) -> Column:
    """Characters six and seven of a 'YYYY-MM' period, as text."""
    return F.substring(_col(c), 6, 2)


def round_half_up(c: ColumnOrName, digits: int = 0) -> Column:
    """Decimal rounding half away from zero (never banker's rounding)."""
    return F.round(_col(c), digits)


def postal_area(c: ColumnOrName) -> Column:
    """First three characters of a postal code after removing all white space
    and upper-casing, when they are letter, digit, letter; else null."""
    head = F.substring(F.upper(F.regexp_replace(_col(c), r"\s+", "")), 1, 3)
    return F.when(head.rlike(r"^[A-Z][0-9][A-Z]$"), head)


def amount_shape(c: ColumnOrName) -> Column:
    """Shape of a raw amount text: 'null', 'plain', 'padded', 'sub_cent',
    'thousands', 'currency' or 'other' (the first that applies)."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit("null"))
    for name, pattern in AMOUNT_SHAPES:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def fold_text(c: ColumnOrName, dashes: bool = False) -> Column:
    """Spelling-insensitive form of a label (see :func:`fold_label`).

    Spark has no Unicode normalisation expression, so this is an
    Arrow-batched pandas UDF; apply it to distinct labels, not to every row.
    """
    return (_fold_dashes if dashes else _fold_plain)(_col(c))


_SPACE_RUN = re.compile(r"\s+")
_DASH = re.compile(r" ?[-‐–—] ?")


def fold_label(text: str | None, dashes: bool = False) -> str | None:
    """Compatibility decomposition with combining marks removed, lower case,
    every run of white space (no-break space included) made one space and
    outer spaces removed. With ``dashes``, hyphens (U+002D, U+2010) and en and
    em dashes become '-' and the spaces around them go. Folding a folded label is a no-op."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    out = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
    out = _SPACE_RUN.sub(" ", out).strip(" ")
    if dashes:
        out = _DASH.sub("-", out)
    return out


@F.pandas_udf(T.StringType())
def _fold_plain(s: pd.Series) -> pd.Series:
    return s.map(lambda v: fold_label(v, False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_dashes(s: pd.Series) -> pd.Series:
    return s.map(lambda v: fold_label(v, True), na_action="ignore")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
