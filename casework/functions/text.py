"""Parsing of dirty text columns.

Feeds deliver "missing" in three spellings (NULL, an empty string and the word
``null``), numbers with units glued on (``23.4km``, ``40 minutes``) and id lists
as comma-separated text. Everything here is a built-in Spark expression, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the text is NULL, blank, or the word 'null' in any case."""
    t = F.lower(F.trim(_col(c)))
    return F.coalesce((t == F.lit("")) | (t == F.lit("null")), F.lit(True))


def clean_label(c: Column | str) -> Column:
    """Trimmed text, or NULL when the value is missing in any spelling."""
    return F.when(~is_missing_text(c), F.trim(_col(c)))


def first_decimal(c: Column | str, precision: int = 8, scale: int = 2) -> Column:
    """The first number (digits with an optional decimal part) as a decimal."""
    raw = F.regexp_extract(_col(c), r"(\d+(?:\.\d+)?)", 1)
    return F.when(raw != "", raw.try_cast(f"decimal({precision},{scale})"))


def first_whole_number(c: Column | str) -> Column:
    """The first run of digits as an integer, all its digits."""
    raw = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(raw != "", raw.try_cast("int"))


def id_list(c: Column | str) -> Column:
    """A comma list of ids as ``array<int>`` in written order, repeats kept.

    Items are trimmed and kept only when they are whole numbers of int range; a missing
    value in any spelling gives an empty array, never NULL.
    """
    items = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: F.trim(x))
    kept = F.filter(items, lambda x: x.rlike(r"^\d+$"))
    return F.filter(F.transform(kept, lambda x: x.try_cast("int")), lambda x: x.isNotNull())
