"""Field splitting and strict number parsing as Spark column expressions.

Log formats in this project are split the way Java's ``String.split`` does:
inner empty fields are kept and trailing empty fields are dropped.  Spark's
``split`` keeps trailing empties, so the trailing run of delimiters is removed
first.  Numbers are accepted only as an optional sign followed by ASCII
digits that fit the target type; padding, decimals and overflow give NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping inner and dropping trailing empty fields."""
    d = re.escape(delimiter)
    if len(delimiter) == 1:
        trimmed = F.rtrim(_col(text), F.lit(delimiter))
    else:
        trimmed = F.regexp_replace(_col(text), f"(?:{d})+$", "")
    return F.split(trimmed, d, -1)


def split_keep_all(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping every field, trailing empties included."""
    return F.split(_col(text), re.escape(delimiter), -1)


def field(fields: Column, index: int) -> Column:
    """0-based element of a split result; NULL when the array is shorter."""
    return F.get(fields, index)


def one_line(text: Column | str) -> Column:
    """Text for a line of a text file: line breaks inside it are written as in URLs, ``%0D`` and ``%0A``."""
    return F.replace(F.replace(_col(text), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def strict_long(text: Column | str) -> Column:
    """Sign and digits only, within 64 bits, else NULL."""
    c = _col(text)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """Sign and digits only, within 32 bits, else NULL."""
    c = _col(text)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))
