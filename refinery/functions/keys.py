"""Customer key parsing.

A key is valid when the text, without leading and trailing U+0020 spaces, is an
optional sign followed by ASCII digits whose value fits a 32-bit signed integer.
``\\A``/``\\z`` anchor the whole text: Java's ``$`` would also match before a
final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_KEY_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_key(c: Column | str) -> Column:
    """The 32-bit integer key of a raw key text, or NULL when it is not valid."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INT_KEY_PATTERN), text.try_cast("int"))


def is_missing_key(c: Column | str) -> Column:
    """True for NULL, empty or only-space key texts."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def key_reject_reason(c: Column | str) -> Column:
    """'missing' for NULL/empty/blank texts, 'invalid' for other non-keys, NULL for keys."""
    c = _col(c)
    return (F.when(is_missing_key(c), F.lit("missing"))
            .when(int_key(c).isNull(), F.lit("invalid")))


def is_present_key(c: Column | str) -> Column:
    """Not NULL and not exactly the empty string (compared as text, whatever the type)."""
    c = _col(c)
    return c.isNotNull() & (c.cast("string") != F.lit(""))
