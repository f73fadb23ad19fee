"""Small helpers for building nested Column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it.

    Inside a higher-order function an outer expression would be evaluated again
    for every element; a bound variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text between white space; an empty array for NULL or blank text."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def about(hashed: Column, wanted: int, total: int) -> Column:
    """Whether a row with this 64-bit hash is among about ``wanted`` of ``total`` rows; all are if there are no more."""
    if total <= wanted:
        return F.lit(True)
    return hashed < F.lit((wanted << 64) // total - (1 << 63)).cast("long")
