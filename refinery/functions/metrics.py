"""Arithmetic helpers for KPI columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """``round(part / whole * 100, scale)`` in double precision, half up; NULL when whole is 0.

    The operand order is part of the definition: ``part / whole * 100`` and
    ``100 * part / whole`` round differently for some pairs.
    """
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), scale)


def ratio_pct(part: Column, whole: Column) -> Column:
    """Unrounded ``part / whole * 100``; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
