"""Combine one-row results without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames into one row.

    Each frame is padded with typed NULLs for the others' columns, the frames
    are unioned, and one global ``max`` per column keeps the single non-NULL
    value.  This plans as a union and a one-row aggregate, never a cross join.
    """
    fields = [(f, i) for i, fr in enumerate(frames) for f in fr.schema.fields]
    names = [f.name for f, _ in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"column names must be unique across frames: {names}")
    padded = []
    for i, fr in enumerate(frames):
        padded.append(fr.select(*[F.col(f.name) if j == i else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f, j in fields]))
    union = reduce(lambda a, b: a.unionByName(b), padded)
    return union.agg(*[F.max(n).alias(n) for n in names])
