"""Vectors of integers: exact sums and products, whatever the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def padded(vector: Column, length: int) -> Column:
    """The vector, filled up with zeros to ``length`` components."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(vector)))
