"""Exact decimal arithmetic for money and ratios.

Spark rounds decimals half up, but a decimal division is itself rounded to a
fixed scale first, which can push a value across a half-cent boundary.  The
ratio helper here avoids that: it scales numerator and denominator to whole
numbers and rounds the quotient once, in integer arithmetic, so
``round_half_up(factor * num / den, scale)`` is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """Exact truncating division of non-negative whole decimals (b > 0)."""
    return ((a - a % b) / b).cast(_BIG)


def half_up_ratio(num, den, factor: int = 1, num_scale: int = 2, den_scale: int = 0,
                  out_scale: int = 2) -> Column:
    """``factor * num / den`` rounded half up to ``out_scale`` decimals.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for
    counts, 2 for money).  NULL when ``den`` is NULL or zero.
    """
    num, den = _as_col(num), _as_col(den)
    x = ((num * F.lit(10 ** num_scale)).cast(_BIG)
         * F.lit(Decimal(factor * 10 ** (out_scale + den_scale))).cast(_BIG))
    y = (den * F.lit(10 ** den_scale)).cast(_BIG) * F.lit(Decimal(10 ** num_scale)).cast(_BIG)
    ay = F.abs(y)
    safe_den = F.when(ay == 0, F.lit(Decimal(1)).cast(_BIG)).otherwise(ay) * 2
    quotient = _int_div(F.abs(x) * 2 + ay, safe_den)
    signed = F.when((x < 0) != (y < 0), -quotient).otherwise(quotient)
    scaled = signed * F.lit(Decimal(1).scaleb(-out_scale))
    return F.when(y.isNull() | (y == 0), F.lit(None)).otherwise(
        scaled.cast(f"decimal(38,{out_scale})"))


def sql_half_up_ratio(num: str, den: str, factor: int = 1, num_scale: int = 2,
                      den_scale: int = 0, out_scale: int = 2) -> str:
    """DuckDB text of :func:`half_up_ratio`, for oracle queries."""
    x = (f"(CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT)"
         f" * {factor * 10 ** (out_scale + den_scale)})")
    y = f"(CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT) * {10 ** num_scale})"
    q = f"((2 * abs({x}) + abs({y})) // (2 * abs({y})))"
    signed = f"(CASE WHEN ({x} < 0) <> ({y} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS VARCHAR) || 'e-{out_scale}' AS DECIMAL(38,{out_scale})) END)")
