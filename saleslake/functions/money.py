"""Exact money arithmetic on whole cents.

Amounts are stored as doubles holding whole cents. Summing doubles drifts and rounding a double
ratio is engine-specific, so sums and half-up rounding are done on integer cents (bigint), which
stays inside whole-stage codegen and gives the same bits on any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount) -> Column:
    """Amount in dollars (double) to whole cents (bigint); NULL stays NULL."""
    return F.round(_col(amount) * 100).cast("long")


def dollars(cents_col) -> Column:
    """Whole cents (bigint) back to dollars (double)."""
    return _col(cents_col) / F.lit(100.0)


def half_up_div(num, den) -> Column:
    """``num / den`` rounded half away from zero to an integer; ``den`` > 0, else NULL.

    Works on bigint throughout: sign(num) * ((2 * |num| + den) div (2 * den)).
    """
    num, den = _col(num), _col(den)
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -magnitude).otherwise(magnitude))


def sum_cents(amount) -> Column:
    """Aggregate: exact sum of an amount column, in cents."""
    return F.sum(cents(amount))


def money_sum(amount) -> Column:
    """Aggregate: exact sum of an amount column, in dollars."""
    return dollars(sum_cents(amount))


def money_avg(amount, count=None) -> Column:
    """Aggregate: mean amount rounded half-up to the cent (NULL for no rows)."""
    n = F.count(_col(amount)) if count is None else _col(count)
    return dollars(half_up_div(sum_cents(amount), n))


def ratio2(num, den) -> Column:
    """``num / den`` rounded half-up to two places, for integer num and den (NULL if den <= 0)."""
    return half_up_div(_col(num) * 100, den) / F.lit(100.0)


def pct2(part, whole) -> Column:
    """``part * 100 / whole`` rounded half-up to two places, for integer inputs."""
    return half_up_div(_col(part) * 10000, whole) / F.lit(100.0)
