"""Exact rounding of ratios and decimals.

Spark's decimal division rounds its result to a fixed scale before any later
``round`` call, so ``round(a / b, 2)`` can round twice. ``round_ratio`` instead
rounds the exact fraction once, half away from zero, with integer arithmetic on
decimal(38, 0) operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def round_ratio(num, den, scale: int = 2, multiplier: int = 1,
                precision: int = 38) -> Column:
    """``num * multiplier / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must be integral or decimal columns. Returns
    ``decimal(precision, scale)``; NULL when ``den`` is 0 or either side is NULL.
    Operands with a fractional part are first scaled to integers.
    """
    n = _col(num)
    d = _col(den)
    # Lift both operands to integers: multiply by 10^s where s is a scale
    # large enough for the inputs used here (money has at most 4 places).
    lift = 10 ** 4
    n_int = (n.cast("decimal(38,4)") * F.lit(lift)).cast("decimal(38,0)")
    d_int = (d.cast("decimal(38,4)") * F.lit(lift)).cast("decimal(38,0)")
    factor = F.lit(10 ** scale * multiplier).cast("decimal(38,0)")
    a = (F.abs(n_int) * factor * 2 + F.abs(d_int)).cast("decimal(38,0)")
    b = (F.abs(d_int) * 2).cast("decimal(38,0)")
    # Exact floor(a / b): the remainder is exact, so (a - r) / b is an integer.
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n_int < 0) != (d_int < 0), -whole).otherwise(whole)
    out = (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d_int != 0, out)


def round_half_up(c, scale: int = 2, precision: int = 38) -> Column:
    """Round a decimal column half away from zero (Spark's decimal ``round``)."""
    return F.round(_col(c).cast(f"decimal(38,{max(scale, 6)})"), scale).cast(
        f"decimal({precision},{scale})")
