"""Exact ratios and cent rounding.

Reports round a mean or a share to two places, half away from zero, from the
exact value. Rounding a double (or a decimal quotient already rounded to a few
places) can land on the wrong side of a ``.xx5`` boundary once counts grow
large, so the quotient is rounded with integer arithmetic instead: for an
integer numerator ``p`` and a positive count ``q``, the rounded quotient is
``sign(p) * floor((2|p| + q) / 2q)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import _col

_WIDE = "decimal(38,0)"


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative integral decimals and positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def round_ratio(num: Column | str, den: Column | str, scale: int = 2, times: int = 1) -> Column:
    """``times * num / den`` rounded half away from zero to ``scale`` places.

    ``num`` must be exact with at most two decimals (a count, an integer sum
    or a money sum) and ``den`` a count. The result is decimal(18, scale),
    null when ``den`` is 0 or null or when ``num`` is null.
    """
    p = (_col(num).cast("decimal(38,2)") * F.lit(10**scale * times)).cast(_WIDE)
    q = _col(den).cast(_WIDE)
    units = _floor_div((F.abs(p) * F.lit(2) + q).cast(_WIDE), (q * F.lit(2)).cast(_WIDE))
    signed = F.when(p < 0, -units).otherwise(units)
    return F.when(q > 0, signed.cast(f"decimal(38,{scale})") / F.lit(10**scale)).cast(
        f"decimal(18,{scale})"
    )
