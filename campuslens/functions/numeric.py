"""Exact means and decimal rounding.

Stored measures are decimals with two places or integers, so a sum of them is an
exact integer number of hundredths (or units).  Rounded means and rounded
differences of means are computed from those integers with exact integral
division, rounding half away from zero, so a reported figure never depends on
binary floating point or on how many rows a group holds.  Unrounded means are
the double nearest to sum / count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

_D = "decimal(38,0)"


def scaled_sum(c: Column, scale: int) -> Column:
    """Exact sum of the non-NULL values in units of 10^-scale, as decimal(38,0)."""
    return F.sum((c.cast("decimal(20,2)") * F.lit(10 ** scale)).cast(_D)).cast(_D)


def round_fraction(num: Column, den: Column, places: int, scale: int) -> Column:
    """num / (den * 10^scale) rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` are exact integers; NULL when ``den`` is 0 or NULL.
    """
    n = num.cast(_D)
    d = den.cast(_D)
    top = F.abs(n) * F.lit(2 * 10 ** places).cast(_D) + d * F.lit(10 ** scale).cast(_D)
    bottom = d * F.lit(2 * 10 ** scale).cast(_D)
    q = F.call_function("div", top, bottom)
    return F.when(d != 0, F.signum(n) * q.cast("double") / F.lit(float(10 ** places)))


def rounded_mean(c: Column, places: int, scale: int = 2) -> Column:
    """Mean of the non-NULL values rounded half away from zero (NULL if none)."""
    return round_fraction(scaled_sum(c, scale), F.count(c), places, scale)


def mean(c: Column) -> Column:
    """Unrounded mean of the non-NULL values as a double (NULL if none)."""
    return F.sum(c.cast("decimal(20,2)")).cast("double") / F.count(c)


def rounded_delta(sum_now: Column, n_now: Column, sum_prev: Column, n_prev: Column,
                  places: int, scale: int = 2) -> Column:
    """(sum_now / n_now - sum_prev / n_prev) rounded half away from zero.

    Sums are exact scaled sums from :func:`scaled_sum`; the difference is taken
    as one fraction so nothing is rounded before the end.
    """
    num = sum_now.cast(_D) * n_prev.cast(_D) - sum_prev.cast(_D) * n_now.cast(_D)
    den = n_now.cast(_D) * n_prev.cast(_D)
    return round_fraction(num, den, places, scale)


def in_int_range(x: Column) -> Column:
    return (x >= INT_MIN) & (x <= INT_MAX)
