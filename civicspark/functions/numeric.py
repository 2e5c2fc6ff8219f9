"""Exact and float rounding.

Two rounding conventions appear in the source analyses and both are kept:

* SQL-style percentages over integer counts, rounded half away from zero on the exact
  quotient (``exact_ratio``). They are computed in 64-bit integer arithmetic, so no
  binary-float artefact can move a value across a rounding boundary.
* Dataframe-style float rounding, half to even on the scaled double (``round_even``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(x: Column, y: Column) -> Column:
    """Floor division of non-negative longs, exact while x < 2**53."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def exact_ratio(num: Column, den: Column, digits: int = 2, scale: int = 100) -> Column:
    """``num / den * scale`` rounded half away from zero to ``digits`` places, as a double.

    Inputs are integer counts. Null when either input is null or the divisor is zero.
    """
    n = num.cast("long")
    d = den.cast("long")
    m = scale * 10**digits
    an, ad = F.abs(n), F.abs(d)
    q = _int_div(an * F.lit(2 * m) + ad, ad * F.lit(2))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (sign * q) / F.lit(float(10**digits)))


def round_half_up(x: Column, digits: int) -> Column:
    """Decimal-style rounding of a double (half away from zero on its shortest decimal form)."""
    return F.round(x, digits)


def round_even(x: Column, digits: int) -> Column:
    """Half-to-even rounding of the scaled double: ``rint(x * 10**d) / 10**d``."""
    p = float(10**digits)
    return F.rint(x * F.lit(p)) / F.lit(p)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null on a null or zero divisor."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that comparisons and means treat it as missing."""
    return F.when(~F.isnan(c), c)
