"""Money and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def scaled_half_up(c, digits: int) -> Column:
    """``c`` rounded half up to ``digits`` decimals, as an exact long of units of 10**-digits.

    Values already at that precision (the usual case for prices) take a fast
    path on primitive doubles; any other value goes through Spark's decimal
    ``round``, so ties are decided on the decimal value exactly as ``round`` does.
    """
    c = _col(c)
    factor = 10 ** digits
    scaled = c * F.lit(float(factor))
    near = F.rint(scaled)
    exact = (F.round(c, digits).cast(f"decimal(20,{digits})") * F.lit(factor)).cast("long")
    tolerance = F.greatest(F.lit(1e-7), F.abs(scaled) * F.lit(4e-15))
    return F.when(F.abs(scaled - near) <= tolerance, near.cast("long")).otherwise(exact)


def line_cents(qty, price) -> Column:
    """``qty * price`` rounded half up to cents, as a long number of cents."""
    return scaled_half_up(_col(qty) * _col(price), 2)


def cents_to_decimal(c, precision: int = 18) -> Column:
    """A (summed) number of cents as an exact decimal with 2 decimals."""
    return (_col(c).cast("decimal(38,0)") / F.lit(100).cast("decimal(38,0)")).cast(f"decimal({precision},2)")
