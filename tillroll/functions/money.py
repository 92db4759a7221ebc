"""Exact decimal rounding.

Averages and percentages are reported rounded half-up to a fixed number of places
from the exact quotient.  Spark's decimal division rounds to its own result scale
first, which can round twice; these expressions work on integer unscaled values
with exact integral division instead, so each result is rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unscaled(c: Column, scale: int) -> Column:
    """The exact integer ``c * 10**scale`` as decimal(38,0) (``c`` has at most ``scale`` places)."""
    return (c.cast(T.DecimalType(38, scale)) * F.lit(10**scale)).cast(T.DecimalType(38, 0))


def half_up_quotient(num: Column, den: Column, places: int, num_scale: int = 2, den_scale: int = 0,
                     precision: int = 38) -> Column:
    """``round(num / den, places)`` rounded half-up (away from zero) from the exact quotient.

    ``num_scale`` and ``den_scale`` bound the decimal places of the inputs.  Null when
    either input is null or ``den`` is zero.
    """
    n = unscaled(num, num_scale)
    d = unscaled(den, den_scale)
    # num/den * 10^places = n / d * 10^(places + den_scale - num_scale)
    shift = places + den_scale - num_scale
    if shift >= 0:
        n = (n * F.lit(10**shift)).cast(T.DecimalType(38, 0))
    else:
        d = (d * F.lit(10 ** (-shift))).cast(T.DecimalType(38, 0))
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * 2 + ad, ad * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (q * sign).cast(T.DecimalType(38, 0)) / F.lit(10**places)
    return F.when(d != 0, value.cast(T.DecimalType(precision, places)))


def half_up_double(c: Column, places: int) -> Column:
    """A double rounded half-up to ``places`` decimals by its exact decimal value."""
    return F.round(c.cast(T.DecimalType(38, 18)), places).cast("double")
