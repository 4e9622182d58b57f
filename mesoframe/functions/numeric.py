"""Exact arithmetic on two-decimal measures.

Stored measures carry at most two decimals, so a measure is an integer number
of hundredths.  Means are computed from integer sums and counts and rounded
half away from zero, which makes them independent of summation order,
partitioning and floating-point accumulation: the same rows always give the
same mean, on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(x: Column) -> Column:
    """A two-decimal measure as an exact integer number of hundredths."""
    return F.round(x * F.lit(100)).cast("bigint")


def ratio_half_away(num: Column, den: Column) -> Column:
    """``num / den`` hundredths rounded half away from zero, in units.

    ``num`` and ``den`` are integers and ``den`` is positive (a zero or null
    ``den`` gives null).  The quotient is computed with integer division so no
    intermediate value is rounded.
    """
    den = F.nullif(den, F.lit(0))
    mag = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -mag).otherwise(mag)
    return signed.cast("double") / F.lit(100.0)


def exact_mean(x: Column) -> Column:
    """Aggregate: mean of a two-decimal measure, rounded to 2 decimals.

    Nulls are ignored; a group without values gives null.
    """
    return ratio_half_away(F.sum(cents(x)), F.count(x))


def ingest_round(x: Column) -> Column:
    """Round a decoded measure to 2 decimals the way the loader stores it.

    The exact binary value of the double is rounded half to even (so 2.675,
    stored in binary just below 2.675, becomes 2.67), and a negative zero is
    normalised to zero.
    """
    text = F.call_function("format_number", x, F.lit("0.00"))
    return text.cast("double") + F.lit(0.0)
