"""Numeric expressions: safe division and half-even rounding of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    return _c(c).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as doubles; NULL when the divisor is zero or NULL."""
    return F.try_divide(to_double(num), to_double(den))


def exact_total(c: Column | str) -> Column:
    """The sum of doubles as a double, the same whatever order the rows come in.

    Each value is taken to 15 decimal places, and those add up without rounding.  So equal
    groups tie, which sums of doubles miss by a last digit.  For values below 10^20.
    """
    return F.sum(to_double(c).cast("decimal(38,15)")).cast("double")


def exact_mean(c: Column | str) -> Column:
    """The plain mean of doubles, the same whatever order the rows come in, as ``exact_total``.

    The division is decimal too, so that equal means tie whatever the number of rows.
    """
    return F.avg(to_double(c).cast("decimal(34,15)")).cast("double")


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half-to-even on its decimal digits, as NumPy and pandas do.

    ``rint(x * 10^places) / 10^places`` matches ``numpy.round``; Spark's ``round``
    rounds half up and ``bround`` works on the exact decimal expansion instead.
    """
    scale = float(10 ** places)
    return F.rint(to_double(c) * scale) / scale


def cast_volume(c: Column | str, lenient: bool = False) -> Column:
    """Volume text (millilitres) as a double.

    Strict by default: under ANSI mode text that is not a number fails the job.  With
    ``lenient`` such text becomes NULL instead.
    """
    col = _c(c)
    return col.try_cast("double") if lenient else col.cast("double")
