"""Compact money labels such as 1.23M and 4.56k, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarlens.functions.numeric import round_half_even, to_double

# Label thresholds and suffixes: millions, then thousands.
MILLION = 1_000_000.0
THOUSAND = 1_000.0


def _two_places(x: Column) -> Column:
    return F.format_string("%.2f", round_half_even(x, 2))


def compact_amount(c: Column | str) -> Column:
    """Amounts from a million print as ``x.xxM``, from a thousand as ``x.xxk``,
    anything else (negatives included) with exactly two decimals."""
    x = to_double(c)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x >= MILLION, F.concat(_two_places(x / MILLION), F.lit("M")))
            .when(x >= THOUSAND, F.concat(_two_places(x / THOUSAND), F.lit("k")))
            .otherwise(_two_places(x)))
