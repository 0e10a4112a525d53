"""Numeric helpers: null-safe division, rounding and bias-corrected moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null instead of raising (ANSI) or returning infinity."""
    return F.try_divide(_col(num), _col(den))


def fall_from(value: str | Column, peak: str | Column) -> Column:
    """Relative loss of ``value`` from its running peak; 0 while the peak itself is 0."""
    v, top = _col(value), _col(peak)
    return F.when(top == 0, F.lit(0.0)).otherwise((v - top) / top)


def nan_to_null(c: str | Column) -> Column:
    """Map NaN to null so that aggregates skip it, as they skip missing values."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c: str | Column, places: int = 3) -> Column:
    """Round to ``places`` decimals with ties to even (banker's rounding)."""
    return F.bround(_col(c), places)


def bias_corrected_skew(g1: Column, n: Column, std: Column) -> Column:
    """Sample skewness G1 from the population ratio g1 and the count n.

    ``G1 = g1 * sqrt(n (n - 1)) / (n - 2)``; null below three values and zero
    for a constant series (``std`` = 0).
    """
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise(corrected)


def bias_corrected_kurtosis(g2: Column, n: Column, std: Column) -> Column:
    """Sample excess kurtosis G2 from the population excess ratio g2 and the count n.

    ``G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3))``; null below four
    values and zero for a constant series.
    """
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise(corrected)
