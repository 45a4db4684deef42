"""Array expressions over baseline buckets: least-squares slope and the accumulation test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _arr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linear_slope(values) -> Column:
    """Least-squares slope of the values against their index 0..n-1; 0 below two values.

    slope = (n·Σiy − Σi·Σy) / (n·Σi² − (Σi)²)."""
    y = _arr(values)
    n = F.size(y).cast("double")
    si = n * (n - 1) / 2
    sii = (n - 1) * n * (2 * n - 1) / 6
    sy = F.aggregate(y, F.lit(0.0), lambda acc, v: acc + v)
    siy = F.aggregate(F.transform(y, lambda v, i: i.cast("double") * v), F.lit(0.0), lambda acc, v: acc + v)
    slope = (n * siy - si * sy) / (n * sii - si * si)
    return F.when(F.size(y) < 2, F.lit(0.0)).otherwise(slope)


def accumulation_deviations(values, slope: Column | None = None) -> Column:
    """Number of buckets below 0.7 × slope (0 below two buckets)."""
    y = _arr(values)
    s = linear_slope(y) if slope is None else slope
    return F.when(F.size(y) < 2, F.lit(0)).otherwise(F.size(F.filter(y, lambda v: v < F.lit(0.7) * s)))


def accumulation_valid(values, income, min_slope_ratio: float) -> Column:
    """Steady accumulation: at least two buckets, positive income, slope at least
    income × ratio, at most n div 2 buckets below 0.7 × slope and no two of them adjacent."""
    y = _arr(values)
    inc = _arr(income)
    s = linear_slope(y)
    low = F.transform(y, lambda v: v < F.lit(0.7) * s)
    n = F.size(y)
    adjacent = F.exists(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (i < n) & F.element_at(low, i) & F.element_at(low, i + 1),
    )
    dev = F.size(F.filter(low, lambda b: b))
    return F.coalesce(
        (n >= 2) & (inc > 0) & (s >= inc * F.lit(min_slope_ratio)) & (dev <= F.floor(n / 2)) & ~adjacent,
        F.lit(False),
    )
