"""Crop and solar indicator formulas as column functions.

The formulas are kept exactly as the published tables define them, even
where they look odd:

* radiation sums are multiplied by 0.0864, a factor meant for daily *means*
  of W/m² (FAO-56); for sums of hourly W/m² values 0.0036 would give MJ/m²;
* precipitation is divided by 10 once, after the daily sum;
* growing degree days floor the result, not the inputs, and keep null;
* heat stress tests the daily *mean* temperature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RADIATION_FACTOR = 0.0864
PRECIPITATION_DIVISOR = 10.0
GDD_BASE = 10.0
HEAT_STRESS_THRESHOLD = 35.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert_radiation(total: Column | str, factor: float = RADIATION_FACTOR) -> Column:
    return _col(total) * F.lit(factor)


def convert_precipitation(total: Column | str, divisor: float = PRECIPITATION_DIVISOR) -> Column:
    return _col(total) / F.lit(divisor)


def growing_degree_days(tmax: Column | str, tmin: Column | str, base: float = GDD_BASE) -> Column:
    """(max + min) / 2 − base, floored at 0; null input gives null.

    ``greatest(x, 0)`` would turn null into 0, hence the ``when``.
    """
    x = (_col(tmax) + _col(tmin)) / 2 - F.lit(base)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def heat_stress(tmean: Column | str, threshold: float = HEAT_STRESS_THRESHOLD) -> Column:
    """1 when the daily mean is above the threshold; equal or null gives 0."""
    return F.when(_col(tmean) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def total_solar_radiation(direct: Column | str, diffuse: Column | str) -> Column:
    return _col(direct) + _col(diffuse)


def radiation_efficiency(total: Column | str, sunshine: Column | str) -> Column:
    """total / sunshine when sunshine > 0, otherwise 0 (also for null sunshine)."""
    s = _col(sunshine)
    return F.when(s > 0, _col(total) / s).otherwise(F.lit(0.0))


def safe_range(lo: Column, hi: Column) -> Column:
    """max − min, or 1 when they are equal or both null (never a zero divisor)."""
    return F.when(lo.eqNullSafe(hi), F.lit(1.0)).otherwise(hi - lo)


def min_max_scaled(x: Column | str, lo: Column, hi: Column) -> Column:
    return (_col(x) - lo) / safe_range(lo, hi)


def variability(stddev: Column, mean: Column) -> Column:
    """stddev / mean when the mean is above 0, otherwise 0."""
    return F.when(mean > 0, stddev / mean).otherwise(F.lit(0.0))
