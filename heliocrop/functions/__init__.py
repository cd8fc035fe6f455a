"""Column → Column functions: time parsing and indicator formulas."""

from heliocrop.functions.indicators import (
    convert_precipitation,
    convert_radiation,
    growing_degree_days,
    heat_stress,
    min_max_scaled,
    radiation_efficiency,
    safe_range,
    total_solar_radiation,
    variability,
)
from heliocrop.functions.timeparse import (
    calendar_month,
    calendar_year,
    observation_date,
    parse_day,
    parse_hour,
    parse_hour_as_utc,
    wall_clock_as_utc,
    wall_clock_epoch_micros,
)

__all__ = [
    "calendar_month",
    "calendar_year",
    "convert_precipitation",
    "convert_radiation",
    "growing_degree_days",
    "heat_stress",
    "min_max_scaled",
    "observation_date",
    "parse_day",
    "parse_hour",
    "parse_hour_as_utc",
    "radiation_efficiency",
    "safe_range",
    "total_solar_radiation",
    "variability",
    "wall_clock_as_utc",
    "wall_clock_epoch_micros",
]
