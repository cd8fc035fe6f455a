"""Variable lists and the Spark schemas generated from them.

The archive weather service is asked for 19 hourly measures and 3 daily sun
variables.  Every table schema in the package is derived from these lists so
that a new variable only has to be added in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Hourly measures requested from the archive service, in request order.
HOURLY_MEASURES: tuple[str, ...] = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "precipitation_probability",
    "precipitation",
    "rain",
    "pressure_msl",
    "surface_pressure",
    "cloud_cover",
    "wind_speed_10m",
    "wind_direction_10m",
    "soil_temperature_6cm",
    "soil_temperature_18cm",
    "soil_moisture_0_to_1cm",
    "soil_moisture_3_to_9cm",
    "is_day",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
)

# Hourly measures that the service reports as whole numbers (stored as bigint).
INTEGER_MEASURES: frozenset[str] = frozenset(
    {"relative_humidity_2m", "cloud_cover", "wind_direction_10m", "is_day"}
)

# Daily sun variables requested from the archive service, in request order.
DAILY_VARIABLES: tuple[str, ...] = ("sunrise", "sunset", "daylight_duration")

# The nine hourly columns the daily indicator table is computed from.
TRANSFORM_MEASURES: tuple[str, ...] = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "soil_temperature_6cm",
    "wind_speed_10m",
)


def measure_type(name: str) -> T.DataType:
    return T.LongType() if name in INTEGER_MEASURES else T.DoubleType()


def unit_column(variable: str) -> str:
    """Name of the unit-label column of a variable (``time`` has ``Time_Units``)."""
    return "Time_Units" if variable == "time" else f"{variable}_unit"


HOURLY_UNIT_COLUMNS: tuple[str, ...] = tuple(
    unit_column(v) for v in ("time",) + HOURLY_MEASURES
)
DAILY_UNIT_COLUMNS: tuple[str, ...] = tuple(
    unit_column(v) for v in ("time",) + DAILY_VARIABLES
)


def hourly_row_fields() -> list[T.StructField]:
    """``time``, the 19 measures and the 20 unit labels of one hourly row."""
    fields = [T.StructField("time", T.StringType())]
    fields += [T.StructField(m, measure_type(m)) for m in HOURLY_MEASURES]
    fields += [T.StructField(u, T.StringType()) for u in HOURLY_UNIT_COLUMNS]
    return fields


def daily_row_fields() -> list[T.StructField]:
    return [
        T.StructField("time", T.StringType()),
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
        T.StructField("daylight_duration", T.DoubleType()),
    ] + [T.StructField(u, T.StringType()) for u in DAILY_UNIT_COLUMNS]


# Staging table of hourly rows: what the extract appends and the transform reads.
STAGING_HOURLY = T.StructType(
    [T.StructField("site_id", T.LongType())]
    + hourly_row_fields()
    + [T.StructField("loaded_at", T.TimestampType())]
)

# Staging table of daily sun rows.
STAGING_DAILY = T.StructType(
    [T.StructField("site_id", T.LongType())]
    + daily_row_fields()
    + [T.StructField("loaded_at", T.TimestampType())]
)

_INGEST_KEYS = [
    T.StructField("site_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("year", T.StringType()),
    T.StructField("position", T.IntegerType()),
]

# Flattened hourly rows of accepted bodies, and the hourly archive.
INGESTED_HOURLY = T.StructType(_INGEST_KEYS + hourly_row_fields())

# Flattened daily rows of accepted bodies, and the daily archive.
INGESTED_DAILY = T.StructType(_INGEST_KEYS + daily_row_fields())

# JSON layout of one archive body.  Measures are decoded as double, so that a
# fractional value in a whole-number series cannot null the whole array; the
# integer measures are truncated afterwards.
PAYLOAD = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [
                    T.StructField(m, T.ArrayType(T.DoubleType()))
                    for m in HOURLY_MEASURES
                ]
            ),
        ),
        T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "daily",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("sunrise", T.ArrayType(T.StringType())),
                    T.StructField("sunset", T.ArrayType(T.StringType())),
                    T.StructField("daylight_duration", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        T.StructField("daily_units", T.MapType(T.StringType(), T.StringType())),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

DAILY_INDICATOR_COLUMNS: tuple[str, ...] = (
    "date",
    "temperature_2m",
    "max_temperature",
    "min_temperature",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "soil_temperature_6cm",
    "wind_speed_10m",
    "GDD",
    "heat_stress",
    "soil_moisture_index",
    "drought_index",
    "total_solar_radiation",
    "radiation_efficiency",
    "month",
    "year",
)
