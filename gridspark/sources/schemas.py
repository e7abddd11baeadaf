"""Declared schemas for the raw feeds and the typed tables built from them.

Nothing is inferred: every reader passes one of these, so a file with a
drifted column type fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Generation readings as landed: one row per five-minute reading and fuel.
FUEL_READINGS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("publishTime", T.StringType()),
    T.StructField("startTime", T.StringType()),
    T.StructField("settlementDate", T.StringType()),
    T.StructField("settlementPeriod", T.IntegerType()),
    T.StructField("fuelType", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Generation readings after ingest: the three time texts parsed.
TYPED_FUEL_READINGS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("publishTime", T.TimestampNTZType()),
    T.StructField("startTime", T.TimestampNTZType()),
    T.StructField("settlementDate", T.DateType()),
    T.StructField("settlementPeriod", T.IntegerType()),
    T.StructField("fuelType", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The renewable project register with its source fields under plain names.
SITE_REGISTER = T.StructType([
    T.StructField("ref_id", T.LongType()),
    T.StructField("record_last_updated", T.StringType()),
    T.StructField("operator_or_applicant", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("technology_type", T.StringType()),
    T.StructField("storage_type", T.StringType()),
    T.StructField("installed_capacity_mwelec", T.DoubleType()),
    T.StructField("chp_enabled", T.StringType()),
    T.StructField("turbine_capacity_mw", T.DoubleType()),
    T.StructField("no_of_turbines", T.IntegerType()),
    T.StructField("height_of_turbines_m", T.DoubleType()),
    T.StructField("solar_mounting_type", T.StringType()),
    T.StructField("development_status", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("post_code", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("planning_authority", T.StringType()),
    T.StructField("planning_application_submitted", T.DateType()),
    T.StructField("under_construction", T.DateType()),
    T.StructField("operational", T.DateType()),
])

# The register's 17 working columns: (source column, working name, type).
# Names and order are those of the register extract the reports are built on.
REGISTER_COLUMNS = [
    ("ref_id", "ref_id", T.LongType()),
    ("operator_or_applicant", "operator", T.StringType()),
    ("site_name", "site_name", T.StringType()),
    ("technology_type", "technology_type", T.StringType()),
    ("storage_type", "storage_type", T.StringType()),
    ("installed_capacity_mwelec", "installed_capacity_mw", T.DoubleType()),
    ("turbine_capacity_mw", "turbine_capacity_mw", T.DoubleType()),
    ("no_of_turbines", "number_of_turbines", T.IntegerType()),
    ("height_of_turbines_m", "turbine_height_m", T.DoubleType()),
    ("development_status", "development_status", T.StringType()),
    ("county", "county", T.StringType()),
    ("region", "region", T.StringType()),
    ("country", "country", T.StringType()),
    ("post_code", "post_code", T.StringType()),
    ("x_coordinate", "x_coordinate", T.DoubleType()),
    ("y_coordinate", "y_coordinate", T.DoubleType()),
    ("operational", "date_operational", T.DateType()),
]

REGISTER = T.StructType([T.StructField(name, dtype) for _, name, dtype in REGISTER_COLUMNS])

# Metered output of single wind sites: one row per site and half-hour, as landed.
SITE_OUTPUT = T.StructType([
    T.StructField("ref_id", T.LongType()),
    T.StructField("settlementDate", T.DateType()),
    T.StructField("settlementPeriod", T.IntegerType()),
    T.StructField("startTime", T.TimestampNTZType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Landed point-weather responses: one row per response body.
WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# Weather parameters requested for history and for forecasts, in request order.
HISTORY_PARAMETERS = ["airTemperature", "pressure", "windSpeed", "windDirection"]
FORECAST_PARAMETERS = HISTORY_PARAMETERS + [
    "currentSpeed", "currentDirection", "waveDirection", "waveHeight", "wavePeriod",
]


def payload_schema(parameters: list[str]) -> T.StructType:
    """Schema of a response body: ``hours`` elements with a provider map per parameter.

    Each parameter is parsed as ``map<string, string>``: a missing provider
    key can be told apart from a null value, and what other providers send,
    even text or objects, does not spoil the value that is used.
    """
    hour = T.StructType(
        [T.StructField("time", T.StringType())]
        + [T.StructField(p, T.MapType(T.StringType(), T.StringType())) for p in parameters])
    return T.StructType([T.StructField("hours", T.ArrayType(hour))])


# Both kinds share one parse: the forecast list contains the history list.
PAYLOAD = payload_schema(FORECAST_PARAMETERS)
