"""Declared schemas of the landed tables and of the JSON payload bodies."""

from pyspark.sql import types as T

ZONES = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

PRICE_PAYLOADS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

GENERATION_READINGS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("production_type", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("mw", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

CARBON_PAYLOADS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("request_start", T.TimestampType()),
    T.StructField("request_end", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LOAD_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("date_local", T.DateType()),
    T.StructField("hour_local", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

HOUSEHOLD_LOADS = T.StructType([
    T.StructField("household_id", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("uses_per_week", T.DoubleType()),
])

FLEET_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("households", T.LongType()),
    T.StructField("charge_kwh", T.DoubleType()),
    T.StructField("charges_per_week", T.DoubleType()),
])

TABLES = {
    "zones": ZONES,
    "price_payloads": PRICE_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "generation_readings": GENERATION_READINGS,
    "carbon_payloads": CARBON_PAYLOADS,
    "load_tasks": LOAD_TASKS,
    "household_loads": HOUSEHOLD_LOADS,
    "fleet_scenarios": FLEET_SCENARIOS,
}

# JSON bodies: only the fields the jobs read.
PRICE_BODY = "struct<Prices: array<struct<readingDate: string, price: double>>>"

WEATHER_BODY = (
    "struct<hourly: struct<time: array<string>, wind_speed_10m: array<double>, "
    "shortwave_radiation: array<double>>>"
)

CARBON_BODY = (
    "array<struct<footprint_type: string, scope: string, zone: string, unit: string, "
    "coverage: string, series: array<struct<valid: boolean, zone_status: string, "
    "values: array<array<string>>>>>>"
)

# The seven measures of the validated hourly table, in table order.
MEASURES = [
    "electricity_price",
    "renewable_share",
    "renewable_generation",
    "total_generation",
    "carbon_intensity_gco2_kwh",
    "wind_speed",
    "solar_radiation",
]

HOURLY_COLUMNS = ["zone", "timestamp_utc"] + MEASURES

HOURLY = T.StructType(
    [T.StructField("zone", T.StringType()), T.StructField("timestamp_utc", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
