"""Normalise landed feed payloads into raw feed rows.

Each function takes the landed table as a DataFrame and returns typed rows;
parsing stays inside Spark (``from_json``, higher-order array functions,
``inline``), so one job normalises every zone's documents at once.

Conventions: output instants are UTC wall-clock ``timestamp_ntz`` values, and
missing values are NULL (a NaN never leaves this module).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshift import schemas
from wattshift.functions.columns import instant_to_utc_wallclock, nan_to_null, parse_instant

# The carbon definition a payload must carry exactly once.
CARBON_FOOTPRINT = {
    "footprint_type": "carbon",
    "scope": "life-cycle",
    "unit": "gCO2/kWh",
    "coverage": "global",
}

# Metric levels kept from generation readings (null: the source has no level).
AGGREGATED_METRIC = "Actual Aggregated"

# A strict decimal number as text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
MISSING_TEXT = "NaN"


def parsed_once(df: DataFrame, parsed: Column, name: str, *keep: str) -> DataFrame:
    """``keep`` columns plus ``parsed`` (a JSON parse) as column ``name``.

    The parse is the input of a one-element generator, so it runs exactly
    once per row: the optimiser cannot copy a generator's output expression
    into the filters and projections that use it.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


# --------------------------------------------------------------------- prices
def ingest_prices(price_payloads: DataFrame) -> DataFrame:
    """One raw price row per reading of every landed daily price document.

    Identical landed rows count once (rows equal on zone, delivery date and
    fetch time are whole copies, removed by a hash aggregate on the row); a
    day fetched twice keeps both fetches, so hours may repeat. Bodies that are null, not JSON or without a non-empty
    ``Prices`` array give no rows. Readings keep their grain and are not
    deduplicated.
    """
    return price_readings(price_payloads).drop("fetched_at")


def price_readings(price_payloads: DataFrame) -> DataFrame:
    """The rows of ``ingest_prices``, with the time when each one's document was fetched."""
    docs = price_payloads.distinct()
    readings = docs.select(
        "zone",
        "fetched_at",
        F.from_json("body", schemas.PRICE_BODY).getField("Prices").alias("prices"),
    ).select("zone", "fetched_at", F.inline(F.col("prices")))
    return readings.select(
        "zone",
        "fetched_at",
        parse_instant("readingDate").alias("timestamp_utc"),
        nan_to_null(F.col("price").cast("double")).alias("electricity_price"),
    )


# -------------------------------------------------------------------- weather
def _weather_parsed(weather_payloads: DataFrame) -> DataFrame:
    docs = weather_payloads.distinct()
    docs = parsed_once(docs, F.from_json("body", schemas.WEATHER_BODY).getField("hourly"), "hourly", "zone", "fetched_at")
    hourly = F.col("hourly")
    parsed = docs.select(
        "zone",
        "fetched_at",
        hourly.getField("time").alias("time"),
        hourly.getField("wind_speed_10m").alias("wind"),
        hourly.getField("shortwave_radiation").alias("solar"),
    )
    reason = (
        F.when(
            F.col("time").isNull() | F.col("wind").isNull() | F.col("solar").isNull(),
            F.lit("unparsable"),
        )
        .when(
            (F.size("time") != F.size("wind")) | (F.size("time") != F.size("solar")),
            F.lit("array_lengths"),
        )
    )
    return parsed.withColumn("reason", reason)


def weather_rejections(weather_payloads: DataFrame) -> DataFrame:
    """Weather responses that ingestion refuses, with the reason."""
    return _weather_parsed(weather_payloads).where(F.col("reason").isNotNull()).select(
        F.lit("weather").alias("source"),
        "zone",
        instant_to_utc_wallclock("fetched_at").alias("fetched_at"),
        F.lit(None).cast("timestamp_ntz").alias("window_start"),
        "reason",
    )


def ingest_weather(weather_payloads: DataFrame) -> DataFrame:
    """Zip each accepted weather response's parallel arrays into hourly rows.

    The array times carry no offset and mean UTC. Overlapping responses are
    all kept, so an hour may repeat.
    """
    ok = _weather_parsed(weather_payloads).where(F.col("reason").isNull())
    rows = ok.select("zone", F.inline(F.arrays_zip("time", "wind", "solar")))
    return rows.select(
        "zone",
        F.col("time").try_cast("timestamp_ntz").alias("timestamp_utc"),
        nan_to_null(F.col("wind").cast("double")).alias("wind_speed"),
        nan_to_null(F.col("solar").cast("double")).alias("solar_radiation"),
    )


# ----------------------------------------------------------------- generation
def _utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def current_generation(generation_readings: DataFrame) -> DataFrame:
    """Current readings with their UTC ``hour``.

    The last-wins reduction is a hash aggregate whose partial step runs
    before the shuffle, so landed copies and revisions of one reading, however
    many, collapse on the map side first; the hourly aggregates that follow
    shuffle only the reduced rows.
    """
    kept = generation_readings.where(
        F.col("metric").isNull() | (F.col("metric") == F.lit(AGGREGATED_METRIC))
    ).select(
        "zone",
        instant_to_utc_wallclock("timestamp").alias("timestamp_utc"),
        "production_type",
        nan_to_null("mw").alias("mw"),
        "published_at",
    )
    kept = kept.withColumn("hour", _utc_hour(F.col("timestamp_utc")))
    return kept.groupBy("zone", "hour", "timestamp_utc", "production_type").agg(
        F.max_by("mw", "published_at").alias("mw")
    )


def ingest_generation(generation_readings: DataFrame) -> DataFrame:
    """One current reading per zone, instant and production type.

    Keeps aggregated output (or readings of zones without a metric level) and,
    among revisions, the one published last. Identical landed rows collapse
    because they carry the same publication time and value.
    """
    return current_generation(generation_readings).select("zone", "timestamp_utc", "production_type", "mw")


# --------------------------------------------------------------------- carbon
def _matches_footprint(fp: Column, zone: Column) -> Column:
    cond = fp.getField("zone") == zone
    for field, value in CARBON_FOOTPRINT.items():
        cond = cond & (fp.getField(field) == F.lit(value))
    return cond


def _number_text(pair: Column) -> Column:
    """The number text of a ``[instant, number]`` pair."""
    return F.get(pair, 1)


def checked_carbon_payloads(carbon_payloads: DataFrame) -> DataFrame:
    """Every landed carbon payload with its match count, kept series and status.

    The reasons are checked in order: unparsable body, no or several matching
    footprints, no valid complete series, no values, a value that is not a
    strict decimal (``NaN`` allowed), a negative value.
    """
    body = F.col("body")
    is_list = body.rlike(r"^[ \t\r\n]*\[")
    parsed_body = F.when(is_list, F.from_json(body, schemas.CARBON_BODY))
    p = parsed_once(carbon_payloads, parsed_body, "footprints", "zone", "request_start", "fetched_at")
    matched = F.filter("footprints", lambda fp: _matches_footprint(fp, F.col("zone")))
    p = p.withColumn("matched", matched).withColumn(
        "matching_footprints", F.size("matched").cast("int")
    )
    # size() of a NULL array is -1 in legacy mode and NULL otherwise; normalise.
    p = p.withColumn(
        "matching_footprints",
        F.when(F.col("footprints").isNotNull(), F.col("matching_footprints")),
    )
    series = F.filter(
        F.get(F.col("matched"), 0).getField("series"),
        lambda s: (s.getField("valid") == F.lit(True))
        & (s.getField("zone_status") == F.lit("complete")),
    )
    p = p.withColumn("series", F.when(F.col("matching_footprints") == 1, series))
    values = F.flatten(F.transform("series", lambda s: s.getField("values")))
    bad = F.exists(
        values,
        lambda v: ~(_number_text(v).rlike(DECIMAL_PATTERN) | (_number_text(v) == F.lit(MISSING_TEXT)))
        | _number_text(v).isNull(),
    )
    negative = F.exists(
        values,
        lambda v: _number_text(v).rlike(DECIMAL_PATTERN) & (_number_text(v).cast("double") < 0),
    )
    reason = (
        F.when(F.col("matching_footprints").isNull(), F.lit("unparsable"))
        .when(F.col("matching_footprints") == 0, F.lit("no_match"))
        .when(F.col("matching_footprints") >= 2, F.lit("ambiguous"))
        .when(F.coalesce(F.size("series"), F.lit(0)) <= 0, F.lit("no_complete_series"))
        .when(F.coalesce(F.size(values), F.lit(0)) <= 0, F.lit("empty"))
        .when(bad, F.lit("bad_value"))
        .when(negative, F.lit("negative_value"))
    )
    return p.withColumn("reason", reason)


def select_carbon_footprint(carbon_payloads: DataFrame) -> DataFrame:
    """Per distinct landed payload: footprints matching the carbon definition.

    ``status`` is ``ok`` (exactly one), ``no_match``, ``ambiguous`` or
    ``unparsable`` (the body is not a JSON list).
    """
    status = (
        F.when(F.col("matching_footprints").isNull(), F.lit("unparsable"))
        .when(F.col("matching_footprints") == 1, F.lit("ok"))
        .when(F.col("matching_footprints") == 0, F.lit("no_match"))
        .otherwise(F.lit("ambiguous"))
    )
    return (
        checked_carbon_payloads(carbon_payloads)
        .select(
            "zone",
            instant_to_utc_wallclock("request_start").alias("request_start"),
            instant_to_utc_wallclock("fetched_at").alias("fetched_at"),
            "matching_footprints",
            status.alias("status"),
        )
        .dropDuplicates(["zone", "request_start", "fetched_at"])
    )


def carbon_rejections(carbon_payloads: DataFrame) -> DataFrame:
    """Carbon payloads that ingestion refuses, one row per distinct payload."""
    return (
        checked_carbon_payloads(carbon_payloads)
        .where(F.col("reason").isNotNull())
        .select(
            F.lit("carbon").alias("source"),
            "zone",
            instant_to_utc_wallclock("fetched_at").alias("fetched_at"),
            instant_to_utc_wallclock("request_start").alias("window_start"),
            "reason",
        )
        .dropDuplicates(["zone", "fetched_at", "window_start"])
    )


def carbon_values(carbon_payloads: DataFrame) -> DataFrame:
    """Every value of every accepted payload with its arrival order.

    Columns: zone, timestamp_utc, value (NULL for ``NaN``), fetched_at,
    series_pos, value_pos. Identical landed payloads give identical rows, so
    the last-wins reduction downstream needs no payload dedup.
    """
    ok = checked_carbon_payloads(carbon_payloads).where(F.col("reason").isNull())
    per_series = ok.select(
        "zone", "fetched_at", F.posexplode("series").alias("series_pos", "s")
    )
    per_value = per_series.select(
        "zone",
        "fetched_at",
        "series_pos",
        F.posexplode(F.col("s").getField("values")).alias("value_pos", "pair"),
    )
    text = F.get(F.col("pair"), 1)
    return per_value.select(
        "zone",
        parse_instant(F.get(F.col("pair"), 0)).alias("timestamp_utc"),
        F.when(text != F.lit(MISSING_TEXT), text.cast("double")).alias("value"),
        "fetched_at",
        "series_pos",
        "value_pos",
    ).where(F.col("timestamp_utc").isNotNull())


def last_value_per_instant(values: DataFrame) -> DataFrame:
    """Keep, per zone and instant, the value that arrived last, with its UTC ``hour``.

    Last means latest fetch, then later series, then later position. The
    partial step of the aggregate runs before the shuffle, so copies of a
    landed payload collapse on the map side first.
    """
    order = F.struct("fetched_at", "series_pos", "value_pos")
    by_hour = values.withColumn("hour", _utc_hour(F.col("timestamp_utc")))
    return by_hour.groupBy("zone", "hour", "timestamp_utc").agg(
        F.max_by("value", order).alias("carbon_intensity_gco2_kwh")
    )


def ingest_carbon(carbon_payloads: DataFrame) -> DataFrame:
    """Validated 15-minute carbon intensity per zone, last value per instant."""
    return last_value_per_instant(carbon_values(carbon_payloads)).select(
        "zone", "timestamp_utc", "carbon_intensity_gco2_kwh"
    )


def payload_rejections(weather_payloads: DataFrame, carbon_payloads: DataFrame) -> DataFrame:
    """Quarantine report of refused weather and carbon payloads."""
    return weather_rejections(weather_payloads).unionByName(carbon_rejections(carbon_payloads))


# Reference SQL (DuckDB) over the steps of ``wattshift/plans/hourly_table_ctes.sql``.
INGEST_PRICES_SQL = "SELECT zone, timestamp_utc, electricity_price FROM prices"

INGEST_WEATHER_SQL = "SELECT zone, timestamp_utc, wind_speed, solar_radiation FROM weather"

INGEST_GENERATION_SQL = "SELECT zone, timestamp_utc, production_type, mw FROM generation"

INGEST_CARBON_SQL = "SELECT zone, timestamp_utc, carbon_intensity_gco2_kwh FROM carbon"

SELECT_CARBON_FOOTPRINT_SQL = """
SELECT zone, request_start AT TIME ZONE 'UTC' AS request_start, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CAST(matching_footprints AS INTEGER) AS matching_footprints,
       CASE WHEN matching_footprints IS NULL THEN 'unparsable' WHEN matching_footprints = 1 THEN 'ok'
            WHEN matching_footprints = 0 THEN 'no_match' ELSE 'ambiguous' END AS status
FROM carbon_kept"""

PAYLOAD_REJECTIONS_SQL = """
SELECT 'weather' AS source, zone, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CAST(NULL AS TIMESTAMP) AS window_start,
       CASE WHEN hr.time IS NULL OR hr.wind_speed_10m IS NULL OR hr.shortwave_radiation IS NULL THEN 'unparsable'
            ELSE 'array_lengths' END AS reason
FROM weather_parsed
WHERE hr.time IS NULL OR hr.wind_speed_10m IS NULL OR hr.shortwave_radiation IS NULL
   OR len(hr.time) <> len(hr.wind_speed_10m) OR len(hr.time) <> len(hr.shortwave_radiation)
UNION ALL
SELECT 'carbon', zone, fetched_at AT TIME ZONE 'UTC', request_start AT TIME ZONE 'UTC', reason
FROM carbon_checked WHERE reason IS NOT NULL"""
