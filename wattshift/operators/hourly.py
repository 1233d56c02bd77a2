"""From raw feeds to the validated hourly table.

Every step is keyed by ``zone`` and the UTC hour, so one job serves all zones
and data crosses executors only at shuffles on ``(zone, hour)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshift.functions.columns import RENEWABLE_KEYWORDS, is_renewable
from wattshift.schemas import MEASURES

# Valid 15-minute values an hour needs before its mean is trusted.
READINGS_PER_HOUR = 4

# Table rules, in the order a row is charged with them: a null measure, a
# repeated (zone, hour) key, then the four range rules below.
RULE_NAMES = [
    "null_measure",
    "duplicate_key",
    "share_range",
    "negative_carbon",
    "negative_renewable",
    "nonpositive_total",
]


def range_rules():
    """The range rules as (name, violating predicate)."""
    return [
        ("share_range", (F.col("renewable_share") < 0) | (F.col("renewable_share") > 1)),
        ("negative_carbon", F.col("carbon_intensity_gco2_kwh") < 0),
        ("negative_renewable", F.col("renewable_generation") < 0),
        ("nonpositive_total", F.col("total_generation") <= 0),
    ]


def utc_hour(ts="timestamp_utc"):
    """The UTC hour ``[h, h + 1 h)`` an instant falls in, labelled by ``h``."""
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def hourly_generation_mix(generation: DataFrame, keywords=RENEWABLE_KEYWORDS) -> DataFrame:
    """Hourly total and renewable generation and renewable share per zone.

    ``generation`` holds current readings (zone, timestamp_utc,
    production_type, mw). Each type is averaged over the hour first, then the
    type means are summed; a type whose readings are all null adds nothing, and
    an hour where none has a value totals 0 with a NULL share.
    """
    if "hour" not in generation.columns:
        generation = generation.withColumn("hour", utc_hour())
    per_type = (
        generation.groupBy("zone", "hour", "production_type")
        .agg(F.avg("mw").alias("type_mw"))
    )
    renewable = F.when(is_renewable("production_type", keywords), F.col("type_mw"))
    mix = per_type.groupBy("zone", "hour").agg(
        F.coalesce(F.sum("type_mw"), F.lit(0.0)).alias("total_generation"),
        F.coalesce(F.sum(renewable), F.lit(0.0)).alias("renewable_generation"),
    )
    return mix.select(
        "zone",
        F.col("hour").alias("timestamp_utc"),
        "total_generation",
        "renewable_generation",
        F.when(
            F.col("total_generation") != 0,
            F.col("renewable_generation") / F.col("total_generation"),
        ).alias("renewable_share"),
    )


def generation_type_coverage(generation: DataFrame) -> DataFrame:
    """Per zone and production type: hours with a value, hours whose readings
    are all null, and hours of the zone's span with no reading of the type.

    The span runs from the zone's first to last UTC hour over all types. This
    explains hours that end up with a partial or empty generation mix.
    """
    if "hour" not in generation.columns:
        generation = generation.withColumn("hour", utc_hour())
    per_hour = generation.groupBy("zone", "production_type", "hour").agg(F.count("mw").alias("values"))
    per_type = per_hour.groupBy("zone", "production_type").agg(
        F.count_if(F.col("values") > 0).cast("long").alias("hours_with_value"),
        F.count_if(F.col("values") == 0).cast("long").alias("hours_all_null"),
        F.count(F.lit(1)).alias("hours_reported"),
    )
    span = generation.groupBy("zone").agg(
        (
            (F.unix_micros(F.max("hour").cast("timestamp")) - F.unix_micros(F.min("hour").cast("timestamp")))
            / F.lit(3_600_000_000)
            + 1
        ).cast("long").alias("span_hours")
    )
    out = per_type.join(span, "zone", "inner")
    return out.select(
        "zone",
        "production_type",
        "span_hours",
        "hours_with_value",
        "hours_all_null",
        (F.col("span_hours") - F.col("hours_reported")).alias("hours_missing"),
    )


def hourly_carbon_complete(carbon: DataFrame, readings: int = READINGS_PER_HOUR) -> DataFrame:
    """Mean carbon intensity per zone and UTC hour with exactly ``readings`` values.

    ``carbon`` holds one value per zone and instant (last wins already). NULL
    values do not count, so an hour with a missing slot gives no row.
    """
    if "hour" not in carbon.columns:
        carbon = carbon.withColumn("hour", utc_hour())
    per_hour = (
        carbon.groupBy("zone", "hour")
        .agg(
            F.count("carbon_intensity_gco2_kwh").alias("n"),
            F.avg("carbon_intensity_gco2_kwh").alias("carbon_intensity_gco2_kwh"),
        )
    )
    return per_hour.where(F.col("n") == readings).select(
        "zone", F.col("hour").alias("timestamp_utc"), "carbon_intensity_gco2_kwh"
    )


def candidate_hours(
    prices: DataFrame, mix: DataFrame, weather: DataFrame, carbon_hourly: DataFrame
) -> DataFrame:
    """Inner join of the four feeds on zone and exact UTC hour.

    Prices and weather are neither resampled nor deduplicated: off-hour
    readings find no partner and repeated hours fan out, to be caught by the
    uniqueness rule.
    """
    keys = ["zone", "timestamp_utc"]
    joined = (
        prices.join(mix, keys, "inner")
        .join(weather, keys, "inner")
        .join(carbon_hourly, keys, "inner")
    )
    return joined.select("zone", "timestamp_utc", *MEASURES)


def classify_candidates(candidates: DataFrame) -> DataFrame:
    """Charge every candidate row with the first table rule it breaks.

    ``rule`` is NULL for publishable rows. Rows with a null measure are charged
    ``null_measure`` and take no part in the other rules; the key count runs
    over the remaining rows only.
    """
    has_null = F.lit(False)
    for m in ["timestamp_utc", *MEASURES]:
        has_null = has_null | F.col(m).isNull()
    key = Window.partitionBy("zone", "timestamp_utc")
    key_rows = F.sum(F.when(~has_null, 1).otherwise(0)).over(key)
    rule = F.when(has_null, F.lit("null_measure")).when(key_rows > 1, F.lit("duplicate_key"))
    for name, cond in range_rules():
        rule = rule.when(cond, F.lit(name))
    return candidates.withColumn("rule", rule)


def constraint_violations(candidates: DataFrame) -> DataFrame:
    """Per zone, candidate rows breaking each table rule (a row may break several)."""
    has_null = F.lit(False)
    for m in ["timestamp_utc", *MEASURES]:
        has_null = has_null | F.col(m).isNull()
    key = Window.partitionBy("zone", "timestamp_utc")
    flagged = candidates.withColumn("has_null", has_null).withColumn(
        "key_rows", F.sum(F.when(~F.col("has_null"), 1).otherwise(0)).over(key)
    )
    valid = ~F.col("has_null")

    def count_if(cond):
        return F.count_if(valid & cond).cast("long")

    share, carbon, renewable, total = (cond for _, cond in range_rules())
    return flagged.groupBy("zone").agg(
        F.count_if(F.col("has_null")).cast("long").alias("rows_with_null"),
        count_if(F.col("key_rows") > 1).alias("duplicate_key_rows"),
        count_if(share).alias("share_out_of_range"),
        count_if(carbon).alias("negative_carbon"),
        count_if(renewable).alias("negative_renewable"),
        count_if(total).alias("nonpositive_total"),
    )


def duplicate_timestamps(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Raw price and weather hours that occur more than once per zone."""
    feeds = prices.select(F.lit("prices").alias("feed"), "zone", "timestamp_utc").unionByName(
        weather.select(F.lit("weather").alias("feed"), "zone", "timestamp_utc")
    )
    return (
        feeds.groupBy("feed", "zone", "timestamp_utc")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def densify_clock(hourly: DataFrame) -> DataFrame:
    """Each zone's validated hours laid onto its full hourly UTC clock.

    The clock runs from the zone's first to last hour; absent hours are rows
    with ``present`` false and null measures. The clock is built per zone
    with ``sequence`` (bounded by the zone's span) and joined on the zone key.
    """
    span = hourly.groupBy("zone").agg(
        F.min("timestamp_utc").alias("lo"), F.max("timestamp_utc").alias("hi")
    )
    clock = span.select(
        "zone",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("timestamp_utc"),
    )
    present = hourly.withColumn("present", F.lit(True))
    out = clock.join(present, ["zone", "timestamp_utc"], "left")
    return out.select(
        "zone",
        "timestamp_utc",
        F.coalesce("present", F.lit(False)).alias("present"),
        *MEASURES,
    )


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Clock hours inside each zone's validated span that have no row."""
    span = hourly.groupBy("zone").agg(
        F.min("timestamp_utc").alias("lo"), F.max("timestamp_utc").alias("hi")
    )
    clock = span.select(
        "zone",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("timestamp_utc"),
    )
    gaps = clock.join(hourly.select("zone", "timestamp_utc"), ["zone", "timestamp_utc"], "left_anti")
    return gaps.withColumn(
        "missing_in_zone", F.count(F.lit(1)).over(Window.partitionBy("zone")).cast("long")
    )


def missing_hour_causes(
    gaps: DataFrame, prices: DataFrame, weather: DataFrame, mix: DataFrame, carbon: DataFrame
) -> DataFrame:
    """What each feed delivered for every missing hour.

    Gaps and feeds are put below each other and meet in one aggregate per zone and
    hour, so every feed is shuffled once and combined before. Each feed counts its
    ``rows`` and those that are ``sound``; carbon counts its values within the hour.
    """
    keys = ["zone", "timestamp_utc"]

    def rows(feed: DataFrame, name: str, hour, is_sound, is_invalid=F.lit(False)) -> DataFrame:
        return feed.select(
            "zone", hour.alias("timestamp_utc"), F.lit(name).alias("feed"), is_sound.alias("sound"), is_invalid.alias("invalid")
        )

    at, measured = F.col("timestamp_utc"), F.col("wind_speed").isNotNull() & F.col("solar_radiation").isNotNull()
    broken = {name: broken for name, broken in range_rules()}
    invalid = broken["share_range"] | broken["negative_renewable"] | broken["nonpositive_total"]
    parts = [
        rows(gaps, "gap", at, F.lit(True)),
        rows(prices, "price", at, F.col("electricity_price").isNotNull()),
        rows(weather, "weather", at, measured),
        rows(mix, "generation", at, F.col("renewable_share").isNotNull(), F.coalesce(invalid, F.lit(False))),
        rows(carbon, "carbon", utc_hour(), F.col("carbon_intensity_gco2_kwh").isNotNull()),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)

    def count(feed: str, column=F.lit(True)):
        return F.count_if((F.col("feed") == feed) & column)

    def state(feed: str):
        return F.when(count(feed) == 0, "absent").when(count(feed, F.col("sound")) == 0, "null")

    found = together.groupBy(*keys).agg(
        count("gap").alias("gaps"),
        *[
            state(feed).when(count(feed, F.col("sound")) > 1, "repeated").otherwise("ok").alias(f"{feed}_state")
            for feed in ("price", "weather")
        ],
        state("generation").when(count("generation", F.col("invalid")) > 0, "invalid").otherwise("ok").alias("generation_state"),
        F.when(count("carbon", F.col("sound")) == READINGS_PER_HOUR, "ok")
        .when(count("carbon", F.col("sound")) > 0, "incomplete")
        .otherwise("absent")
        .alias("carbon_state"),
    )
    return found.where(F.col("gaps") > 0).drop("gaps")


# Reference SQL (DuckDB) over the steps of ``wattshift/plans/hourly_table_ctes.sql``.
HOURLY_GENERATION_MIX_SQL = """
SELECT zone, timestamp_utc, total_generation, renewable_generation,
       CASE WHEN total_generation <> 0 THEN renewable_generation / total_generation END AS renewable_share
FROM generation_mix"""

HOURLY_CARBON_COMPLETE_SQL = "SELECT zone, timestamp_utc, carbon_intensity_gco2_kwh FROM carbon_hourly"

CONSTRAINT_VIOLATIONS_SQL = """
WITH c AS (
    SELECT *, timestamp_utc IS NULL OR electricity_price IS NULL OR renewable_share IS NULL
              OR renewable_generation IS NULL OR total_generation IS NULL OR carbon_intensity_gco2_kwh IS NULL
              OR wind_speed IS NULL OR solar_radiation IS NULL AS has_null
    FROM candidates
), k AS (
    SELECT *, sum(CASE WHEN has_null THEN 0 ELSE 1 END) OVER (PARTITION BY zone, timestamp_utc) AS key_rows FROM c
)
SELECT zone, count(*) FILTER (WHERE has_null) AS rows_with_null,
       count(*) FILTER (WHERE NOT has_null AND key_rows > 1) AS duplicate_key_rows,
       count(*) FILTER (WHERE NOT has_null AND (renewable_share < 0 OR renewable_share > 1)) AS share_out_of_range,
       count(*) FILTER (WHERE NOT has_null AND carbon_intensity_gco2_kwh < 0) AS negative_carbon,
       count(*) FILTER (WHERE NOT has_null AND renewable_generation < 0) AS negative_renewable,
       count(*) FILTER (WHERE NOT has_null AND total_generation <= 0) AS nonpositive_total
FROM k GROUP BY zone"""

GENERATION_TYPE_COVERAGE_SQL = """
WITH per_hour AS (
    SELECT zone, production_type, date_trunc('hour', timestamp_utc) AS hour, count(mw) AS n FROM generation GROUP BY ALL
), span AS (
    SELECT zone, CAST(date_diff('hour', min(hour), max(hour)) + 1 AS BIGINT) AS span_hours FROM per_hour GROUP BY zone
)
SELECT p.zone, p.production_type, s.span_hours,
       count(*) FILTER (WHERE n > 0) AS hours_with_value, count(*) FILTER (WHERE n = 0) AS hours_all_null,
       s.span_hours - count(*) AS hours_missing
FROM per_hour p JOIN span s USING (zone) GROUP BY p.zone, p.production_type, s.span_hours"""

DUPLICATE_TIMESTAMPS_SQL = """
SELECT 'prices' AS feed, zone, timestamp_utc, count(*) AS occurrences FROM prices GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'weather', zone, timestamp_utc, count(*) FROM weather GROUP BY ALL HAVING count(*) > 1"""

DENSIFY_CLOCK_SQL = """
WITH clock AS (
    SELECT zone, unnest(range(min(timestamp_utc), max(timestamp_utc) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS timestamp_utc
    FROM h GROUP BY zone
)
SELECT c.zone, c.timestamp_utc, h.zone IS NOT NULL AS present, h.electricity_price, h.renewable_share,
       h.renewable_generation, h.total_generation, h.carbon_intensity_gco2_kwh, h.wind_speed, h.solar_radiation
FROM clock c LEFT JOIN h USING (zone, timestamp_utc)"""

MISSING_HOURS_SQL = """
WITH clock AS (
    SELECT zone, unnest(range(min(timestamp_utc), max(timestamp_utc) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS timestamp_utc
    FROM h GROUP BY zone
), gaps AS (
    SELECT zone, timestamp_utc FROM clock ANTI JOIN h USING (zone, timestamp_utc)
)
SELECT zone, timestamp_utc, count(*) OVER (PARTITION BY zone) AS missing_in_zone FROM gaps"""

MISSING_HOUR_CAUSES_SQL = f"""
WITH gaps AS ({MISSING_HOURS_SQL}),
p AS (SELECT zone, timestamp_utc, count(*) AS n, count(electricity_price) AS sound FROM prices GROUP BY ALL),
w AS (SELECT zone, timestamp_utc, count(*) AS n, count(wind_speed + solar_radiation) AS sound FROM weather GROUP BY ALL),
c AS (SELECT zone, date_trunc('hour', timestamp_utc) AS timestamp_utc, count(carbon_intensity_gco2_kwh) AS sound
      FROM carbon GROUP BY ALL)
SELECT g.zone, g.timestamp_utc,
       CASE WHEN p.n IS NULL THEN 'absent' WHEN p.sound = 0 THEN 'null' WHEN p.sound > 1 THEN 'repeated' ELSE 'ok' END AS price_state,
       CASE WHEN w.n IS NULL THEN 'absent' WHEN w.sound = 0 THEN 'null' WHEN w.sound > 1 THEN 'repeated' ELSE 'ok' END AS weather_state,
       CASE WHEN m.zone IS NULL THEN 'absent' WHEN m.total_generation = 0 THEN 'null'
            WHEN m.total_generation < 0 OR m.renewable_generation < 0 OR m.renewable_generation > m.total_generation THEN 'invalid'
            ELSE 'ok' END AS generation_state,
       CASE WHEN c.sound = 4 THEN 'ok' WHEN c.sound > 0 THEN 'incomplete' ELSE 'absent' END AS carbon_state
FROM gaps g LEFT JOIN p USING (zone, timestamp_utc) LEFT JOIN w USING (zone, timestamp_utc)
LEFT JOIN generation_mix m USING (zone, timestamp_utc) LEFT JOIN c USING (zone, timestamp_utc)"""
