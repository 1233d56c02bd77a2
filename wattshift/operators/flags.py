"""Quartile thresholds, sustainability flags and calendars of the hourly table.

Thresholds are exact, linearly interpolated percentiles per zone. One zone's
series holds at most one row per hour (8,760 a year), so the exact percentile
buffer of a zone always fits in a task; the pooled approximate variant uses a
mergeable sketch for inputs of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshift.functions.columns import flag, to_local, weekday_name
from wattshift.schemas import MEASURES

# First quartile: hours at or below it count as cheap or low-carbon.
QUANTILE = 0.25
# Sketch accuracy of the approximate quartiles: relative rank error 1/accuracy.
APPROX_ACCURACY = 10_000

THRESHOLD_MEASURES = {
    "electricity_price": "cheap_price_threshold",
    "carbon_intensity_gco2_kwh": "low_carbon_threshold_gco2_kwh",
}


def quartile_thresholds(hourly: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Exact interpolated ``quantile`` of price and carbon per zone."""
    return hourly.groupBy("zone").agg(
        F.percentile("electricity_price", quantile).alias("cheap_price_threshold"),
        F.percentile("carbon_intensity_gco2_kwh", quantile).alias(
            "low_carbon_threshold_gco2_kwh"
        ),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quartile_thresholds(
    hourly: DataFrame, quantile: float = QUANTILE, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate quartiles per zone and pooled over all zones (zone NULL).

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregates combine map-side and no group's values are ever buffered whole.
    The rank error is at most ``1 / accuracy`` of the group's rows.
    """
    return hourly.rollup("zone").agg(
        F.percentile_approx("electricity_price", quantile, accuracy).alias(
            "cheap_price_threshold"
        ),
        F.percentile_approx("carbon_intensity_gco2_kwh", quantile, accuracy).alias(
            "low_carbon_threshold_gco2_kwh"
        ),
        F.count(F.lit(1)).alias("rows"),
    )


def ranked_quantiles(hourly: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The same quartiles by ranking: number values 1..n and interpolate.

    With ``i = (n - 1) q`` the result lies between the values ranked
    ``floor(i) + 1`` and ``min(floor(i) + 2, n)``, weighted by ``i - floor(i)``.
    """
    long = hourly.select(
        "zone",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                    for m in THRESHOLD_MEASURES
                ]
            )
        ).alias("m"),
    ).select("zone", "m.measure", "m.v")
    w = Window.partitionBy("zone", "measure").orderBy("v")
    ranked = long.withColumn("r", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("zone", "measure"))
    )
    pos = (F.col("n") - 1) * F.lit(quantile)
    ranked = ranked.withColumn("i", pos).withColumn("lo_rank", F.floor("i") + 1).withColumn(
        "hi_rank", F.least(F.floor("i") + 2, F.col("n"))
    )
    agg = ranked.groupBy("zone", "measure").agg(
        F.max(F.when(F.col("r") == F.col("lo_rank"), F.col("v"))).alias("lo_v"),
        F.max(F.when(F.col("r") == F.col("hi_rank"), F.col("v"))).alias("hi_v"),
        F.first("i").alias("i"),
    )
    frac = F.col("i") - F.floor("i")
    return agg.select(
        "zone",
        "measure",
        (F.col("lo_v") + frac * (F.col("hi_v") - F.col("lo_v"))).alias("ranked_value"),
    )


def threshold_cross_check(hourly: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Ranked quartiles beside the direct percentile; ``agree`` within ``tolerance``."""
    direct = quartile_thresholds(hourly).select(
        "zone",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(c).alias("direct_value"))
                    for m, c in THRESHOLD_MEASURES.items()
                ]
            )
        ).alias("d"),
    ).select("zone", "d.measure", "d.direct_value")
    both = ranked_quantiles(hourly).join(direct, ["zone", "measure"], "inner")
    diff = F.abs(F.col("ranked_value") - F.col("direct_value"))
    scale = F.greatest(F.abs("ranked_value"), F.abs("direct_value"))
    return both.select(
        "zone",
        "measure",
        "ranked_value",
        "direct_value",
        F.coalesce(diff <= F.lit(tolerance) * scale, F.lit(False)).alias("agree"),
    )


def with_thresholds(hourly: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Every row with its zone's thresholds, as window aggregates over the zone.

    One shuffle by zone, no join back: each zone's percentile is computed in
    the partition that holds its rows.
    """
    z = Window.partitionBy("zone")
    return hourly.withColumn(
        "cheap_price_threshold", F.percentile("electricity_price", quantile).over(z)
    ).withColumn(
        "low_carbon_threshold_gco2_kwh",
        F.percentile("carbon_intensity_gco2_kwh", quantile).over(z),
    )


def sustainability_flags(hourly: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Flags per hour: cheap, low-carbon (inclusive of the threshold), both,
    negative price, and the legacy aliases ``is_clean`` and ``is_cheap_and_clean``.

    All columns of the input are kept.
    """
    t = with_thresholds(hourly, quantile)
    cheap = F.col("electricity_price") <= F.col("cheap_price_threshold")
    low = F.col("carbon_intensity_gco2_kwh") <= F.col("low_carbon_threshold_gco2_kwh")
    return (
        t.withColumn("is_cheap", flag(cheap))
        .withColumn("is_low_carbon", flag(low))
        .withColumn("is_cheap_and_low_carbon", flag(cheap & low))
        .withColumn("is_clean", F.col("is_low_carbon"))
        .withColumn("is_cheap_and_clean", F.col("is_cheap_and_low_carbon"))
        .withColumn("is_negative_price", flag(F.col("electricity_price") < 0))
        .drop("cheap_price_threshold", "low_carbon_threshold_gco2_kwh")
    )


FLAG_COLUMNS = [
    "is_cheap",
    "is_low_carbon",
    "is_cheap_and_low_carbon",
    "is_clean",
    "is_cheap_and_clean",
    "is_negative_price",
]


def local_calendar(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Local wall-clock time, date, hour and weekday name in each zone's time zone.

    When clocks go back two UTC hours share one local hour; both rows stay.
    All columns of the input are kept.
    """
    tz = zones.select("zone", "time_zone")
    local = to_local("timestamp_utc", "time_zone")
    return (
        hourly.join(tz, "zone", "inner")
        .withColumn("timestamp_local", local)
        .withColumn("date_local", F.to_date("timestamp_local"))
        .withColumn("hour_local", F.hour("timestamp_local").cast("int"))
        .withColumn("weekday_name_local", weekday_name("timestamp_local"))
        .drop("time_zone")
    )


def hourly_dashboard(flagged: DataFrame) -> DataFrame:
    """The dashboard view: hourly rows with UTC calendar fields and three flags.

    ``weekday_number_utc`` counts from Sunday = 0.
    """
    ts = F.col("timestamp_utc")
    return flagged.select(
        "zone",
        "timestamp_utc",
        *MEASURES,
        F.to_date(ts).alias("date_utc"),
        F.hour(ts).cast("int").alias("hour_utc"),
        (F.dayofweek(ts) - 1).cast("int").alias("weekday_number_utc"),
        weekday_name(ts).alias("weekday_name_utc"),
        "is_cheap",
        "is_low_carbon",
        "is_cheap_and_low_carbon",
    )


def hour_status(flagged: DataFrame) -> DataFrame:
    """Good (cheap and low-carbon), mixed (one of them, named) or wait (neither)."""
    cheap = F.col("is_cheap") == 1
    low = F.col("is_low_carbon") == 1
    status = F.when(cheap & low, "good").when(cheap | low, "mixed").otherwise("wait")
    advantage = F.when(cheap & ~low, "lower price").when(low & ~cheap, "lower carbon intensity")
    return flagged.select("zone", "timestamp_utc", status.alias("status"), advantage.alias("advantage"))


# Reference SQL (DuckDB) over the validated hourly table ``h``; see
# ``wattshift.plans.sql.with_hourly``. FLAGGED_CTES adds thresholds, the
# flagged table ``f``, and the local-calendar tables ``hl`` (of h) and ``fl``
# (of f).
FLAGGED_CTES = """
thresholds AS (
    SELECT zone,
           quantile_cont(electricity_price, 0.25) AS cheap_price_threshold,
           quantile_cont(carbon_intensity_gco2_kwh, 0.25) AS low_carbon_threshold_gco2_kwh,
           count(*) AS "rows"
    FROM h GROUP BY zone
),
f AS (
    SELECT h.*,
           CAST(h.electricity_price <= t.cheap_price_threshold AS INTEGER) AS is_cheap,
           CAST(h.carbon_intensity_gco2_kwh <= t.low_carbon_threshold_gco2_kwh AS INTEGER) AS is_low_carbon,
           CAST(h.electricity_price <= t.cheap_price_threshold
                AND h.carbon_intensity_gco2_kwh <= t.low_carbon_threshold_gco2_kwh AS INTEGER) AS is_cheap_and_low_carbon,
           CAST(h.carbon_intensity_gco2_kwh <= t.low_carbon_threshold_gco2_kwh AS INTEGER) AS is_clean,
           CAST(h.electricity_price <= t.cheap_price_threshold
                AND h.carbon_intensity_gco2_kwh <= t.low_carbon_threshold_gco2_kwh AS INTEGER) AS is_cheap_and_clean,
           CAST(h.electricity_price < 0 AS INTEGER) AS is_negative_price
    FROM h JOIN thresholds t USING (zone)
),
hl AS (
    SELECT h.*, timezone(z.time_zone, h.timestamp_utc AT TIME ZONE 'UTC') AS timestamp_local
    FROM h JOIN zones z USING (zone)
),
fl AS (
    SELECT f.*, timezone(z.time_zone, f.timestamp_utc AT TIME ZONE 'UTC') AS timestamp_local,
           CAST(timezone(z.time_zone, f.timestamp_utc AT TIME ZONE 'UTC') AS DATE) AS date_local,
           CAST(hour(timezone(z.time_zone, f.timestamp_utc AT TIME ZONE 'UTC')) AS INTEGER) AS hour_local,
           dayname(timezone(z.time_zone, f.timestamp_utc AT TIME ZONE 'UTC')) AS weekday_name_local
    FROM f JOIN zones z USING (zone)
)"""

QUARTILE_THRESHOLDS_SQL = 'SELECT zone, cheap_price_threshold, low_carbon_threshold_gco2_kwh, "rows" FROM thresholds'

SUSTAINABILITY_FLAGS_SQL = """
SELECT zone, timestamp_utc, electricity_price, carbon_intensity_gco2_kwh, renewable_share,
       is_cheap, is_low_carbon, is_cheap_and_low_carbon, is_clean, is_cheap_and_clean, is_negative_price
FROM f"""

LOCAL_CALENDAR_SQL = """
SELECT zone, timestamp_utc, timestamp_local, date_local, hour_local, weekday_name_local FROM fl"""

HOURLY_DASHBOARD_SQL = """
SELECT zone, timestamp_utc, electricity_price, renewable_share, renewable_generation, total_generation,
       carbon_intensity_gco2_kwh, wind_speed, solar_radiation,
       CAST(timestamp_utc AS DATE) AS date_utc, CAST(hour(timestamp_utc) AS INTEGER) AS hour_utc,
       CAST(dayofweek(timestamp_utc) AS INTEGER) AS weekday_number_utc, dayname(timestamp_utc) AS weekday_name_utc,
       is_cheap, is_low_carbon, is_cheap_and_low_carbon
FROM f"""

HOUR_STATUS_SQL = """
SELECT zone, timestamp_utc,
       CASE WHEN is_cheap = 1 AND is_low_carbon = 1 THEN 'good'
            WHEN is_cheap = 1 OR is_low_carbon = 1 THEN 'mixed' ELSE 'wait' END AS status,
       CASE WHEN is_cheap = 1 AND is_low_carbon = 0 THEN 'lower price'
            WHEN is_cheap = 0 AND is_low_carbon = 1 THEN 'lower carbon intensity' END AS advantage
FROM f"""

THRESHOLD_CROSS_CHECK_SQL = """
SELECT r.zone, r.measure, r.ranked_value,
       CASE r.measure WHEN 'electricity_price' THEN t.cheap_price_threshold ELSE t.low_carbon_threshold_gco2_kwh END AS direct_value,
       abs(r.ranked_value - CASE r.measure WHEN 'electricity_price' THEN t.cheap_price_threshold
                                           ELSE t.low_carbon_threshold_gco2_kwh END)
           <= 1e-9 * greatest(abs(r.ranked_value),
                              abs(CASE r.measure WHEN 'electricity_price' THEN t.cheap_price_threshold
                                                 ELSE t.low_carbon_threshold_gco2_kwh END)) AS agree
FROM (
    SELECT zone, measure,
           max(CASE WHEN rn = floor((n - 1) * 0.25) + 1 THEN v END)
           + ((n - 1) * 0.25 - floor((n - 1) * 0.25))
             * (max(CASE WHEN rn = least(floor((n - 1) * 0.25) + 2, n) THEN v END)
                - max(CASE WHEN rn = floor((n - 1) * 0.25) + 1 THEN v END)) AS ranked_value
    FROM (
        SELECT zone, measure, v,
               row_number() OVER (PARTITION BY zone, measure ORDER BY v) AS rn,
               count(*) OVER (PARTITION BY zone, measure) AS n
        FROM (
            SELECT zone, 'electricity_price' AS measure, electricity_price AS v FROM h
            UNION ALL
            SELECT zone, 'carbon_intensity_gco2_kwh', carbon_intensity_gco2_kwh FROM h
        )
    )
    GROUP BY zone, measure, n
) r JOIN thresholds t USING (zone)"""
