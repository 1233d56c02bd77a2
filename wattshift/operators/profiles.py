"""Summaries and profiles of the hourly table, per zone.

Every aggregate groups by ``zone`` plus the grain of the summary, so Spark
plans a partial (map-side) and a final hash aggregate and one job serves all
zones. Exact medians and quartiles buffer one group's values, which is bounded
by the hours of one zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshift.functions.columns import hour_index, rounded
from wattshift.functions.stats import pearson
from wattshift.schemas import MEASURES

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Equal-width histogram bins per measure.
HISTOGRAM_BINS = {"electricity_price": 40, "renewable_share": 35}

# Trailing calendar days of the daily price trend, the day itself included.
TREND_DAYS = 7


# ------------------------------------------------------------- SQL-view sums
def daily_summary_utc(dashboard: DataFrame) -> DataFrame:
    """Per zone and UTC date: hours, price statistics, means and good hours."""
    return dashboard.groupBy("zone", "date_utc").agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.avg("electricity_price").alias("avg_price"),
        F.min("electricity_price").alias("min_price"),
        F.max("electricity_price").alias("max_price"),
        F.avg("renewable_share").alias("avg_renewable_share"),
        F.avg("carbon_intensity_gco2_kwh").alias("avg_carbon_intensity"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("solar_radiation").alias("avg_solar_radiation"),
        F.sum("is_cheap_and_low_carbon").cast("long").alias("good_hours"),
    )


def hourly_summary_utc(dashboard: DataFrame) -> DataFrame:
    """Per zone and UTC hour of day: hours, means, good hours and good rate."""
    return dashboard.groupBy("zone", "hour_utc").agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.avg("electricity_price").alias("avg_price"),
        F.avg("renewable_share").alias("avg_renewable_share"),
        F.avg("carbon_intensity_gco2_kwh").alias("avg_carbon_intensity"),
        F.sum("is_cheap_and_low_carbon").cast("long").alias("good_hours"),
        (F.sum("is_cheap_and_low_carbon") / F.count(F.lit(1))).cast("double").alias("good_rate"),
    )


def latest_daily_summaries(daily: DataFrame, days: int = 10) -> DataFrame:
    """Each zone's ``days`` most recent daily summaries, recency 1 the newest."""
    w = Window.partitionBy("zone").orderBy(F.col("date_utc").desc())
    ranked = daily.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= days)
    return ranked.select("zone", "recency", *[c for c in daily.columns if c != "zone"])


# ----------------------------------------------------------- headline totals
def flag_totals(flagged: DataFrame) -> DataFrame:
    """Rows, cheap, low-carbon and good hours per zone, and the good share."""
    return flagged.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_cheap").cast("long").alias("cheap_hours"),
        F.sum("is_low_carbon").cast("long").alias("low_carbon_hours"),
        F.sum("is_cheap_and_low_carbon").cast("long").alias("good_hours"),
        (F.sum("is_cheap_and_low_carbon") / F.count(F.lit(1))).cast("double").alias("good_share"),
    )


def kpi_summary(flagged_local: DataFrame) -> DataFrame:
    """Headline figures per zone, unrounded, with the local date span."""
    return flagged_local.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("electricity_price").alias("mean_price"),
        F.avg("carbon_intensity_gco2_kwh").alias("mean_carbon"),
        F.avg("renewable_share").alias("mean_share"),
        F.sum("is_cheap_and_low_carbon").cast("long").alias("good_hours"),
        F.min("date_local").alias("first_date_local"),
        F.max("date_local").alias("last_date_local"),
    )


# ------------------------------------------------------------ distributions
def _long_measures(hourly: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per zone, hour and measure (``unpivot``)."""
    return hourly.unpivot(["zone", "timestamp_utc"], list(measures), "measure", "value")


def describe_measures(hourly: DataFrame, measures=MEASURES) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per zone and measure."""
    long = _long_measures(hourly, measures)
    return long.groupBy("zone", "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", 0.25).alias("q25"),
        F.percentile("value", 0.5).alias("median"),
        F.percentile("value", 0.75).alias("q75"),
        F.max("value").alias("max"),
    )


def price_distribution(hourly: DataFrame) -> DataFrame:
    """How often prices were negative, and the mean and exact median price."""
    return hourly.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("electricity_price") < 0).cast("long").alias("negative_hours"),
        (F.count_if(F.col("electricity_price") < 0) / F.count(F.lit(1))).alias("negative_share"),
        F.avg("electricity_price").alias("mean_price"),
        F.percentile("electricity_price", 0.5).alias("median_price"),
    )


def measure_histograms(hourly: DataFrame, bins: dict[str, int] = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of each zone's measures."""
    n_bins = F.create_map(*[x for m, b in bins.items() for x in (F.lit(m), F.lit(b))])
    return equal_width_histogram(_long_measures(hourly, list(bins)), ["zone", "measure"], n_bins[F.col("measure")])


def equal_width_histogram(values: DataFrame, keys: list[str], n_bins: Column) -> DataFrame:
    """Histogram of ``value`` for each key, from its minimum to its maximum.

    Every bin is reported, empty ones included. A value belongs to the bin whose
    reported edges hold it: from ``bin_start`` on and below ``bin_end``; the last
    bin has the maximum too. Where all values are equal, one bin holds every row.
    """
    spans = values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    spans = spans.withColumn("b", F.when(F.col("hi") == F.col("lo"), 1).otherwise(n_bins))
    spans = spans.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("b"))

    def edge(number: Column) -> Column:
        return F.when(number == F.col("b"), F.col("hi")).otherwise(F.col("lo") + number * F.col("w"))

    # Division can land a value next to its bin; the edges decide.
    near = F.when(F.col("w") == 0, 0).otherwise(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"))
    binned = values.join(spans, keys).withColumn("near", F.least(near, F.col("b") - 1))
    moved = F.when((F.col("value") < edge(F.col("near"))) & (F.col("near") > 0), F.col("near") - 1).when(
        (F.col("value") >= edge(F.col("near") + 1)) & (F.col("near") < F.col("b") - 1), F.col("near") + 1
    )
    counts = binned.groupBy(*keys, (F.coalesce(moved, "near") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spine = spans.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("b"))))
    return spine.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("bin_start"),
        edge(F.col("bin")).alias("bin_end"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


# ----------------------------------------------------------- local profiles
def price_by_hour(hourly_local: DataFrame) -> DataFrame:
    """Per zone and local hour: mean and median price, mean share, rows."""
    return hourly_local.groupBy("zone", "hour_local").agg(
        F.avg("electricity_price").alias("mean_price"),
        F.percentile("electricity_price", 0.5).alias("median_price"),
        F.avg("renewable_share").alias("mean_share"),
        F.count(F.lit(1)).alias("rows"),
    )


def _weekday_number(ts) -> F.Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts).cast("int")


def price_by_weekday(hourly_local: DataFrame) -> DataFrame:
    """Seven rows per zone, Monday first; a weekday without rows has nulls."""
    stats = (
        hourly_local.withColumn("weekday_number", _weekday_number("date_local"))
        .groupBy("zone", "weekday_number")
        .agg(
            F.avg("electricity_price").alias("mean_price"),
            F.percentile("electricity_price", 0.5).alias("median_price"),
            F.avg("renewable_share").alias("mean_share"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    spine = (
        hourly_local.select("zone")
        .distinct()
        .select("zone", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday_number"))
    )
    out = spine.join(stats, ["zone", "weekday_number"], "left")
    return out.select(
        "zone",
        F.col("weekday_number").cast("int").alias("weekday_number"),
        F.get(names, F.col("weekday_number")).alias("weekday_name"),
        (F.col("weekday_number") >= 5).alias("is_weekend"),
        "mean_price",
        "median_price",
        "mean_share",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def price_heatmap(hourly_local: DataFrame) -> DataFrame:
    """Weekday × local-hour grid of mean price; the 24 hour columns always exist."""
    grid = (
        hourly_local.withColumn("weekday_number", _weekday_number("date_local"))
        .groupBy("zone", "weekday_number")
        .pivot("hour_local", list(range(24)))
        .agg(F.avg("electricity_price"))
    )
    return grid.select(
        "zone",
        F.col("weekday_number").cast("int").alias("weekday_number"),
        *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in range(24)],
    )


def hourly_profile(flagged_local: DataFrame, keys=("zone",)) -> DataFrame:
    """P: per local hour, mean price, carbon, share and rate of good hours."""
    return flagged_local.groupBy(*keys, "hour_local").agg(
        F.avg("electricity_price").alias("electricity_price"),
        F.avg("carbon_intensity_gco2_kwh").alias("carbon_intensity_gco2_kwh"),
        F.avg("renewable_share").alias("renewable_share"),
        F.avg("is_cheap_and_low_carbon").cast("double").alias("cheap_low_carbon_rate"),
    )


def recommendation_profile(flagged_local: DataFrame) -> DataFrame:
    """The local-hour profile with the good and observed counts behind the rate."""
    return flagged_local.groupBy("zone", "hour_local").agg(
        F.avg("electricity_price").alias("avg_price"),
        F.avg("renewable_share").alias("avg_renewable_share"),
        F.avg("carbon_intensity_gco2_kwh").alias("avg_carbon_intensity"),
        F.sum("is_cheap_and_low_carbon").cast("long").alias("cheap_low_carbon_hours"),
        F.count(F.lit(1)).alias("observed_hours"),
        (F.sum("is_cheap_and_low_carbon") / F.count(F.lit(1))).cast("double").alias(
            "cheap_low_carbon_rate"
        ),
    )


# ------------------------------------------------------------- relationships
def correlations(hourly: DataFrame) -> DataFrame:
    """Pearson r of price–carbon, share–carbon and share–price per zone."""
    return hourly.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        pearson("electricity_price", "carbon_intensity_gco2_kwh").alias("r_price_carbon"),
        pearson("renewable_share", "carbon_intensity_gco2_kwh").alias("r_share_carbon"),
        pearson("renewable_share", "electricity_price").alias("r_share_price"),
    )


TREND_PAIRS = [
    ("electricity_price", "carbon_intensity_gco2_kwh"),
    ("carbon_intensity_gco2_kwh", "renewable_share"),
]


def linear_trend(hourly: DataFrame, pairs=TREND_PAIRS) -> DataFrame:
    """Least-squares line ``y = intercept + slope x`` per zone and pair.

    All three figures are NULL when x is constant.
    """
    parts = []
    for y, x in pairs:
        varx = F.var_pop(x)
        parts.append(
            hourly.groupBy("zone").agg(
                F.lit(y).alias("y"),
                F.lit(x).alias("x"),
                F.when(varx > 0, F.regr_slope(y, x)).alias("slope"),
                F.when(varx > 0, F.regr_intercept(y, x)).alias("intercept"),
                F.when(varx > 0, F.pow(pearson(x, y), 2)).alias("r_squared"),
                F.count(F.lit(1)).alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_autocorrelation(hourly: DataFrame) -> DataFrame:
    """Lag-one-hour Pearson r of price over truly adjacent hours only."""
    w = Window.partitionBy("zone").orderBy(hour_index("timestamp_utc")).rangeBetween(-1, -1)
    pairs = hourly.select(
        "zone", F.col("electricity_price").alias("x"), F.max("electricity_price").over(w).alias("x_prev")
    ).where(F.col("x_prev").isNotNull())
    return (
        hourly.select("zone")
        .distinct()
        .join(
            pairs.groupBy("zone").agg(
                F.count(F.lit(1)).alias("pairs"), pearson("x", "x_prev").alias("lag1_autocorrelation")
            ),
            "zone",
            "left",
        )
        .select(
            "zone",
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
            F.when(F.col("pairs") >= 2, F.col("lag1_autocorrelation")).alias("lag1_autocorrelation"),
        )
    )


def daily_trend(hourly_local: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Daily mean price per local date and its trailing ``days``-day mean.

    Every calendar date of the zone's span is a row, empty ones with a NULL
    mean; the trailing frame counts calendar days, not rows.
    """
    daily = hourly_local.groupBy("zone", "date_local").agg(
        F.avg("electricity_price").alias("daily_mean_price")
    )
    spine = (
        daily.groupBy("zone")
        .agg(F.min("date_local").alias("lo"), F.max("date_local").alias("hi"))
        .select("zone", F.explode(F.sequence("lo", "hi")).alias("date_local"))
    )
    full = spine.join(daily, ["zone", "date_local"], "left")
    day_no = F.unix_date("date_local")
    w = Window.partitionBy("zone").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return full.select(
        "zone", "date_local", "daily_mean_price", F.avg("daily_mean_price").over(w).alias("trend_7d")
    )


def available_hours(hourly_local: DataFrame) -> DataFrame:
    """Local dates with data, newest first, with their sorted distinct hours."""
    out = hourly_local.groupBy("zone", "date_local").agg(
        F.sort_array(F.collect_set("hour_local")).alias("hours")
    )
    return out.select("zone", "date_local", "hours", F.size("hours").cast("int").alias("hour_count")).orderBy(
        "zone", F.col("date_local").desc()
    )


# ------------------------------------------------------------------ top-k
def first_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Per zone, the ``k`` earliest validated hours: a quick look at the table."""
    w = Window.partitionBy("zone").orderBy("timestamp_utc")
    ranked = hourly.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("zone", "position", *[c for c in hourly.columns if c != "zone"])


def top_good_hours(flagged: DataFrame, k: int = 10) -> DataFrame:
    """Per zone, the ``k`` cheapest good hours, higher share first on equal price."""
    w = Window.partitionBy("zone").orderBy(
        F.col("electricity_price").asc(), F.col("renewable_share").desc(), F.col("timestamp_utc").asc()
    )
    good = flagged.where(F.col("is_cheap_and_low_carbon") == 1)
    ranked = good.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(
        "zone",
        "position",
        "timestamp_utc",
        "electricity_price",
        "renewable_share",
        "carbon_intensity_gco2_kwh",
    )


def cheapest_hours(by_hour: DataFrame, k: int = 6) -> DataFrame:
    """Per zone, the ``k`` local hours with the lowest mean price."""
    w = Window.partitionBy("zone").orderBy(rounded("mean_price").asc(), F.col("hour_local").asc())
    ranked = by_hour.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("zone", "position", "hour_local", "mean_price")


# Reference SQL (DuckDB) over ``h``, ``f``, ``hl`` and ``fl`` (see
# ``wattshift.operators.flags.FLAGGED_CTES``).
DASHBOARD_CTE = """
dash AS (
    SELECT *, CAST(timestamp_utc AS DATE) AS date_utc, CAST(hour(timestamp_utc) AS INTEGER) AS hour_utc FROM f
),
daily AS (
    SELECT zone, date_utc, count(*) AS hours_observed, avg(electricity_price) AS avg_price,
           min(electricity_price) AS min_price, max(electricity_price) AS max_price,
           avg(renewable_share) AS avg_renewable_share, avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity,
           avg(wind_speed) AS avg_wind_speed, avg(solar_radiation) AS avg_solar_radiation,
           CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours
    FROM dash GROUP BY zone, date_utc
)"""

DAILY_SUMMARY_UTC_SQL = "SELECT * FROM daily"

HOURLY_SUMMARY_UTC_SQL = """
SELECT zone, hour_utc, count(*) AS hours_observed, avg(electricity_price) AS avg_price,
       avg(renewable_share) AS avg_renewable_share, avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity,
       CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours,
       sum(is_cheap_and_low_carbon) / count(*) AS good_rate
FROM dash GROUP BY zone, hour_utc"""

LATEST_DAILY_SUMMARIES_SQL = """
SELECT zone, CAST(recency AS INTEGER) AS recency, date_utc, hours_observed, avg_price, min_price, max_price,
       avg_renewable_share, avg_carbon_intensity, avg_wind_speed, avg_solar_radiation, good_hours
FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY date_utc DESC) AS recency FROM daily)
WHERE recency <= 10"""

FLAG_TOTALS_SQL = """
SELECT zone, count(*) AS "rows", CAST(sum(is_cheap) AS BIGINT) AS cheap_hours,
       CAST(sum(is_low_carbon) AS BIGINT) AS low_carbon_hours,
       CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours,
       sum(is_cheap_and_low_carbon) / count(*) AS good_share
FROM f GROUP BY zone"""

KPI_SUMMARY_SQL = """
SELECT zone, count(*) AS "rows", avg(electricity_price) AS mean_price, avg(carbon_intensity_gco2_kwh) AS mean_carbon,
       avg(renewable_share) AS mean_share, CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours,
       min(date_local) AS first_date_local, max(date_local) AS last_date_local
FROM fl GROUP BY zone"""

DESCRIBE_MEASURES_SQL = """
SELECT zone, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM (UNPIVOT h ON electricity_price, renewable_share, renewable_generation, total_generation,
      carbon_intensity_gco2_kwh, wind_speed, solar_radiation INTO NAME measure VALUE value)
GROUP BY zone, measure"""

PRICE_DISTRIBUTION_SQL = """
SELECT zone, count(*) AS "rows", count(*) FILTER (WHERE electricity_price < 0) AS negative_hours,
       count(*) FILTER (WHERE electricity_price < 0) / count(*) AS negative_share,
       avg(electricity_price) AS mean_price, quantile_cont(electricity_price, 0.5) AS median_price
FROM h GROUP BY zone"""

MEASURE_HISTOGRAMS_SQL = """
WITH long AS (
    SELECT zone, 'electricity_price' AS measure, 40 AS b, electricity_price AS v FROM h
    UNION ALL SELECT zone, 'renewable_share', 35, renewable_share FROM h
), spans AS (
    SELECT zone, measure, CASE WHEN min(v) = max(v) THEN 1 ELSE b END AS b, min(v) AS lo, max(v) AS hi
    FROM long GROUP BY zone, measure, long.b
), edges AS (
    SELECT zone, measure, b, unnest(range(1, b + 1)) AS bin, lo, hi, (hi - lo) / b AS w FROM spans
), bins AS (
    SELECT zone, measure, b, bin, lo + (bin - 1) * w AS bin_start, CASE WHEN bin = b THEN hi ELSE lo + bin * w END AS bin_end
    FROM edges
)
SELECT s.zone, s.measure, CAST(s.bin AS INTEGER) AS bin, s.bin_start, s.bin_end, count(l.v) AS "rows"
FROM bins s LEFT JOIN long l
  ON l.zone = s.zone AND l.measure = s.measure AND l.v >= s.bin_start AND (l.v < s.bin_end OR s.bin = s.b)
GROUP BY ALL"""

PRICE_BY_HOUR_SQL = """
SELECT zone, CAST(hour(timestamp_local) AS INTEGER) AS hour_local, avg(electricity_price) AS mean_price,
       quantile_cont(electricity_price, 0.5) AS median_price, avg(renewable_share) AS mean_share, count(*) AS "rows"
FROM hl GROUP BY ALL"""

PRICE_BY_WEEKDAY_SQL = """
WITH s AS (
    SELECT zone, CAST(isodow(timestamp_local) - 1 AS INTEGER) AS weekday_number, avg(electricity_price) AS mean_price,
           quantile_cont(electricity_price, 0.5) AS median_price, avg(renewable_share) AS mean_share, count(*) AS n
    FROM hl GROUP BY ALL
), spine AS (
    SELECT zone, CAST(unnest(range(0, 7)) AS INTEGER) AS weekday_number FROM (SELECT DISTINCT zone FROM h)
)
SELECT spine.zone, spine.weekday_number,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][spine.weekday_number + 1] AS weekday_name,
       spine.weekday_number >= 5 AS is_weekend, s.mean_price, s.median_price, s.mean_share,
       CAST(coalesce(s.n, 0) AS BIGINT) AS "rows"
FROM spine LEFT JOIN s USING (zone, weekday_number)"""

PRICE_HEATMAP_SQL = "SELECT zone, CAST(isodow(timestamp_local) - 1 AS INTEGER) AS weekday_number, " + ", ".join(
    f"avg(electricity_price) FILTER (WHERE hour(timestamp_local) = {h}) AS h{h:02d}" for h in range(24)
) + " FROM hl GROUP BY ALL"

HOURLY_PROFILE_SQL = """
SELECT zone, hour_local, avg(electricity_price) AS electricity_price,
       avg(carbon_intensity_gco2_kwh) AS carbon_intensity_gco2_kwh, avg(renewable_share) AS renewable_share,
       avg(is_cheap_and_low_carbon) AS cheap_low_carbon_rate
FROM fl GROUP BY zone, hour_local"""

RECOMMENDATION_PROFILE_SQL = """
SELECT zone, hour_local, avg(electricity_price) AS avg_price, avg(renewable_share) AS avg_renewable_share,
       avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity,
       CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS cheap_low_carbon_hours, count(*) AS observed_hours,
       sum(is_cheap_and_low_carbon) / count(*) AS cheap_low_carbon_rate
FROM fl GROUP BY zone, hour_local"""

CORRELATIONS_SQL = """
SELECT zone, count(*) AS "rows",
       CASE WHEN stddev_samp(electricity_price) > 0 AND stddev_samp(carbon_intensity_gco2_kwh) > 0
            THEN corr(electricity_price, carbon_intensity_gco2_kwh) END AS r_price_carbon,
       CASE WHEN stddev_samp(renewable_share) > 0 AND stddev_samp(carbon_intensity_gco2_kwh) > 0
            THEN corr(renewable_share, carbon_intensity_gco2_kwh) END AS r_share_carbon,
       CASE WHEN stddev_samp(renewable_share) > 0 AND stddev_samp(electricity_price) > 0
            THEN corr(renewable_share, electricity_price) END AS r_share_price
FROM h GROUP BY zone"""

LINEAR_TREND_SQL = """
SELECT zone, 'electricity_price' AS y, 'carbon_intensity_gco2_kwh' AS x,
       CASE WHEN var_pop(carbon_intensity_gco2_kwh) > 0 THEN regr_slope(electricity_price, carbon_intensity_gco2_kwh) END AS slope,
       CASE WHEN var_pop(carbon_intensity_gco2_kwh) > 0 THEN regr_intercept(electricity_price, carbon_intensity_gco2_kwh) END AS intercept,
       CASE WHEN var_pop(carbon_intensity_gco2_kwh) > 0 AND var_pop(electricity_price) > 0
            THEN power(corr(electricity_price, carbon_intensity_gco2_kwh), 2) END AS r_squared,
       count(*) AS "rows"
FROM h GROUP BY zone
UNION ALL
SELECT zone, 'carbon_intensity_gco2_kwh', 'renewable_share',
       CASE WHEN var_pop(renewable_share) > 0 THEN regr_slope(carbon_intensity_gco2_kwh, renewable_share) END,
       CASE WHEN var_pop(renewable_share) > 0 THEN regr_intercept(carbon_intensity_gco2_kwh, renewable_share) END,
       CASE WHEN var_pop(renewable_share) > 0 AND var_pop(carbon_intensity_gco2_kwh) > 0
            THEN power(corr(carbon_intensity_gco2_kwh, renewable_share), 2) END,
       count(*)
FROM h GROUP BY zone"""

PRICE_AUTOCORRELATION_SQL = """
WITH pairs AS (
    SELECT a.zone, a.electricity_price AS x, b.electricity_price AS x_prev
    FROM h a JOIN h b ON a.zone = b.zone AND b.timestamp_utc = a.timestamp_utc - INTERVAL 1 HOUR
), z AS (SELECT DISTINCT zone FROM h)
SELECT z.zone, count(p.x) AS pairs,
       CASE WHEN count(p.x) >= 2 AND stddev_samp(p.x) > 0 AND stddev_samp(p.x_prev) > 0 THEN corr(p.x, p.x_prev) END
           AS lag1_autocorrelation
FROM z LEFT JOIN pairs p USING (zone) GROUP BY z.zone"""

DAILY_TREND_SQL = """
WITH d AS (
    SELECT zone, CAST(timestamp_local AS DATE) AS date_local, avg(electricity_price) AS daily_mean_price
    FROM hl GROUP BY ALL
), spine AS (
    SELECT zone, CAST(unnest(range(min(date_local), max(date_local) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_local
    FROM d GROUP BY zone
), full_days AS (
    SELECT spine.zone, spine.date_local, d.daily_mean_price FROM spine LEFT JOIN d USING (zone, date_local)
)
SELECT a.zone, a.date_local, a.daily_mean_price, avg(b.daily_mean_price) AS trend_7d
FROM full_days a JOIN full_days b ON a.zone = b.zone AND b.date_local BETWEEN a.date_local - 6 AND a.date_local
GROUP BY a.zone, a.date_local, a.daily_mean_price"""

TOP_GOOD_HOURS_SQL = """
SELECT zone, CAST(position AS INTEGER) AS position, timestamp_utc, electricity_price, renewable_share, carbon_intensity_gco2_kwh
FROM (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY electricity_price, renewable_share DESC, timestamp_utc) AS position
    FROM f WHERE is_cheap_and_low_carbon = 1
) WHERE position <= 10"""

CHEAPEST_HOURS_SQL = """
SELECT zone, CAST(position AS INTEGER) AS position, hour_local, mean_price
FROM (
    SELECT zone, hour_local, mean_price,
           row_number() OVER (PARTITION BY zone ORDER BY round(mean_price, 9), hour_local) AS position
    FROM (SELECT zone, CAST(hour(timestamp_local) AS INTEGER) AS hour_local, avg(electricity_price) AS mean_price
          FROM hl GROUP BY ALL)
) WHERE position <= 6"""

AVAILABLE_HOURS_SQL = """
SELECT zone, CAST(timestamp_local AS DATE) AS date_local,
       list_sort(list_distinct(list(CAST(hour(timestamp_local) AS INTEGER)))) AS hours,
       CAST(count(DISTINCT hour(timestamp_local)) AS INTEGER) AS hour_count
FROM hl GROUP BY ALL"""
