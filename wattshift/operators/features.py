"""Leak-free next-hour price features and time-aware splits, per zone.

Lags and rolling statistics use range frames over whole hours since the
epoch, so a value is taken from exactly ``t - k`` hours and never from the
nearest row across a gap. All windows share one partitioning (``zone``) and
one ordering, so Spark sorts each zone's series once. A zone's series is one
row per hour (8,760 a year), which bounds every window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshift.functions.columns import hour_index, to_local
from wattshift.functions.stats import exact_medians, regression_metrics

ROLLING_HOURS = 24
TRAIN_SHARE = 0.8
FOLDS = 4

FEATURES = [
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "is_weekend",
    "price_lag_1",
    "price_lag_24",
    "price_rolling_mean_24",
    "price_rolling_std_24",
    "renewable_lag_1",
    "renewable_lag_24",
    "carbon_lag_1",
    "carbon_lag_24",
    "renewable_generation",
    "total_generation",
    "wind_speed",
    "solar_radiation",
]
TARGET = "target_price"


def feature_table(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Features of the next hour's price for every zone and hour t, where all are known."""
    return features_at(hourly, zones).dropna(subset=["time_zone", *FEATURES, TARGET]).drop("time_zone")


def features_at(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Features and target at every hour t, null where hours around t are missing.

    Calendar cycles describe the target hour t + 1 h in local time; lags are
    named from the target, so ``*_lag_24`` is the value at t - 23 h.
    """
    idx = hour_index("timestamp_utc")
    w = Window.partitionBy("zone").orderBy(idx)

    def at(c, k):
        return F.max(c).over(w.rangeBetween(k, k))

    roll = w.rangeBetween(-(ROLLING_HOURS - 1), 0)
    tz = zones.select("zone", "time_zone")
    base = hourly.join(tz, "zone", "left")
    target_ts = F.col("timestamp_utc") + F.expr("INTERVAL 1 HOUR")
    local = to_local(target_ts, "time_zone")
    day = F.weekday(local)
    hour = F.hour(local)
    two_pi = 2 * math.pi
    return base.select(
        "zone",
        "time_zone",
        "timestamp_utc",
        target_ts.alias("target_timestamp"),
        F.sin(two_pi * hour / 24).alias("hour_sin"),
        F.cos(two_pi * hour / 24).alias("hour_cos"),
        F.sin(two_pi * day / 7).alias("day_sin"),
        F.cos(two_pi * day / 7).alias("day_cos"),
        (day >= 5).cast("int").alias("is_weekend"),
        F.col("electricity_price").alias("price_lag_1"),
        at("electricity_price", -(ROLLING_HOURS - 1)).alias("price_lag_24"),
        F.when(
            F.count("electricity_price").over(roll) == ROLLING_HOURS, F.avg("electricity_price").over(roll)
        ).alias("price_rolling_mean_24"),
        F.when(
            F.count("electricity_price").over(roll) == ROLLING_HOURS,
            F.stddev_samp("electricity_price").over(roll),
        ).alias("price_rolling_std_24"),
        F.col("renewable_share").alias("renewable_lag_1"),
        at("renewable_share", -(ROLLING_HOURS - 1)).alias("renewable_lag_24"),
        F.col("carbon_intensity_gco2_kwh").alias("carbon_lag_1"),
        at("carbon_intensity_gco2_kwh", -(ROLLING_HOURS - 1)).alias("carbon_lag_24"),
        "renewable_generation",
        "total_generation",
        "wind_speed",
        "solar_radiation",
        at("electricity_price", 1).alias(TARGET),
    )


def latest_features(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """The features at each zone's last hour, whose next hour has no price yet.

    ``missing_features`` counts those that are null because hours before are missing.
    """
    last = F.max("timestamp_utc").over(Window.partitionBy("zone"))
    rows = features_at(hourly, zones).withColumn("last", last).where(F.col("timestamp_utc") == F.col("last"))
    missing = sum((F.col(f).isNull().cast("int") for f in FEATURES), F.lit(0))
    return rows.withColumn("missing_features", missing).drop("last", "time_zone", TARGET)


def chronological_split(features: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Position 1..n per zone in time order; the oldest ``floor(share n)`` train."""
    w = Window.partitionBy("zone").orderBy("timestamp_utc")
    n = F.count(F.lit(1)).over(Window.partitionBy("zone"))
    pos = F.row_number().over(w)
    out = features.withColumn("position", pos.cast("long")).withColumn("_n", n)
    split = F.when(F.col("position") <= F.floor(F.col("_n") * F.lit(train_share)), "train").otherwise("test")
    return out.withColumn("split", split).drop("_n")


def baseline_forecasts(split: DataFrame) -> DataFrame:
    """Training-mean and persistence forecasts scored on each zone's test rows."""
    test = baseline_predictions(split)
    long = test.select(
        "zone",
        F.col(TARGET).alias("actual"),
        F.explode(
            F.array(
                F.struct(F.lit("mean").alias("model"), F.col("train_mean").alias("predicted")),
                F.struct(F.lit("persistence").alias("model"), F.col("price_lag_1").alias("predicted")),
            )
        ).alias("f"),
    ).select("zone", "f.model", "actual", "f.predicted")
    return long.groupBy("zone", "model").agg(
        *regression_metrics("actual", "predicted"), F.count(F.lit(1)).alias("test_rows")
    )


def baseline_predictions(split: DataFrame) -> DataFrame:
    """Every test row with its zone's mean training price, as ``train_mean``."""
    train_mean = split.where(F.col("split") == "train").groupBy("zone").agg(F.avg(TARGET).alias("train_mean"))
    return split.where(F.col("split") == "test").join(train_mean, "zone", "left")


def pooled_baselines(split: DataFrame) -> DataFrame:
    """Mean and persistence baselines pooled over all zones' test rows. The mean
    forecast is each zone's own training mean."""
    forecasts = F.array(
        F.struct(F.lit("Mean baseline").alias("model"), F.col("train_mean").alias("predicted")),
        F.struct(F.lit("Persistence baseline (last price)").alias("model"), F.col("price_lag_1").alias("predicted")),
    )
    long = baseline_predictions(split).select(F.col(TARGET).alias("actual"), F.inline(forecasts))
    return long.groupBy("model").agg(*regression_metrics("actual", "predicted"))


def feature_scaling(train: DataFrame, features=FEATURES) -> DataFrame:
    """Median, mean and population std of each feature over training rows."""
    medians = exact_medians(train, list(features))
    spread = train.agg(*[F.array(F.avg(f), F.stddev_pop(f)) for f in features]).first()
    rows = [(f, medians[f], *figures) for f, figures in zip(features, spread, strict=True)]
    return train.sparkSession.createDataFrame(rows, "feature string, median double, mean double, std double")


def expanding_folds(split: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Assign each zone's training rows to expanding time-series folds.

    With n training rows (0-based positions p) and ``s = n // (folds + 1)``,
    fold i tests ``[n - (folds - i) s, n - (folds - 1 - i) s)`` and trains on
    every earlier row. Returns one row per (fold, training row) with ``role``
    'train' or 'test'; a zone with ``s = 0`` gives none. Each row is exploded
    into the folds it takes part in, so no data is collected or looped over.
    """
    train = split.where(F.col("split") == "train")
    n = F.count(F.lit(1)).over(Window.partitionBy("zone"))
    t = train.withColumn("_n", n).withColumn("_p", F.col("position") - 1)
    s = F.floor(F.col("_n") / (folds + 1))
    t = t.withColumn("_s", s).where(F.col("_s") > 0)
    fold_ids = F.sequence(F.lit(0), F.lit(folds - 1))
    t = t.withColumn("fold", F.explode(fold_ids))
    start = F.col("_n") - (F.lit(folds) - F.col("fold")) * F.col("_s")
    end = F.col("_n") - (F.lit(folds - 1) - F.col("fold")) * F.col("_s")
    role = F.when(F.col("_p") < start, "train").when(F.col("_p") < end, "test")
    return t.withColumn("role", role).where(F.col("role").isNotNull()).drop("_n", "_p", "_s")


def expanding_cv_folds(split: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Per zone and fold: sizes, test span and the persistence RMSE of its test rows."""
    f = expanding_folds(split, folds)
    is_test = F.col("role") == "test"
    err2 = F.pow(F.col(TARGET) - F.col("price_lag_1"), 2)
    return f.groupBy("zone", "fold").agg(
        F.count_if(F.col("role") == "train").cast("long").alias("train_rows"),
        F.count_if(is_test).cast("long").alias("test_rows"),
        F.min(F.when(is_test, F.col("timestamp_utc"))).alias("test_first"),
        F.max(F.when(is_test, F.col("timestamp_utc"))).alias("test_last"),
        F.sqrt(F.avg(F.when(is_test, err2))).alias("persistence_rmse"),
    ).select(
        "zone",
        F.col("fold").cast("int").alias("fold"),
        "train_rows",
        "test_rows",
        "test_first",
        "test_last",
        "persistence_rmse",
    )


# Reference SQL (DuckDB) over ``h``: ``feat`` is the feature table and
# ``split_rows`` adds each row's position and split.
FEATURE_CTES = """
feat_base AS (
    SELECT h.*, timezone(z.time_zone, (h.timestamp_utc + INTERVAL 1 HOUR) AT TIME ZONE 'UTC') AS lt,
           count(h.electricity_price) OVER r24 AS n24, avg(h.electricity_price) OVER r24 AS m24,
           stddev_samp(h.electricity_price) OVER r24 AS s24
    FROM h JOIN zones z USING (zone)
    WINDOW r24 AS (PARTITION BY h.zone ORDER BY h.timestamp_utc RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
),
feat AS (
    SELECT b.zone, b.timestamp_utc, b.timestamp_utc + INTERVAL 1 HOUR AS target_timestamp,
           sin(2 * pi() * hour(b.lt) / 24) AS hour_sin, cos(2 * pi() * hour(b.lt) / 24) AS hour_cos,
           sin(2 * pi() * (isodow(b.lt) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(b.lt) - 1) / 7) AS day_cos,
           CAST(isodow(b.lt) - 1 >= 5 AS INTEGER) AS is_weekend,
           b.electricity_price AS price_lag_1, p.electricity_price AS price_lag_24,
           b.m24 AS price_rolling_mean_24, b.s24 AS price_rolling_std_24,
           b.renewable_share AS renewable_lag_1, p.renewable_share AS renewable_lag_24,
           b.carbon_intensity_gco2_kwh AS carbon_lag_1, p.carbon_intensity_gco2_kwh AS carbon_lag_24,
           b.renewable_generation, b.total_generation, b.wind_speed, b.solar_radiation,
           n.electricity_price AS target_price
    FROM feat_base b
    JOIN h p ON p.zone = b.zone AND p.timestamp_utc = b.timestamp_utc - INTERVAL 23 HOUR
    JOIN h n ON n.zone = b.zone AND n.timestamp_utc = b.timestamp_utc + INTERVAL 1 HOUR
    WHERE b.n24 = 24 AND b.s24 IS NOT NULL
),
split_rows AS (
    SELECT *, CASE WHEN position <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY timestamp_utc) AS position,
                 count(*) OVER (PARTITION BY zone) AS n FROM feat)
)"""

FEATURE_TABLE_SQL = "SELECT * FROM feat"

CHRONOLOGICAL_SPLIT_SQL = "SELECT zone, timestamp_utc, position, split FROM split_rows"

BASELINE_FORECASTS_SQL = """
WITH tm AS (SELECT zone, avg(target_price) AS m FROM split_rows WHERE split = 'train' GROUP BY zone),
forecasts AS (
    SELECT s.zone, 'mean' AS model, s.target_price AS actual, tm.m AS predicted
    FROM split_rows s LEFT JOIN tm USING (zone) WHERE s.split = 'test'
    UNION ALL
    SELECT zone, 'persistence', target_price, price_lag_1 FROM split_rows WHERE split = 'test'
)
SELECT zone, model, sqrt(avg(power(actual - predicted, 2))) AS rmse, avg(abs(actual - predicted)) AS mae,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum(power(actual - predicted, 2)) / (var_pop(actual) * count(*)) END AS r2,
       count(*) AS test_rows
FROM forecasts GROUP BY zone, model"""

IMPUTE_AND_SCALE_SQL = """
SELECT feature, quantile_cont(value, 0.5) AS median, avg(value) AS mean, stddev_pop(value) AS std
FROM (UNPIVOT (SELECT * EXCLUDE (zone, timestamp_utc, target_timestamp, target_price, position, n, split)
               FROM split_rows WHERE split = 'train') ON COLUMNS(*) INTO NAME feature VALUE value)
GROUP BY feature"""

EXPANDING_CV_FOLDS_SQL = """
WITH t AS (
    SELECT *, position - 1 AS p, count(*) OVER (PARTITION BY zone) AS nt FROM split_rows WHERE split = 'train'
), fold_rows AS (
    SELECT t.*, CAST(fold AS INTEGER) AS fold, floor(nt / 5) AS s
    FROM t, (SELECT unnest(range(0, 4)) AS fold)
)
SELECT zone, fold,
       count(*) FILTER (WHERE p < nt - (4 - fold) * s) AS train_rows,
       count(*) FILTER (WHERE p >= nt - (4 - fold) * s AND p < nt - (3 - fold) * s) AS test_rows,
       min(timestamp_utc) FILTER (WHERE p >= nt - (4 - fold) * s AND p < nt - (3 - fold) * s) AS test_first,
       max(timestamp_utc) FILTER (WHERE p >= nt - (4 - fold) * s AND p < nt - (3 - fold) * s) AS test_last,
       sqrt(avg(power(target_price - price_lag_1, 2)) FILTER (WHERE p >= nt - (4 - fold) * s AND p < nt - (3 - fold) * s))
           AS persistence_rmse
FROM fold_rows WHERE s > 0 GROUP BY zone, fold"""
