"""Rank four-hour local windows for flexible consumption.

Windows are half-open ``[start, start + size)`` over local hours of day and
never wrap midnight. Every function takes ``keys`` (``("zone",)`` by default;
``("zone", "weekday_name")`` for per-weekday advice), so the whole ranking is
one range-window pass per series after a single shuffle by the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshift.functions.columns import rounded, window_label

WINDOW_HOURS = 4
LAST_HOUR = 23

PRIORITIES = ("Balanced", "Lowest cost", "Lowest carbon")
DEFAULT_PRIORITY = "Balanced"
BALANCED_WEIGHT = 0.5


def window_candidates(profile: DataFrame, keys=("zone",), size: int = WINDOW_HOURS) -> DataFrame:
    """Every complete window of the hourly profile P.

    A range frame of ``size`` hours ahead of each start gives the means; a
    window is kept only when all its hours exist (count equals ``size``).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("hour_local").rangeBetween(0, size - 1)
    framed = profile.select(
        *keys,
        F.col("hour_local").alias("window_start"),
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("electricity_price").over(w).alias("avg_price"),
        F.avg("carbon_intensity_gco2_kwh").over(w).alias("avg_carbon"),
        F.avg("cheap_low_carbon_rate").over(w).alias("good_rate"),
    )
    ok = (F.col("n") == size) & (F.col("window_start") <= LAST_HOUR + 1 - size)
    return framed.where(ok).select(
        *keys,
        F.col("window_start").cast("int").alias("window_start"),
        (F.col("window_start") + size).cast("int").alias("window_end"),
        "avg_price",
        "avg_carbon",
        "good_rate",
    )


def rank_windows(recommendation: DataFrame, keys=("zone",), size: int = WINDOW_HOURS) -> DataFrame:
    """Rank windows by pooled good rate, then price, then carbon, then start.

    Each profile hour is exploded into the window starts that cover it, so a
    window may lack hours: its rate pools good and observed hours over the
    hours present, and its price and carbon average the hours present.
    """
    keys = list(keys)
    h = F.col("hour_local")
    covering = F.sequence(F.greatest(h - (size - 1), F.lit(0)), F.least(h, F.lit(LAST_HOUR + 1 - size)))
    exploded = recommendation.where(h <= LAST_HOUR).select(
        *keys,
        F.explode(covering).alias("window_start"),
        "avg_price",
        "avg_carbon_intensity",
        "cheap_low_carbon_hours",
        "observed_hours",
    )
    windows = exploded.groupBy(*keys, "window_start").agg(
        (F.sum("cheap_low_carbon_hours") / F.sum("observed_hours")).cast("double").alias("good_rate"),
        F.avg("avg_price").alias("avg_price"),
        F.avg("avg_carbon_intensity").alias("avg_carbon"),
    )
    w = Window.partitionBy(*keys).orderBy(
        rounded("good_rate").desc(), rounded("avg_price").asc(), rounded("avg_carbon").asc(), "window_start"
    )
    return windows.select(
        *keys,
        F.col("window_start").cast("int").alias("window_start"),
        (F.col("window_start") + size).cast("int").alias("window_end"),
        F.row_number().over(w).alias("rank"),
        window_label("window_start", F.col("window_start") + size).alias("label"),
        "good_rate",
        "avg_price",
        "avg_carbon",
    )


def _winner(candidates: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        candidates.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
        .withColumn("label", window_label("window_start", "window_end"))
    )


def best_window_cost(candidates: DataFrame, keys=("zone",)) -> DataFrame:
    """The complete window with the lowest mean price; carbon breaks ties."""
    keys = list(keys)
    win = _winner(candidates, keys, [rounded("avg_price"), rounded("avg_carbon"), "window_start"])
    return win.select(*keys, "window_start", "window_end", "label", "avg_price", "avg_carbon", "good_rate")


def best_window_carbon(candidates: DataFrame, keys=("zone",)) -> DataFrame:
    """The complete window with the lowest mean carbon; price breaks ties."""
    keys = list(keys)
    win = _winner(candidates, keys, [rounded("avg_carbon"), rounded("avg_price"), "window_start"])
    return win.select(*keys, "window_start", "window_end", "label", "avg_price", "avg_carbon", "good_rate")


def balanced_scores(candidates: DataFrame, keys=("zone",), weight: float = BALANCED_WEIGHT) -> DataFrame:
    """Min-max normalised price and carbon per series, blended by ``weight``.

    A zero range on either measure leaves every score of the series NULL.
    """
    s = Window.partitionBy(*keys)

    def norm(c):
        lo, hi = F.min(c).over(s), F.max(c).over(s)
        return F.try_divide(F.col(c) - lo, hi - lo)

    score = F.lit(weight) * norm("avg_price") + F.lit(1 - weight) * norm("avg_carbon")
    return candidates.withColumn("balanced_score", score)


def best_window_balanced(candidates: DataFrame, keys=("zone",), weight: float = BALANCED_WEIGHT) -> DataFrame:
    """Least balanced score (nulls last), then highest good rate, then start."""
    keys = list(keys)
    scored = balanced_scores(candidates, keys, weight)
    win = _winner(
        scored,
        keys,
        [rounded("balanced_score").asc_nulls_last(), rounded("good_rate").desc(), "window_start"],
    )
    return win.select(
        *keys, "window_start", "window_end", "label", "avg_price", "avg_carbon", "good_rate", "balanced_score"
    )


def best_window(candidates: DataFrame, priority: str = DEFAULT_PRIORITY, keys=("zone",)) -> DataFrame:
    """The winner under ``priority``: 'Balanced', 'Lowest cost' or 'Lowest carbon'."""
    if priority == "Lowest cost":
        return best_window_cost(candidates, keys)
    if priority == "Lowest carbon":
        return best_window_carbon(candidates, keys)
    if priority == "Balanced":
        return best_window_balanced(candidates, keys).drop("balanced_score")
    raise ValueError(f"unknown priority {priority!r}; expected one of {PRIORITIES}")


def weekday_best_windows(weekday_candidates: DataFrame, priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """The recommended window per zone and local weekday, from that weekday's profile."""
    keys = ["zone", "weekday_name"]
    win = best_window(weekday_candidates, priority, keys)
    return win.select(
        *keys,
        "window_start",
        "window_end",
        ((F.col("window_start") + F.col("window_end")) / 2).cast("double").alias("midpoint"),
        "label",
        F.col("avg_price").alias("average_price"),
        F.col("avg_carbon").alias("average_carbon"),
    )


def weekday_window_report(weekday_candidates: DataFrame) -> DataFrame:
    """Per zone and local weekday, the winner under each of the three priorities."""
    parts = [
        weekday_best_windows(weekday_candidates, p).withColumn("method", F.lit(p)) for p in PRIORITIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "zone", "weekday_name", "method", "window_start", "window_end", "midpoint", "label",
        "average_price", "average_carbon",
    )


def daily_window_spread(flagged_local: DataFrame, size: int = WINDOW_HOURS) -> DataFrame:
    """Per zone and local date, how far apart its best and worst complete windows are.

    Each date's own hours form the windows (a repeated local hour is averaged
    first). ``price_spread`` and ``carbon_spread`` are the greatest minus the
    least window mean; dates without a complete window give no row.
    """
    keys = ["zone", "date_local"]
    hours = flagged_local.groupBy(*keys, "hour_local").agg(
        F.avg("electricity_price").alias("electricity_price"),
        F.avg("carbon_intensity_gco2_kwh").alias("carbon_intensity_gco2_kwh"),
        F.avg("is_cheap_and_low_carbon").alias("cheap_low_carbon_rate"),
    )
    windows = window_candidates(hours, keys, size)
    return windows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("avg_price").alias("best_price"),
        F.max("avg_price").alias("worst_price"),
        (F.max("avg_price") - F.min("avg_price")).alias("price_spread"),
        F.min("avg_carbon").alias("best_carbon"),
        F.max("avg_carbon").alias("worst_carbon"),
        (F.max("avg_carbon") - F.min("avg_carbon")).alias("carbon_spread"),
    )


def recommended_hour_chart(profile: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each local hour's mean price, split into the recommended window and the rest."""
    top = ranked.where(F.col("rank") == 1).select("zone", "window_start", "window_end")
    joined = profile.join(top, "zone", "left")
    inside = (F.col("hour_local") >= F.col("window_start")) & (F.col("hour_local") < F.col("window_end"))
    inside = F.coalesce(inside, F.lit(False))
    return joined.select(
        "zone",
        "hour_local",
        inside.alias("in_window"),
        F.when(inside, F.col("electricity_price")).alias("recommended_price"),
        F.when(~inside, F.col("electricity_price")).alias("other_price"),
    )


def zone_window_report(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """The winning window per zone under each priority and under the pooled ranking."""
    cols = ["zone", "method", "window_start", "window_end", "label", "avg_price", "avg_carbon", "good_rate"]
    parts = [
        best_window(candidates, p).withColumn("method", F.lit(p)).select(*cols) for p in PRIORITIES
    ]
    parts.append(ranked.where(F.col("rank") == 1).withColumn("method", F.lit("Good rate")).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over ``fl`` (see ``wattshift.operators.flags.FLAGGED_CTES``).
# ``profile`` is P and ``candidates`` the complete windows of P.
WINDOW_CTES = """
profile AS (
    SELECT zone, hour_local, avg(electricity_price) AS electricity_price,
           avg(carbon_intensity_gco2_kwh) AS carbon_intensity_gco2_kwh,
           avg(is_cheap_and_low_carbon) AS cheap_low_carbon_rate
    FROM fl GROUP BY zone, hour_local
),
window_cands AS (
    SELECT p.zone, CAST(s.start AS INTEGER) AS window_start, CAST(s.start + 4 AS INTEGER) AS window_end,
           avg(p.electricity_price) AS avg_price, avg(p.carbon_intensity_gco2_kwh) AS avg_carbon,
           avg(p.cheap_low_carbon_rate) AS good_rate
    FROM profile p JOIN (SELECT unnest(range(0, 21)) AS start) s ON p.hour_local >= s.start AND p.hour_local < s.start + 4
    GROUP BY p.zone, s.start HAVING count(*) = 4
),
pooled AS (
    SELECT zone, hour_local, avg(electricity_price) AS avg_price, avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity,
           sum(is_cheap_and_low_carbon) AS good, count(*) AS observed
    FROM fl GROUP BY zone, hour_local
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY round(good_rate, 9) DESC, round(avg_price, 9),
                                      round(avg_carbon, 9), window_start) AS INTEGER) AS rank
    FROM (
        SELECT p.zone, CAST(s.start AS INTEGER) AS window_start, CAST(s.start + 4 AS INTEGER) AS window_end,
               sum(p.good) / sum(p.observed) AS good_rate, avg(p.avg_price) AS avg_price,
               avg(p.avg_carbon_intensity) AS avg_carbon
        FROM pooled p JOIN (SELECT unnest(range(0, 21)) AS start) s ON p.hour_local >= s.start AND p.hour_local < s.start + 4
        GROUP BY p.zone, s.start
    )
),
balanced AS (
    SELECT *, 0.5 * (avg_price - min(avg_price) OVER z) / nullif(max(avg_price) OVER z - min(avg_price) OVER z, 0)
            + 0.5 * (avg_carbon - min(avg_carbon) OVER z) / nullif(max(avg_carbon) OVER z - min(avg_carbon) OVER z, 0)
            AS balanced_score
    FROM window_cands WINDOW z AS (PARTITION BY zone)
),
best_cost AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY round(avg_price, 9), round(avg_carbon, 9), window_start) AS rn FROM window_cands) WHERE rn = 1
),
best_carbon AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY round(avg_carbon, 9), round(avg_price, 9), window_start) AS rn FROM window_cands) WHERE rn = 1
),
best_balanced AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY round(balanced_score, 9) NULLS LAST, round(good_rate, 9) DESC, window_start) AS rn FROM balanced) WHERE rn = 1
)"""

LABEL_SQL = "printf('%02d:00–%02d:00', window_start, window_end)"

WINDOW_CANDIDATES_SQL = "SELECT zone, window_start, window_end, avg_price, avg_carbon, good_rate FROM window_cands"

RANK_WINDOWS_SQL = f"""
SELECT zone, window_start, window_end, rank, {LABEL_SQL} AS label, good_rate, avg_price, avg_carbon FROM ranked"""

BEST_WINDOW_COST_SQL = f"""
SELECT zone, window_start, window_end, {LABEL_SQL} AS label, avg_price, avg_carbon, good_rate FROM best_cost"""

BEST_WINDOW_CARBON_SQL = f"""
SELECT zone, window_start, window_end, {LABEL_SQL} AS label, avg_price, avg_carbon, good_rate FROM best_carbon"""

BEST_WINDOW_BALANCED_SQL = f"""
SELECT zone, window_start, window_end, {LABEL_SQL} AS label, avg_price, avg_carbon, good_rate, balanced_score
FROM best_balanced"""

ZONE_WINDOW_REPORT_SQL = f"""
SELECT zone, 'Balanced' AS method, window_start, window_end, {LABEL_SQL} AS label, avg_price, avg_carbon, good_rate FROM best_balanced
UNION ALL SELECT zone, 'Lowest cost', window_start, window_end, {LABEL_SQL}, avg_price, avg_carbon, good_rate FROM best_cost
UNION ALL SELECT zone, 'Lowest carbon', window_start, window_end, {LABEL_SQL}, avg_price, avg_carbon, good_rate FROM best_carbon
UNION ALL SELECT zone, 'Good rate', window_start, window_end, {LABEL_SQL}, avg_price, avg_carbon, good_rate FROM ranked WHERE rank = 1"""

RECOMMENDED_HOUR_CHART_SQL = """
SELECT p.zone, p.hour_local, coalesce(p.hour_local >= r.window_start AND p.hour_local < r.window_end, false) AS in_window,
       CASE WHEN p.hour_local >= r.window_start AND p.hour_local < r.window_end THEN p.electricity_price END AS recommended_price,
       CASE WHEN coalesce(p.hour_local >= r.window_start AND p.hour_local < r.window_end, false) THEN NULL
            ELSE p.electricity_price END AS other_price
FROM profile p LEFT JOIN (SELECT * FROM ranked WHERE rank = 1) r USING (zone)"""

WEEKDAY_BEST_WINDOWS_SQL = f"""
WITH wk_profile AS (
    SELECT zone, weekday_name_local AS weekday_name, hour_local, avg(electricity_price) AS electricity_price,
           avg(carbon_intensity_gco2_kwh) AS carbon_intensity_gco2_kwh, avg(is_cheap_and_low_carbon) AS good
    FROM fl GROUP BY ALL
), wk_cands AS (
    SELECT p.zone, p.weekday_name, CAST(s.start AS INTEGER) AS window_start, CAST(s.start + 4 AS INTEGER) AS window_end,
           avg(p.electricity_price) AS avg_price, avg(p.carbon_intensity_gco2_kwh) AS avg_carbon, avg(p.good) AS good_rate
    FROM wk_profile p JOIN (SELECT unnest(range(0, 21)) AS start) s ON p.hour_local >= s.start AND p.hour_local < s.start + 4
    GROUP BY p.zone, p.weekday_name, s.start HAVING count(*) = 4
), wk_scored AS (
    SELECT *, 0.5 * (avg_price - min(avg_price) OVER z) / nullif(max(avg_price) OVER z - min(avg_price) OVER z, 0)
            + 0.5 * (avg_carbon - min(avg_carbon) OVER z) / nullif(max(avg_carbon) OVER z - min(avg_carbon) OVER z, 0)
            AS balanced_score
    FROM wk_cands WINDOW z AS (PARTITION BY zone, weekday_name)
)
SELECT zone, weekday_name, window_start, window_end, (window_start + window_end) / 2.0 AS midpoint,
       {LABEL_SQL} AS label, avg_price AS average_price, avg_carbon AS average_carbon
FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, weekday_name
                                 ORDER BY round(balanced_score, 9) NULLS LAST, round(good_rate, 9) DESC, window_start) AS rn
    FROM wk_scored
) WHERE rn = 1"""


WEEKDAY_WINDOW_REPORT_SQL = f"""
WITH wk_profile AS (
    SELECT zone, weekday_name_local AS weekday_name, hour_local, avg(electricity_price) AS electricity_price,
           avg(carbon_intensity_gco2_kwh) AS carbon_intensity_gco2_kwh, avg(is_cheap_and_low_carbon) AS good
    FROM fl GROUP BY ALL
), wk_cands AS (
    SELECT p.zone, p.weekday_name, CAST(s.start AS INTEGER) AS window_start, CAST(s.start + 4 AS INTEGER) AS window_end,
           avg(p.electricity_price) AS avg_price, avg(p.carbon_intensity_gco2_kwh) AS avg_carbon, avg(p.good) AS good_rate
    FROM wk_profile p JOIN (SELECT unnest(range(0, 21)) AS start) s ON p.hour_local >= s.start AND p.hour_local < s.start + 4
    GROUP BY p.zone, p.weekday_name, s.start HAVING count(*) = 4
), wk_scored AS (
    SELECT *, 0.5 * (avg_price - min(avg_price) OVER z) / nullif(max(avg_price) OVER z - min(avg_price) OVER z, 0)
            + 0.5 * (avg_carbon - min(avg_carbon) OVER z) / nullif(max(avg_carbon) OVER z - min(avg_carbon) OVER z, 0)
            AS balanced_score,
           row_number() OVER (PARTITION BY zone, weekday_name ORDER BY round(avg_price, 9), round(avg_carbon, 9), window_start)
            AS cost_rank,
           row_number() OVER (PARTITION BY zone, weekday_name ORDER BY round(avg_carbon, 9), round(avg_price, 9), window_start)
            AS carbon_rank
    FROM wk_cands WINDOW z AS (PARTITION BY zone, weekday_name)
), wk_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone, weekday_name
                                 ORDER BY round(balanced_score, 9) NULLS LAST, round(good_rate, 9) DESC, window_start)
            AS balanced_rank
    FROM wk_scored
), winners AS (
    SELECT *, 'Balanced' AS method FROM wk_ranked WHERE balanced_rank = 1
    UNION ALL SELECT *, 'Lowest cost' FROM wk_ranked WHERE cost_rank = 1
    UNION ALL SELECT *, 'Lowest carbon' FROM wk_ranked WHERE carbon_rank = 1
)
SELECT zone, weekday_name, method, window_start, window_end, (window_start + window_end) / 2.0 AS midpoint,
       {LABEL_SQL} AS label, avg_price AS average_price, avg_carbon AS average_carbon
FROM winners"""


DAILY_WINDOW_SPREAD_SQL = """
WITH day_hours AS (
    SELECT zone, date_local, hour_local, avg(electricity_price) AS p, avg(carbon_intensity_gco2_kwh) AS c
    FROM fl GROUP BY ALL
), day_windows AS (
    SELECT d.zone, d.date_local, s.start, avg(d.p) AS avg_price, avg(d.c) AS avg_carbon
    FROM day_hours d JOIN (SELECT unnest(range(0, 21)) AS start) s ON d.hour_local >= s.start AND d.hour_local < s.start + 4
    GROUP BY d.zone, d.date_local, s.start HAVING count(*) = 4
)
SELECT zone, date_local, count(*) AS windows, min(avg_price) AS best_price, max(avg_price) AS worst_price,
       max(avg_price) - min(avg_price) AS price_spread, min(avg_carbon) AS best_carbon, max(avg_carbon) AS worst_carbon,
       max(avg_carbon) - min(avg_carbon) AS carbon_spread
FROM day_windows GROUP BY zone, date_local"""
