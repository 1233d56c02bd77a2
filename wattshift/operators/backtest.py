"""How well the recommended window would have done, and how firm it is.

Both questions ask for the winning window of many selections of one zone's days: all days
before a date, or days drawn at random. A zone's hours are sorted by price and by carbon
once. Each selection then only weighs the hours, so its exact quartiles are read from
running totals, without a join of days with days. A zone has one row for each hour
(8,760 a year), which bounds what one task holds.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.functions.columns import RANK_DECIMALS
from wattshift.operators.flags import QUANTILE
from wattshift.operators.recommend import WINDOW_HOURS

HOURS = 24
EVENING = range(18, 22)
RESAMPLES = 2_000
RESAMPLES_AT_ONCE = 250
SEED = 42

MEASURES = ["electricity_price", "carbon_intensity_gco2_kwh"]
BACKTEST_SCHEMA = (
    "zone string, date_local date, history_days long, window_start int, window_price double, window_carbon double, "
    "evening_price double, evening_carbon double, price_saving double, carbon_saving double"
)


class ZoneHours:
    """One zone's hours, ready to find the best window of any selection of them."""

    def __init__(self, hour_local: np.ndarray, measures: np.ndarray):
        self.hour, self.measures = hour_local, measures  # measures x hours
        self.order = np.argsort(measures, axis=1, kind="stable")
        self.sorted = np.take_along_axis(measures, self.order, 1)

    def quartiles(self, weights: np.ndarray) -> np.ndarray:
        """The exact interpolated quartile of each measure, hours counted by weight."""
        found = []
        for values, order in zip(self.sorted, self.order, strict=True):
            totals = np.cumsum(weights[order])
            place = (totals[-1] - 1) * QUANTILE
            low, high = values[np.searchsorted(totals, [np.floor(place), np.ceil(place)], "right")]
            found.append(low if low == high else low + (high - low) * (place % 1))
        return np.array(found)

    def best_start(self, weights: np.ndarray) -> int:
        """First hour of the window with the highest rate of hours at or below both
        quartiles; price, carbon and the earlier start decide between equal ones."""
        is_good = (self.measures <= self.quartiles(weights)[:, None]).all(0)
        observed = np.bincount(self.hour, weights, HOURS)
        good = np.bincount(self.hour, weights * is_good, HOURS)
        is_present = observed > 0
        window = functools.partial(np.convolve, np.ones(WINDOW_HOURS), mode="valid")
        n_hours = window(is_present.astype(float))
        keys = [np.arange(len(n_hours))]
        with np.errstate(invalid="ignore", divide="ignore"):
            for values in self.measures[::-1]:
                mean = np.where(is_present, np.bincount(self.hour, weights * values, HOURS) / observed, 0)
                keys.append(np.round(window(mean) / n_hours, RANK_DECIMALS))
            keys.append(-np.round(window(good) / window(observed), RANK_DECIMALS))
        keys.append(n_hours == 0)
        return int(np.lexsort(keys)[0])


def _zone_hours(rows: pd.DataFrame) -> ZoneHours:
    return ZoneHours(rows["hour_local"].to_numpy(), rows[MEASURES].to_numpy(float).T)


def backtest_recommended_window(hourly_local: DataFrame) -> DataFrame:
    """Per zone and local date: the window advised from earlier dates alone, and what it
    would have saved that day against the hours 18 to 21.

    A date is scored if each hour of the window and of the evening has exactly one row.
    """

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp_utc")
        series, found = _zone_hours(rows), []
        dates, day = np.unique(rows["date_local"].to_numpy(), return_inverse=True)
        for number in range(1, len(dates)):
            start = series.best_start((day < number).astype(float))
            today = np.flatnonzero(day == number)
            means = []
            for hours in (range(start, start + WINDOW_HOURS), EVENING):
                chosen = today[np.isin(series.hour[today], hours)]
                if len(chosen) == len(hours) == len(set(series.hour[chosen])):
                    means.append(series.measures[:, chosen].mean(1))
            if len(means) == 2:
                window, evening = means
                found.append((rows["zone"].iloc[0], dates[number], number, start, *window, *evening, *(evening - window)))
        return pd.DataFrame(found, columns=[part.split()[0] for part in BACKTEST_SCHEMA.split(", ")])

    columns = ["zone", "timestamp_utc", "date_local", "hour_local", *MEASURES]
    return hourly_local.select(*columns).groupBy("zone").applyInPandas(walk, BACKTEST_SCHEMA)


def recommendation_confidence(hourly_local: DataFrame, ranked: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Each ranked window with the share of resampled histories in which it wins.

    A resample draws as many of the zone's local dates as there are, with replacement.
    The draws follow from ``SEED``, the zone's dates and the number of the resample, so the
    same input gives the same shares. Resamples of one zone are spread over several tasks.
    """

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp_utc")
        series = _zone_hours(rows)
        dates, day = np.unique(rows["date_local"].to_numpy(), return_inverse=True)
        first = int(rows["first"].iloc[0])
        random = np.random.default_rng([SEED, first])
        wins = np.zeros(HOURS, np.int64)
        for _ in range(min(RESAMPLES_AT_ONCE, resamples - first)):
            drawn = np.bincount(random.integers(0, len(dates), len(dates)), minlength=len(dates))
            wins[series.best_start(drawn[day].astype(float))] += 1
        starts = np.flatnonzero(wins)
        return pd.DataFrame({"zone": rows["zone"].iloc[0], "window_start": starts, "wins": wins[starts]})

    parts = F.array(*[F.lit(first) for first in range(0, resamples, RESAMPLES_AT_ONCE)])
    rows = hourly_local.select("zone", "timestamp_utc", "date_local", "hour_local", *MEASURES, F.explode(parts).alias("first"))
    wins = (
        rows.groupBy("zone", "first")
        .applyInPandas(draw, "zone string, window_start int, wins long")
        .groupBy("zone", "window_start")
        .agg(F.sum("wins").alias("wins"))
    )
    share = F.coalesce(F.col("wins") / F.lit(resamples), F.lit(0.0))
    return ranked.join(wins, ["zone", "window_start"], "left").select(
        "zone", "window_start", "rank", "label", share.alias("win_share")
    )


# Reference SQL (DuckDB) over ``fl``, the hours with their local calendar.
BACKTEST_RECOMMENDED_WINDOW_SQL = """
WITH day_history AS (
    SELECT d.zone, d.date_local AS day, f.date_local, f.hour_local, f.electricity_price AS p, f.carbon_intensity_gco2_kwh AS c
    FROM (SELECT DISTINCT zone, date_local FROM fl) d JOIN fl f ON f.zone = d.zone AND f.date_local < d.date_local
), day_quartiles AS (
    SELECT zone, day, quantile_cont(p, 0.25) AS qp, quantile_cont(c, 0.25) AS qc, count(DISTINCT date_local) AS history_days
    FROM day_history GROUP BY ALL
), day_profile AS (
    SELECT zone, day, hour_local, avg(p) AS p, avg(c) AS c, count(*) AS observed,
           count(*) FILTER (WHERE p <= qp AND c <= qc) AS good
    FROM day_history JOIN day_quartiles USING (zone, day) GROUP BY ALL
), day_ranked AS (
    SELECT zone, day, s AS start,
           row_number() OVER (PARTITION BY zone, day ORDER BY round(sum(good) / sum(observed), 9) DESC, round(avg(p), 9),
                              round(avg(c), 9), s) AS rank
    FROM day_profile JOIN (SELECT unnest(range(0, 21)) AS s) ON hour_local BETWEEN s AND s + 3
    GROUP BY zone, day, s
), day_scored AS (
    SELECT r.zone, r.day, r.start,
           avg(electricity_price) FILTER (WHERE hour_local BETWEEN start AND start + 3) AS wp,
           avg(carbon_intensity_gco2_kwh) FILTER (WHERE hour_local BETWEEN start AND start + 3) AS wc,
           avg(electricity_price) FILTER (WHERE hour_local BETWEEN 18 AND 21) AS ep,
           avg(carbon_intensity_gco2_kwh) FILTER (WHERE hour_local BETWEEN 18 AND 21) AS ec
    FROM day_ranked r JOIN fl ON fl.zone = r.zone AND fl.date_local = r.day WHERE r.rank = 1
    GROUP BY r.zone, r.day, r.start
    HAVING count(*) FILTER (WHERE hour_local BETWEEN start AND start + 3) = 4
       AND count(DISTINCT hour_local) FILTER (WHERE hour_local BETWEEN start AND start + 3) = 4
       AND count(*) FILTER (WHERE hour_local BETWEEN 18 AND 21) = 4
       AND count(DISTINCT hour_local) FILTER (WHERE hour_local BETWEEN 18 AND 21) = 4
)
SELECT zone, day AS date_local, history_days, CAST(start AS INTEGER) AS window_start, wp AS window_price, wc AS window_carbon,
       ep AS evening_price, ec AS evening_carbon, ep - wp AS price_saving, ec - wc AS carbon_saving
FROM day_scored JOIN day_quartiles USING (zone, day)"""
