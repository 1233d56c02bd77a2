"""Plans that hold before the day begins, and advice that keeps the grid's peak.

Planning looks only at what had been published when a day begins. Advice for single
tasks is followed in order of what it saves, until a zone's best hours are as full as
its fullest hour is now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshift.functions.columns import instant_to_utc_wallclock, rounded, to_local
from wattshift.operators.impact import shifted_load_curve
from wattshift.operators.recommend import WINDOW_HOURS, balanced_scores, window_candidates

TASKS_IN_A_BLOCK = 10_000
KWH_DECIMALS = 3


def published_day_prices(price_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean price of each local hour, from documents fetched before its day begins.

    ``price_rows`` has ``zone``, ``fetched_at``, ``timestamp_utc`` and ``electricity_price``.
    """
    local = price_rows.join(zones.select("zone", "time_zone"), "zone").withColumn(
        "timestamp_local", to_local("timestamp_utc", "time_zone")
    )
    midnight = F.date_trunc("day", "timestamp_local").cast("timestamp_ntz")
    begins = F.convert_timezone(F.col("time_zone"), F.lit("UTC"), midnight)
    known = (instant_to_utc_wallclock("fetched_at") < begins) & F.col("electricity_price").isNotNull()
    return (
        local.where(known)
        .groupBy("zone", F.to_date("timestamp_local").alias("date_local"), F.hour("timestamp_local").alias("hour_local"))
        .agg(F.avg("electricity_price").alias("electricity_price"))
    )


def plan_next_day(day_prices: DataFrame, hourly_local: DataFrame) -> DataFrame:
    """Each zone's best window of each day, as it could be planned when the day begins.

    The carbon intensity to expect in a local hour is its mean over all earlier days.
    Days and history of an hour are laid on one line of dates, so a running total
    gives that mean without joining days with days. A day without a complete window
    of known prices and earlier carbon values has no plan.
    """
    carbon = F.col("carbon_intensity_gco2_kwh")
    history = hourly_local.groupBy("zone", "date_local", "hour_local").agg(
        F.sum(carbon).alias("carbon_sum"), F.count(carbon).alias("carbon_hours")
    )
    earlier = Window.partitionBy("zone", "hour_local").orderBy(F.unix_date("date_local")).rangeBetween(Window.unboundedPreceding, -1)
    expected = F.try_divide(F.sum("carbon_sum").over(earlier), F.sum("carbon_hours").over(earlier))
    hours = (
        day_prices.join(history, ["zone", "date_local", "hour_local"], "full")
        .withColumn("carbon_intensity_gco2_kwh", expected)
        .where("electricity_price IS NOT NULL AND carbon_intensity_gco2_kwh IS NOT NULL")
        .withColumn("cheap_low_carbon_rate", F.lit(None).cast("double"))
    )
    day = ["zone", "date_local"]
    scored = balanced_scores(window_candidates(hours, day), day)
    best = Window.partitionBy(*day).orderBy(rounded("balanced_score").asc_nulls_last(), "window_start")
    return (
        scored.withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select(*day, "window_start", "window_end", "avg_price", F.col("avg_carbon").alias("expected_carbon"), "balanced_score")
    )


def peak_safe_advice(priced: DataFrame) -> DataFrame:
    """Which tasks can move to their zone's best window without making a new peak.

    ``priced`` has each task once, with ``hour_local``, ``electricity_price``, ``kwh``,
    ``verdict`` and ``window_start``. Tasks that save both cost and carbon are taken
    dearest hour first, then by id, as long as their energy, spread evenly over the
    window, leaves each of its hours at or below the zone's present peak.

    A zone's running total is put together from those of its prices, of blocks of
    task ids within a price, and of tasks within a block, so no task sorts a whole zone.
    """
    now = F.col("current_kwh")
    room = WINDOW_HOURS * (F.max(now) - F.max(F.when(F.col("in_window"), now)))
    rooms = shifted_load_curve(priced).groupBy("zone").agg(room.alias("room"))

    price, block = ["zone", "electricity_price"], ["zone", "electricity_price", "block"]
    tasks = priced.where("verdict = 'both'").select(
        "task_id", *price, F.floor(F.col("task_id") / TASKS_IN_A_BLOCK).alias("block"), "kwh"
    )
    blocks = tasks.groupBy(*block).agg(F.sum("kwh").alias("block_kwh"))
    prices = blocks.groupBy(*price).agg(F.sum("block_kwh").alias("price_kwh"))

    def before(kwh: str, *keys: str, order: F.Column) -> F.Column:
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(kwh).over(rows), F.lit(0.0))

    prices = prices.withColumn("dearer_kwh", before("price_kwh", "zone", order=F.desc("electricity_price")))
    starts = (
        blocks.withColumn("earlier_kwh", before("block_kwh", *price, order=F.asc("block")))
        .join(prices.join(rooms, "zone"), price)
        .select(*block, (F.col("dearer_kwh") + F.col("earlier_kwh")).alias("start_kwh"), "room")
    )
    so_far = Window.partitionBy(*block).orderBy("task_id").rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("start_kwh") + F.sum("kwh").over(so_far)
    return (
        tasks.join(starts, block)
        .withColumn("running_kwh", running)
        .select(
            "task_id",
            "zone",
            "kwh",
            "running_kwh",
            (rounded("running_kwh", KWH_DECIMALS) <= rounded("room", KWH_DECIMALS)).alias("follows"),
        )
    )


# Reference SQL (DuckDB) over the steps of the hourly table, windows and tasks.
PLAN_NEXT_DAY_SQL = """
WITH published AS (
    SELECT d.zone, d.fetched_at, z.time_zone, d.r.price AS price,
           try_cast(d.r.readingDate AS TIMESTAMPTZ) AT TIME ZONE z.time_zone AS local
    FROM (
        SELECT zone, fetched_at, unnest(from_json(body, '{"Prices":[{"readingDate":"VARCHAR","price":"DOUBLE"}]}').Prices) AS r
        FROM price_docs WHERE body IS NOT NULL AND json_valid(body)
    ) d JOIN zones z USING (zone)
), day_prices AS (
    SELECT zone, CAST(local AS DATE) AS date_local, hour(local) AS hour_local, avg(price) AS price
    FROM published
    WHERE price IS NOT NULL AND fetched_at < date_trunc('day', local)::TIMESTAMP AT TIME ZONE time_zone
    GROUP BY ALL
), day_hours AS (
    SELECT p.zone, p.date_local, p.hour_local, any_value(p.price) AS price, avg(f.carbon_intensity_gco2_kwh) AS carbon
    FROM day_prices p
    JOIN fl f ON f.zone = p.zone AND f.hour_local = p.hour_local AND f.date_local < p.date_local
    GROUP BY ALL
), day_windows AS (
    SELECT d.zone, d.date_local, s.start, avg(d.price) AS avg_price, avg(d.carbon) AS expected_carbon
    FROM day_hours d JOIN (SELECT unnest(range(0, 21)) AS start) s ON d.hour_local >= s.start AND d.hour_local < s.start + 4
    GROUP BY ALL HAVING count(*) = 4
), day_scores AS (
    SELECT *, 0.5 * (avg_price - min(avg_price) OVER d) / nullif(max(avg_price) OVER d - min(avg_price) OVER d, 0)
            + 0.5 * (expected_carbon - min(expected_carbon) OVER d)
                  / nullif(max(expected_carbon) OVER d - min(expected_carbon) OVER d, 0) AS balanced_score
    FROM day_windows WINDOW d AS (PARTITION BY zone, date_local)
)
SELECT zone, date_local, CAST(start AS INTEGER) AS window_start, CAST(start + 4 AS INTEGER) AS window_end,
       avg_price, expected_carbon, balanced_score
FROM day_scores
QUALIFY row_number() OVER (PARTITION BY zone, date_local ORDER BY round(balanced_score, 9) NULLS LAST, start) = 1"""

PEAK_SAFE_ADVICE_SQL = """
WITH accepted AS (
    SELECT *, kwh * (electricity_price - window_price) > 0 AND kwh * (carbon_intensity_gco2_kwh - window_carbon) > 0 AS saves_both
    FROM priced WHERE kwh BETWEEN 0.1 AND 100
), load_now AS (
    SELECT zone, hour_local, sum(kwh) AS kwh, any_value(window_start) AS window_start FROM accepted GROUP BY zone, hour_local
), rooms AS (
    SELECT zone, 4 * (max(kwh) - coalesce(max(kwh) FILTER (WHERE hour_local BETWEEN window_start AND window_start + 3), 0)) AS room
    FROM load_now GROUP BY zone
), in_order AS (
    SELECT task_id, zone, kwh, sum(kwh) OVER (PARTITION BY zone ORDER BY electricity_price DESC, task_id) AS running_kwh
    FROM accepted WHERE saves_both
)
SELECT task_id, zone, kwh, running_kwh, round(running_kwh, 3) <= round(room, 3) AS follows
FROM in_order JOIN rooms USING (zone)"""
