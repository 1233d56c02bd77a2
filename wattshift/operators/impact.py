"""Price the effect of moving flexible load into cheaper, cleaner hours.

Load tables are the large inputs (millions of tasks; one zone may hold a big
share of them). They are joined to small per-zone or per-hour lookup tables
that are prepared first, so each large table crosses the network at most
once per join key and never fans out. The joins are plain equi-joins: the
planner broadcasts a lookup side only when its measured size is under the
broadcast threshold, and otherwise shuffles both sides, splitting a skewed
key's partitions at run time (adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.functions.columns import device_default_kwh, window_label
from wattshift.operators.recommend import WINDOW_HOURS

MIDDAY_HOURS = (12, 13, 14, 15)
EVENING_HOURS = (18, 19, 20, 21)

# A task without a local hour is priced at this hour when its date has it.
DEFAULT_TASK_HOUR = 14
# Accepted energy per task, kWh.
MIN_TASK_KWH = 0.1
MAX_TASK_KWH = 100.0

# Household basket: moved from the evening hour to the midday hour.
BASKET_FROM_HOUR = 19
BASKET_TO_HOUR = 14
WEEKS_PER_YEAR = 52
# Kilometres of car driving with the same emissions as one kilogram of CO2.
KM_PER_KG = 7

# EV fleet defaults for scenario columns left empty.
FLEET_HOUSEHOLDS = 10_000
FLEET_CHARGE_KWH = 20.0
FLEET_CHARGES_PER_WEEK = 2.0


# ------------------------------------------------------------ paired days
def complete_paired_days(flagged_local: DataFrame) -> DataFrame:
    """Midday and evening rows of local dates where each of the eight hours
    occurs exactly once."""
    hours = list(MIDDAY_HOURS + EVENING_HOURS)
    rel = flagged_local.where(F.col("hour_local").isin(hours))
    days = (
        rel.groupBy("zone", "date_local")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hour_local").alias("d"))
        .where((F.col("n") == len(hours)) & (F.col("d") == len(hours)))
    )
    return rel.join(days.select("zone", "date_local"), ["zone", "date_local"], "left_semi").select(
        "zone", "date_local", "hour_local", "timestamp_utc", "electricity_price", "carbon_intensity_gco2_kwh"
    )


def paired_window_average(paired: DataFrame) -> DataFrame:
    """Row-level mean price and carbon at midday and in the evening per zone."""
    mid = F.col("hour_local").isin(list(MIDDAY_HOURS))
    eve = F.col("hour_local").isin(list(EVENING_HOURS))
    return paired.groupBy("zone").agg(
        F.count_distinct("date_local").alias("paired_dates"),
        F.avg(F.when(mid, F.col("electricity_price"))).alias("midday_price"),
        F.avg(F.when(mid, F.col("carbon_intensity_gco2_kwh"))).alias("midday_carbon"),
        F.avg(F.when(eve, F.col("electricity_price"))).alias("evening_price"),
        F.avg(F.when(eve, F.col("carbon_intensity_gco2_kwh"))).alias("evening_carbon"),
    )


# ---------------------------------------------------------------- tasks
def hour_lookup(flagged_local: DataFrame) -> DataFrame:
    """One lookup row per (zone, local date, hour), and one for tasks without an hour.

    Where clocks go back, a given local hour means the earlier UTC hour. The row
    with ``no_hour`` (its ``hour_key`` is null) resolves a task that names none:
    hour 14 when the date has it, else the middle one (position ``n // 2``) of
    the date's sorted distinct hours.
    """
    per_hour = flagged_local.groupBy("zone", "date_local", "hour_local").agg(
        F.min_by(
            F.struct("timestamp_utc", "electricity_price", "carbon_intensity_gco2_kwh"), "timestamp_utc"
        ).alias("r")
    )
    per_hour = per_hour.select(
        "zone", "date_local", F.col("hour_local").alias("hour_key"), F.lit(False).alias("no_hour"), "hour_local", "r.*"
    )
    per_date = per_hour.groupBy("zone", "date_local").agg(
        F.sort_array(F.collect_list("hour_local")).alias("hours")
    )
    default_hour = F.when(
        F.array_contains("hours", F.lit(DEFAULT_TASK_HOUR)), F.lit(DEFAULT_TASK_HOUR)
    ).otherwise(F.get(F.col("hours"), F.floor(F.size("hours") / 2).cast("int")))
    defaults = per_date.select("zone", "date_local", default_hour.alias("hour_local")).join(
        per_hour.drop("hour_key", "no_hour"), ["zone", "date_local", "hour_local"], "inner"
    )
    defaults = defaults.withColumn("hour_key", F.lit(None).cast("int")).withColumn("no_hour", F.lit(True))
    return per_hour.unionByName(defaults)


def distinct_tasks(load_tasks: DataFrame) -> DataFrame:
    """Retried tasks repeat whole rows under one task_id; keep one.

    Copies are identical rows, so a hash aggregate on the columns that pricing
    needs removes them, combining map-side first; the shuffle hashes the random
    64-bit task_id with the rest, so it is even whatever the zone mix.
    """
    return load_tasks.select("task_id", "zone", "date_local", "hour_local", "device", "kwh").distinct()


def lookup_task_hours(tasks: DataFrame, lookup: DataFrame, extra=()) -> DataFrame:
    """Resolve each task to the validated hour it refers to (inner join).

    ``extra`` names lookup columns to carry along (for example the zone's
    winning window). Tasks whose date or hour has no row give no row.
    """
    t = tasks.withColumnRenamed("hour_local", "given_hour")
    same_hour = F.coalesce("given_hour", F.lit(0)) == F.coalesce("hour_key", F.lit(0))
    asks_default = F.col("given_hour").isNull() == F.col("no_hour")
    out = t.join(lookup.withColumnsRenamed({"zone": "z", "date_local": "d"}),
                 (F.col("zone") == F.col("z")) & (F.col("date_local") == F.col("d")) & same_hour & asks_default)
    return out.select(
        "task_id",
        "zone",
        "date_local",
        F.col("hour_local").cast("int").alias("hour_local"),
        "timestamp_utc",
        "electricity_price",
        "carbon_intensity_gco2_kwh",
        "device",
        F.col("kwh").alias("task_kwh"),
        *extra,
    )


def task_energy(device, kwh) -> F.Column:
    """The task's energy, or its device's default when none is given."""
    return F.coalesce(F.col(kwh), device_default_kwh(device))


def price_tasks(resolved: DataFrame) -> DataFrame:
    """Cost and carbon at the task's own hour and in its zone's window.

    ``resolved`` carries the task's hour values and the window's
    ``window_start``, ``window_price`` and ``window_carbon``. Returns every
    task with ``kwh``, the priced columns and ``accepted``.
    """
    kwh = task_energy("device", "task_kwh")
    r = resolved.withColumn("kwh", kwh)
    sel_cost = F.col("electricity_price") * F.col("kwh")
    win_cost = F.col("window_price") * F.col("kwh")
    sel_kg = F.col("carbon_intensity_gco2_kwh") * F.col("kwh") / 1000
    win_kg = F.col("window_carbon") * F.col("kwh") / 1000
    r = (
        r.withColumn("selected_cost", sel_cost)
        .withColumn("window_cost", win_cost)
        .withColumn("cost_saving", F.col("selected_cost") - F.col("window_cost"))
        .withColumn("selected_kg", sel_kg)
        .withColumn("window_kg", win_kg)
        .withColumn("carbon_saving_kg", F.col("selected_kg") - F.col("window_kg"))
    )
    saves = (F.col("cost_saving") > 0).cast("int") + (F.col("carbon_saving_kg") > 0).cast("int")
    verdict = F.when(saves == 2, "both").when(saves == 1, "one").otherwise("neither")
    accepted = F.col("kwh").between(MIN_TASK_KWH, MAX_TASK_KWH)
    return r.withColumn("verdict", verdict).withColumn("accepted", accepted)


TASK_SAVINGS_COLUMNS = [
    "task_id",
    "zone",
    "kwh",
    "window_start",
    "selected_cost",
    "window_cost",
    "cost_saving",
    "selected_kg",
    "window_kg",
    "carbon_saving_kg",
    "verdict",
]


def task_savings_by_zone(savings: DataFrame) -> DataFrame:
    """Per zone and verdict: tasks, energy, and total cost and carbon saved."""
    # Each task occurs once here (copies are removed before the many-to-one
    # lookup join), so a plain count is the distinct count and the roll-up is
    # a single partial-plus-final aggregate with no extra shuffle of task ids.
    return savings.groupBy("zone", "verdict").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("kwh").alias("total_kwh"),
        F.sum("cost_saving").alias("total_cost_saving"),
        F.sum("carbon_saving_kg").alias("total_carbon_saving_kg"),
    )


def shifted_load_curve(priced: DataFrame) -> DataFrame:
    """Energy per zone and local hour, now and after following the advice.

    Tasks that save both cost and carbon move to their zone's best window, spread
    evenly over its hours; all others stay. ``priced`` has ``hour_local``, ``kwh``,
    ``verdict`` and ``window_start``. All 24 hours of a zone are returned.
    """
    moves = F.when(F.col("verdict") == "both", F.col("kwh")).otherwise(0.0)
    by_hour = priced.groupBy("zone", "hour_local").agg(
        F.sum("kwh").alias("current_kwh"), F.sum(moves).alias("moved"), F.first("window_start").alias("start")
    )
    zones = by_hour.groupBy("zone").agg(F.first("start").alias("start"), F.sum("moved").alias("all_moved"))
    clock = zones.withColumn("hour_local", F.explode(F.sequence(F.lit(0), F.lit(23))))
    in_window = F.col("hour_local").between(F.col("start"), F.col("start") + WINDOW_HOURS - 1)
    current = F.coalesce("current_kwh", F.lit(0.0))
    gained = F.when(in_window, F.col("all_moved") / WINDOW_HOURS).otherwise(0.0)
    return clock.join(by_hour.drop("start"), ["zone", "hour_local"], "left").select(
        "zone",
        F.col("hour_local").cast("int").alias("hour_local"),
        current.alias("current_kwh"),
        (current - F.coalesce("moved", F.lit(0.0)) + gained).alias("shifted_kwh"),
        in_window.alias("in_window"),
    )


STATUS_TEXTS = {
    "good": "Good time to use electricity",
    "mixed": "Mixed conditions",
    "wait": "Better to wait if possible",
}


def task_advice(priced: DataFrame) -> DataFrame:
    """The answer for each priced task in words.

    ``priced`` also has the ``status`` of the task's hour. A saving is rounded to
    nine decimals before its sign picks the wording, so noise of the arithmetic
    doesn't count as a difference.
    """
    status = F.create_map(*[F.lit(x) for pair in STATUS_TEXTS.items() for x in pair])[F.col("status")]
    cost, carbon = (F.round(c, 9) for c in ("cost_saving", "carbon_saving_kg"))

    def amount(value: F.Column) -> F.Column:
        return F.format_string("%.2f", F.round(F.abs(value).cast("decimal(38,9)"), 2).cast("double"))

    cost_label = (
        F.when(cost > 0, F.concat(F.lit("€"), amount(cost), F.lit(" estimated saving")))
        .when(cost < 0, F.concat(F.lit("€"), amount(cost), F.lit(" higher estimated cost")))
        .otherwise("No estimated cost difference")
    )
    carbon_label = (
        F.when(carbon > 0, F.concat(amount(carbon), F.lit(" kg lower associated carbon")))
        .when(carbon < 0, F.concat(amount(carbon), F.lit(" kg higher associated carbon")))
        .otherwise("No associated carbon difference")
    )
    return priced.select(
        "task_id",
        F.date_format("date_local", "dd MMMM yyyy").alias("date_label"),
        F.format_string("%02d:00", F.col("hour_local")).alias("hour_label"),
        status.alias("status"),
        window_label(F.col("window_start"), F.col("window_start") + WINDOW_HOURS).alias("window_label"),
        cost_label.alias("cost_label"),
        carbon_label.alias("carbon_label"),
    )


# ------------------------------------------------------------ households
def household_baskets(household_loads: DataFrame) -> DataFrame:
    """Weekly flexible energy per household; every appliance row counts."""
    kwh = task_energy("device", "kwh")
    per_use = household_loads.where(F.col("uses_per_week").isNotNull()).withColumn("e", kwh * F.col("uses_per_week"))
    return per_use.groupBy("household_id", "zone").agg(F.sum("e").alias("weekly_kwh"))


def household_annual_savings(baskets: DataFrame, profile: DataFrame) -> DataFrame:
    """Weekly basket moved from local hour 19 to 14, priced per week and year."""
    ends = profile.where(F.col("hour_local").isin(BASKET_FROM_HOUR, BASKET_TO_HOUR)).groupBy("zone").agg(
        F.max(F.when(F.col("hour_local") == BASKET_FROM_HOUR, F.col("electricity_price"))).alias("p_from"),
        F.max(F.when(F.col("hour_local") == BASKET_TO_HOUR, F.col("electricity_price"))).alias("p_to"),
        F.max(F.when(F.col("hour_local") == BASKET_FROM_HOUR, F.col("carbon_intensity_gco2_kwh"))).alias("c_from"),
        F.max(F.when(F.col("hour_local") == BASKET_TO_HOUR, F.col("carbon_intensity_gco2_kwh"))).alias("c_to"),
    ).where(F.col("p_from").isNotNull() & F.col("p_to").isNotNull())
    j = baskets.join(ends, "zone", "inner")
    weekly_eur = F.col("weekly_kwh") * (F.col("p_from") - F.col("p_to"))
    yearly_kg = F.lit(WEEKS_PER_YEAR) * F.col("weekly_kwh") * (F.col("c_from") - F.col("c_to")) / 1000
    return j.select(
        "household_id",
        "zone",
        "weekly_kwh",
        weekly_eur.alias("weekly_saving_eur"),
        (F.lit(WEEKS_PER_YEAR) * weekly_eur).alias("yearly_saving_eur"),
        yearly_kg.alias("yearly_saving_kg"),
        (F.lit(KM_PER_KG) * yearly_kg).alias("yearly_km"),
    )


def fleet_annual_impact(scenarios: DataFrame, paired_avg: DataFrame) -> DataFrame:
    """Yearly euros and carbon saved by charging a fleet at midday, not evening."""
    households = F.coalesce(F.col("households"), F.lit(FLEET_HOUSEHOLDS)).cast("long")
    charge = F.coalesce(F.col("charge_kwh"), F.lit(FLEET_CHARGE_KWH))
    per_week = F.coalesce(F.col("charges_per_week"), F.lit(FLEET_CHARGES_PER_WEEK))
    s = scenarios.select(
        "scenario_id", "zone", households.alias("households"), (charge * per_week * WEEKS_PER_YEAR).alias("annual_kwh")
    )
    j = s.join(paired_avg, "zone", "inner")
    eur = F.col("annual_kwh") * (F.col("evening_price") - F.col("midday_price"))
    kg = F.col("annual_kwh") * (F.col("evening_carbon") - F.col("midday_carbon")) / 1000
    return j.select(
        "scenario_id",
        "zone",
        "households",
        "annual_kwh",
        eur.alias("eur_per_household"),
        kg.alias("kg_per_household"),
        (eur * F.col("households")).alias("total_eur"),
        (kg * F.col("households") / 1000).alias("total_tonnes"),
    )


# Reference SQL (DuckDB) over ``fl`` and the recommender's steps (see
# ``wattshift.operators.recommend.WINDOW_CTES``).
PAIRED_CTES = """
paired AS (
    SELECT r.zone, r.date_local, r.hour_local, r.timestamp_utc, r.electricity_price, r.carbon_intensity_gco2_kwh
    FROM fl r JOIN (
        SELECT zone, date_local FROM fl WHERE hour_local IN (12, 13, 14, 15, 18, 19, 20, 21)
        GROUP BY zone, date_local HAVING count(*) = 8 AND count(DISTINCT hour_local) = 8
    ) d USING (zone, date_local)
    WHERE r.hour_local IN (12, 13, 14, 15, 18, 19, 20, 21)
),
paired_avg AS (
    SELECT zone, count(DISTINCT date_local) AS paired_dates,
           avg(electricity_price) FILTER (WHERE hour_local BETWEEN 12 AND 15) AS midday_price,
           avg(carbon_intensity_gco2_kwh) FILTER (WHERE hour_local BETWEEN 12 AND 15) AS midday_carbon,
           avg(electricity_price) FILTER (WHERE hour_local BETWEEN 18 AND 21) AS evening_price,
           avg(carbon_intensity_gco2_kwh) FILTER (WHERE hour_local BETWEEN 18 AND 21) AS evening_carbon
    FROM paired GROUP BY zone
),
tasks AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY submitted_at) AS rn FROM load_tasks) WHERE rn = 1
),
date_hours AS (
    SELECT zone, date_local, list_sort(list_distinct(list(hour_local))) AS hours FROM fl GROUP BY ALL
),
resolved AS (
    SELECT t.task_id, t.zone, t.date_local, t.device, t.kwh AS task_kwh,
           coalesce(t.hour_local, CASE WHEN list_contains(d.hours, 14) THEN 14
                                       ELSE d.hours[CAST(floor(len(d.hours) / 2) AS INTEGER) + 1] END) AS hour_local
    FROM tasks t LEFT JOIN date_hours d USING (zone, date_local)
),
looked_up AS (
    SELECT r.task_id, r.zone, r.date_local, CAST(r.hour_local AS INTEGER) AS hour_local, x.timestamp_utc,
           x.electricity_price, x.carbon_intensity_gco2_kwh, r.device, r.task_kwh
    FROM resolved r JOIN (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone, date_local, hour_local ORDER BY timestamp_utc) AS rn FROM fl)
        WHERE rn = 1
    ) x USING (zone, date_local, hour_local)
),
priced AS (
    SELECT l.*, b.window_start, b.avg_price AS window_price, b.avg_carbon AS window_carbon,
           coalesce(l.task_kwh, CASE lower(trim(l.device)) WHEN 'washing machine' THEN 1.0 WHEN 'dishwasher' THEN 1.2
                                WHEN 'tumble dryer' THEN 2.5 WHEN 'ev charging' THEN 20.0 ELSE 2.0 END) AS kwh
    FROM looked_up l JOIN best_balanced b USING (zone)
),
savings AS (
    SELECT task_id, zone, kwh, window_start,
           electricity_price * kwh AS selected_cost, window_price * kwh AS window_cost,
           electricity_price * kwh - window_price * kwh AS cost_saving,
           carbon_intensity_gco2_kwh * kwh / 1000 AS selected_kg, window_carbon * kwh / 1000 AS window_kg,
           carbon_intensity_gco2_kwh * kwh / 1000 - window_carbon * kwh / 1000 AS carbon_saving_kg
    FROM priced WHERE kwh BETWEEN 0.1 AND 100
)"""

COMPLETE_PAIRED_DAYS_SQL = "SELECT * FROM paired"

PAIRED_WINDOW_AVERAGE_SQL = "SELECT * FROM paired_avg"

LOOKUP_TASK_HOURS_SQL = """
SELECT task_id, zone, date_local, hour_local, timestamp_utc, electricity_price, carbon_intensity_gco2_kwh FROM looked_up"""

TASK_SHIFT_SAVINGS_SQL = """
SELECT *, CASE WHEN cost_saving > 0 AND carbon_saving_kg > 0 THEN 'both'
               WHEN cost_saving > 0 OR carbon_saving_kg > 0 THEN 'one' ELSE 'neither' END AS verdict
FROM savings"""

TASK_SAVINGS_BY_ZONE_SQL = """
SELECT zone, verdict, count(DISTINCT task_id) AS tasks, sum(kwh) AS total_kwh, sum(cost_saving) AS total_cost_saving,
       sum(carbon_saving_kg) AS total_carbon_saving_kg
FROM (SELECT *, CASE WHEN cost_saving > 0 AND carbon_saving_kg > 0 THEN 'both'
                     WHEN cost_saving > 0 OR carbon_saving_kg > 0 THEN 'one' ELSE 'neither' END AS verdict FROM savings)
GROUP BY zone, verdict"""

HOUSEHOLD_ANNUAL_SAVINGS_SQL = """
WITH baskets AS (
    SELECT household_id, zone,
           sum(coalesce(kwh, CASE lower(trim(device)) WHEN 'washing machine' THEN 1.0 WHEN 'dishwasher' THEN 1.2
                                  WHEN 'tumble dryer' THEN 2.5 WHEN 'ev charging' THEN 20.0 ELSE 2.0 END) * uses_per_week) AS weekly_kwh
    FROM household_loads WHERE uses_per_week IS NOT NULL GROUP BY household_id, zone
), ends AS (
    SELECT zone, max(electricity_price) FILTER (WHERE hour_local = 19) AS p19,
           max(electricity_price) FILTER (WHERE hour_local = 14) AS p14,
           max(carbon_intensity_gco2_kwh) FILTER (WHERE hour_local = 19) AS c19,
           max(carbon_intensity_gco2_kwh) FILTER (WHERE hour_local = 14) AS c14
    FROM profile GROUP BY zone
)
SELECT b.household_id, b.zone, b.weekly_kwh, b.weekly_kwh * (e.p19 - e.p14) AS weekly_saving_eur,
       52 * b.weekly_kwh * (e.p19 - e.p14) AS yearly_saving_eur,
       52 * b.weekly_kwh * (e.c19 - e.c14) / 1000 AS yearly_saving_kg,
       7 * 52 * b.weekly_kwh * (e.c19 - e.c14) / 1000 AS yearly_km
FROM baskets b JOIN ends e USING (zone) WHERE e.p19 IS NOT NULL AND e.p14 IS NOT NULL"""

FLEET_ANNUAL_IMPACT_SQL = """
SELECT s.scenario_id, s.zone, CAST(coalesce(s.households, 10000) AS BIGINT) AS households,
       coalesce(s.charge_kwh, 20.0) * coalesce(s.charges_per_week, 2.0) * 52 AS annual_kwh,
       coalesce(s.charge_kwh, 20.0) * coalesce(s.charges_per_week, 2.0) * 52 * (p.evening_price - p.midday_price) AS eur_per_household,
       coalesce(s.charge_kwh, 20.0) * coalesce(s.charges_per_week, 2.0) * 52 * (p.evening_carbon - p.midday_carbon) / 1000 AS kg_per_household,
       coalesce(s.charge_kwh, 20.0) * coalesce(s.charges_per_week, 2.0) * 52 * (p.evening_price - p.midday_price)
           * coalesce(s.households, 10000) AS total_eur,
       coalesce(s.charge_kwh, 20.0) * coalesce(s.charges_per_week, 2.0) * 52 * (p.evening_carbon - p.midday_carbon) / 1000
           * coalesce(s.households, 10000) / 1000 AS total_tonnes
FROM fleet_scenarios s JOIN paired_avg p USING (zone)"""
