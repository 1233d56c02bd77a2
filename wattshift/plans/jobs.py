"""Runnable jobs: each takes a session and the folder of landed tables.

These are the entry points a scheduler calls. Every job reads the landed
tables of ``data_dir`` (or the hourly table Spark publishes from them) and
returns a DataFrame; jobs with a side effect (landing a feed, publishing the
extract, replacing the table) perform it before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift import session
from wattshift.operators import backtest
from wattshift.operators import features as fe
from wattshift.operators import flags as fl
from wattshift.operators import hourly as ho
from wattshift.operators import impact as im
from wattshift.operators import planning
from wattshift.operators import profiles as pr
from wattshift.operators import quality as qu
from wattshift.operators import recommend as rc
from wattshift.plans import hourly_etl, maintenance, storage, views
from wattshift.plans.forecasting import ForecastRun
from wattshift.schemas import HOURLY_COLUMNS
from wattshift.sources import files, payloads
from wattshift.sources.tables import Sources
from wattshift.streaming import streams


def _src(spark, data_dir) -> Sources:
    return Sources(session.prepare(spark), data_dir)


def landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the raw feeds land, and the payloads refused for them."""
    return f"{hourly_etl.job_root(spark, data_dir)}/raw"


# -------------------------------------------------------------- ingestion
def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payloads.ingest_prices(_src(spark, data_dir).price_payloads)
    files.write_feed_csv(rows, f"{landing_dir(spark, data_dir)}/prices")
    return rows


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    rows = payloads.ingest_weather(src.weather_payloads)
    files.write_feed_csv(rows, f"{landing_dir(spark, data_dir)}/weather")
    refused = payloads.weather_rejections(src.weather_payloads)
    files.write_feed_csv(refused, f"{landing_dir(spark, data_dir)}/weather_rejections", "fetched_at")
    return rows


def ingest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payloads.ingest_generation(_src(spark, data_dir).generation_readings)
    files.write_feed_csv(files.generation_wide(rows), f"{landing_dir(spark, data_dir)}/generation")
    return rows


def ingest_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    rows = payloads.ingest_carbon(src.carbon_payloads)
    files.write_feed_csv(rows, f"{landing_dir(spark, data_dir)}/carbon")
    refused = payloads.carbon_rejections(src.carbon_payloads)
    files.write_feed_csv(refused, f"{landing_dir(spark, data_dir)}/carbon_rejections", "fetched_at")
    return rows


def select_carbon_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.select_carbon_footprint(_src(spark, data_dir).carbon_payloads)


def payload_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return payloads.payload_rejections(src.weather_payloads, src.carbon_payloads)


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four raw feeds as CSV, then scan them back into typed rows."""
    ingest_prices(spark, data_dir)
    ingest_weather(spark, data_dir)
    ingest_generation(spark, data_dir)
    ingest_carbon(spark, data_dir)
    root = landing_dir(spark, data_dir)
    return files.scan_raw_csv(spark, {f: f"{root}/{f}" for f in ("prices", "weather", "generation", "carbon")})


def generation_wide_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payloads.ingest_generation(_src(spark, data_dir).generation_readings)
    return files.generation_wide(rows, hourly=True)


def hourly_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_etl.Feeds(spark, data_dir).generation_mix()


def generation_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ho.generation_type_coverage(payloads.current_generation(_src(spark, data_dir).generation_readings))


def hourly_carbon_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_etl.Feeds(spark, data_dir).carbon_hourly()


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = hourly_etl.Feeds(spark, data_dir)
    return ho.duplicate_timestamps(feeds.prices(), feeds.weather())


# ---------------------------------------------------------- hourly table
def build_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_etl.build_clean_hourly(spark, data_dir)


def hourly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows the latest build refused, with the first rule each broke."""
    hourly_etl.hourly(spark, data_dir)
    return hourly_etl.quarantine(spark, data_dir)


def null_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, candidate rows the latest build dropped for a null measure."""
    hourly_etl.hourly(spark, data_dir)
    return hourly_etl.null_drops(spark, data_dir)


def hourly_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of each column before the latest build dropped rows, and after."""
    stored = hourly_etl.hourly(spark, data_dir)
    return qu.hourly_column_nulls(hourly_etl.null_patterns(spark, data_dir), stored)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ho.constraint_violations(hourly_etl.Feeds(spark, data_dir).candidates())


def reload_hourly_table(spark: SparkSession, table: str, candidate: DataFrame) -> DataFrame:
    """Replace the table at ``table`` with ``candidate`` if it passes every rule.

    A failing candidate raises ``ValidationError`` and leaves the table as it
    was; readers only ever see one complete committed version.
    """
    return storage.replace(spark, table, candidate.select(*HOURLY_COLUMNS), hourly_etl.validate_hourly)


def refresh_hourly_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Bring a stored hourly table up to date with the files now in ``data_dir``."""
    return maintenance.refresh(session.prepare(spark), data_dir, table)


def upgrade_hourly_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Add carbon intensity to a stored hourly table that predates it, and fill its gaps."""
    carbon = hourly_etl.Feeds(spark, data_dir).carbon_hourly()
    return maintenance.fill_column(spark, table, carbon).select(*HOURLY_COLUMNS)


def densify_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ho.densify_clock(hourly_etl.hourly(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ho.missing_hours(hourly_etl.hourly(spark, data_dir))


def missing_hour_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed delivered for every missing hour, to see which to fetch again."""
    feeds = hourly_etl.Feeds(spark, data_dir)
    gaps = missing_hours(spark, data_dir)
    return ho.missing_hour_causes(gaps, feeds.prices(), feeds.weather(), feeds.generation_mix(), feeds.carbon())


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qu.quality_summary(hourly_etl.hourly(spark, data_dir))


def column_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return qu.column_health(hourly_etl.hourly(spark, data_dir), hourly_etl.zones(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly_etl.hourly(spark, data_dir)
    return views.register_views(spark, hourly_etl.hourly_table_path(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated rows as computed now, against the stored table and the view."""
    register_views(spark, data_dir)
    feeds = hourly_etl.Feeds(spark, data_dir)
    validated = ho.classify_candidates(feeds.candidates()).where(F.col("rule").isNull())
    stored = spark.table(views.HOURLY_TABLE)
    view = spark.table("vw_hourly_dashboard")
    return qu.reconcile_counts(validated, stored, view, fl.sustainability_flags(stored))


# ------------------------------------------------------- thresholds, flags
def quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.quartile_thresholds(hourly_etl.hourly(spark, data_dir))


def approx_quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.approx_quartile_thresholds(hourly_etl.hourly(spark, data_dir))


def threshold_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.threshold_cross_check(hourly_etl.hourly(spark, data_dir))


def sustainability_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    f = hourly_etl.flagged(spark, data_dir)
    return f.select(
        "zone",
        "timestamp_utc",
        "electricity_price",
        "carbon_intensity_gco2_kwh",
        "renewable_share",
        *fl.FLAG_COLUMNS,
    )


def local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_etl.hourly_local(spark, data_dir).select(
        "zone", "timestamp_utc", "timestamp_local", "date_local", "hour_local", "weekday_name_local"
    )


def hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.hourly_dashboard(hourly_etl.flagged(spark, data_dir))


def hour_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.hour_status(hourly_etl.flagged(spark, data_dir))


def extract_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{hourly_etl.job_root(spark, data_dir)}/extract"


def publish_bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the BI extract folder, then return its rows in file column order."""
    fl_local = hourly_etl.flagged_local(spark, data_dir)
    files.publish_bi_extract(fl_local, extract_dir(spark, data_dir))
    return files.bi_extract(fl_local)


def load_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    publish_bi_extract(spark, data_dir)
    return files.load_extract(spark, extract_dir(spark, data_dir))


# --------------------------------------------------------------- summaries
def _dashboard(spark, data_dir):
    return fl.hourly_dashboard(hourly_etl.flagged(spark, data_dir))


def daily_summary_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.daily_summary_utc(_dashboard(spark, data_dir))


def hourly_summary_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.hourly_summary_utc(_dashboard(spark, data_dir))


def latest_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.latest_daily_summaries(daily_summary_utc(spark, data_dir))


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.flag_totals(hourly_etl.flagged(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.kpi_summary(hourly_etl.flagged_local(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe_measures(hourly_etl.hourly(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_distribution(hourly_etl.hourly(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.measure_histograms(hourly_etl.hourly(spark, data_dir))


def price_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_by_hour(hourly_etl.hourly_local(spark, data_dir))


def price_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_by_weekday(hourly_etl.hourly_local(spark, data_dir))


def price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_heatmap(hourly_etl.hourly_local(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.hourly_profile(hourly_etl.flagged_local(spark, data_dir))


def recommendation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.recommendation_profile(hourly_etl.flagged_local(spark, data_dir))


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.correlations(hourly_etl.hourly(spark, data_dir))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.linear_trend(hourly_etl.hourly(spark, data_dir))


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_autocorrelation(hourly_etl.hourly(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.daily_trend(hourly_etl.hourly_local(spark, data_dir))


def available_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.available_hours(hourly_etl.hourly_local(spark, data_dir))


def first_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.first_hours(hourly_etl.hourly(spark, data_dir))


def top_good_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_good_hours(hourly_etl.flagged(spark, data_dir))


def cheapest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.cheapest_hours(price_by_hour(spark, data_dir))


# ------------------------------------------------------------ recommender
def window_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.window_candidates(hourly_profile(spark, data_dir))


def rank_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: landed feeds → hourly table → flags → local profile → ranked windows."""
    return rc.rank_windows(recommendation_profile(spark, data_dir))


def backtest_recommended_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following the advice of the days before would have saved on each day."""
    return backtest.backtest_recommended_window(hourly_etl.hourly_local(spark, data_dir))


def recommendation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each window would win, had other days been observed."""
    return backtest.recommendation_confidence(hourly_etl.hourly_local(spark, data_dir), rank_windows(spark, data_dir))


def plan_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's best window by what was published when the day began."""
    src = _src(spark, data_dir)
    prices = planning.published_day_prices(payloads.price_readings(src.price_payloads), src.zones)
    return planning.plan_next_day(prices, hourly_etl.hourly_local(spark, data_dir))


def best_window_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.best_window_cost(window_candidates(spark, data_dir))


def best_window_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.best_window_carbon(window_candidates(spark, data_dir))


def best_window_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.best_window_balanced(window_candidates(spark, data_dir))


def _weekday_candidates(spark, data_dir):
    """Complete windows of each weekday's own profile (flags stay zone-wide)."""
    keys = ("zone", "weekday_name")
    fl_local = hourly_etl.flagged_local(spark, data_dir).withColumn("weekday_name", F.col("weekday_name_local"))
    return rc.window_candidates(pr.hourly_profile(fl_local, keys), keys)


def weekday_best_windows(
    spark: SparkSession, data_dir: str, priority: str = rc.DEFAULT_PRIORITY
) -> DataFrame:
    return rc.weekday_best_windows(_weekday_candidates(spark, data_dir), priority)


def weekday_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.weekday_window_report(_weekday_candidates(spark, data_dir))


def daily_window_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.daily_window_spread(hourly_etl.flagged_local(spark, data_dir))


def recommended_hour_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.recommended_hour_chart(hourly_profile(spark, data_dir), rank_windows(spark, data_dir))


def zone_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.zone_window_report(window_candidates(spark, data_dir), rank_windows(spark, data_dir))


# ----------------------------------------------------------------- impact
def complete_paired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.complete_paired_days(hourly_etl.flagged_local(spark, data_dir))


def paired_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.paired_window_average(complete_paired_days(spark, data_dir))


def lookup_task_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = im.distinct_tasks(_src(spark, data_dir).load_tasks)
    lookup = im.hour_lookup(hourly_etl.flagged_local(spark, data_dir))
    return im.lookup_task_hours(tasks, lookup).select(
        "task_id", "zone", "date_local", "hour_local", "timestamp_utc", "electricity_price", "carbon_intensity_gco2_kwh"
    )


def _priced_tasks(spark, data_dir, priority):
    """Every matched task priced at its hour and in its zone's winning window.

    The zone's winner is attached to the small per-hour lookup first, so the
    task table is joined once.
    """
    winners = rc.best_window(window_candidates(spark, data_dir), priority).select(
        "zone", "window_start", F.col("avg_price").alias("window_price"), F.col("avg_carbon").alias("window_carbon")
    )
    lookup = im.hour_lookup(hourly_etl.flagged_local(spark, data_dir)).join(winners, "zone", "inner")
    tasks = im.distinct_tasks(_src(spark, data_dir).load_tasks)
    resolved = im.lookup_task_hours(tasks, lookup, extra=("window_start", "window_price", "window_carbon"))
    return im.price_tasks(resolved)


def task_shift_savings(spark: SparkSession, data_dir: str, priority: str = rc.DEFAULT_PRIORITY) -> DataFrame:
    priced = _priced_tasks(spark, data_dir, priority)
    return priced.where(F.col("accepted")).select(*im.TASK_SAVINGS_COLUMNS)


def rejected_tasks(spark: SparkSession, data_dir: str, priority: str = rc.DEFAULT_PRIORITY) -> DataFrame:
    """Matched tasks refused for energy outside the accepted range."""
    priced = _priced_tasks(spark, data_dir, priority)
    return priced.where(~F.col("accepted")).select("task_id", "zone", "device", "task_kwh", "kwh")


def task_savings_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.task_savings_by_zone(task_shift_savings(spark, data_dir))


def shifted_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the advice creates a new peak: energy per hour now and after it."""
    return im.shifted_load_curve(_priced_tasks(spark, data_dir, rc.DEFAULT_PRIORITY).where("accepted"))


def peak_safe_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tasks can follow the advice without making a new peak in their zone."""
    return planning.peak_safe_advice(_priced_tasks(spark, data_dir, rc.DEFAULT_PRIORITY).where("accepted"))


def task_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced task's answer in words."""
    priced = _priced_tasks(spark, data_dir, rc.DEFAULT_PRIORITY).where("accepted")
    status = hour_status(spark, data_dir).select("zone", "timestamp_utc", "status")
    return im.task_advice(priced.join(status, ["zone", "timestamp_utc"]))


def household_annual_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = im.household_baskets(_src(spark, data_dir).household_loads)
    return im.household_annual_savings(baskets, hourly_profile(spark, data_dir))


def fleet_annual_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.fleet_annual_impact(_src(spark, data_dir).fleet_scenarios, paired_window_average(spark, data_dir))


def carbon_stream_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon payloads the carbon stream has refused so far, with the reason."""
    streams.stream_carbon_hourly(spark, data_dir)
    return streams.carbon_stream_rejections(spark, data_dir)


# ------------------------------------------------------------ forecasting
_runs: dict[tuple, ForecastRun] = {}


def forecast_run(spark: SparkSession, data_dir: str) -> ForecastRun:
    key = (id(spark), data_dir, hourly_etl.inputs_tag(spark, data_dir))
    if key not in _runs:
        _runs[key] = ForecastRun(spark, data_dir)
    return _runs[key]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.feature_table(hourly_etl.hourly(spark, data_dir), hourly_etl.zones(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).split().select("zone", "timestamp_utc", "position", "split")


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.baseline_forecasts(forecast_run(spark, data_dir).split())


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).scaling_figures()


def expanding_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.expanding_cv_folds(forecast_run(spark, data_dir).split())


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).predictions("linear")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).predictions("forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).predictions("boosting")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    run = forecast_run(spark, data_dir)
    out = run.grid()
    run.tuned()
    return out


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).leaderboard()


def forecast_latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for the hour that no zone has yet."""
    return forecast_run(spark, data_dir).latest_hour()


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).residuals()


def forecast_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).residual_summary()


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).residual_histogram()


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).residual_density()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).permutation_importance()


def forecast_next_hour_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecasting job; returns the leaderboard once every step ran."""
    run = forecast_run(spark, data_dir)
    board = run.leaderboard().cache()
    board.count()
    run.residual_summary().count()
    run.permutation_importance().count()
    return board
