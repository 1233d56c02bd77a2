"""Every query with a reference SQL statement matches DuckDB on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys, so these runs
exercise the dirt rules as well as the arithmetic.
"""

import pytest
from compare import assert_same_rows, duckdb_frame

from wattshift.operators import backtest, features, flags, hourly, impact, planning, profiles, quality, recommend
from wattshift.plans import jobs
from wattshift.plans.sql import with_all_steps
from wattshift.sources import files, payloads

CASES = {
    "ingest_prices": payloads.INGEST_PRICES_SQL,
    "ingest_weather": payloads.INGEST_WEATHER_SQL,
    "ingest_generation": payloads.INGEST_GENERATION_SQL,
    "ingest_carbon": payloads.INGEST_CARBON_SQL,
    "select_carbon_footprint": payloads.SELECT_CARBON_FOOTPRINT_SQL,
    "payload_rejections": payloads.PAYLOAD_REJECTIONS_SQL,
    "hourly_generation_mix": hourly.HOURLY_GENERATION_MIX_SQL,
    "hourly_carbon_complete": hourly.HOURLY_CARBON_COMPLETE_SQL,
    "constraint_violations": hourly.CONSTRAINT_VIOLATIONS_SQL,
    "duplicate_timestamps": hourly.DUPLICATE_TIMESTAMPS_SQL,
    "generation_type_coverage": hourly.GENERATION_TYPE_COVERAGE_SQL,
    "densify_clock": hourly.DENSIFY_CLOCK_SQL,
    "missing_hours": hourly.MISSING_HOURS_SQL,
    "missing_hour_causes": hourly.MISSING_HOUR_CAUSES_SQL,
    "hourly_column_nulls": quality.HOURLY_COLUMN_NULLS_SQL,
    "backtest_recommended_window": backtest.BACKTEST_RECOMMENDED_WINDOW_SQL,
    "plan_next_day": planning.PLAN_NEXT_DAY_SQL,
    "peak_safe_advice": planning.PEAK_SAFE_ADVICE_SQL,
    "build_clean_hourly": "SELECT * FROM h",
    "quality_summary": quality.QUALITY_SUMMARY_SQL,
    "column_health": quality.COLUMN_HEALTH_SQL,
    "quartile_thresholds": flags.QUARTILE_THRESHOLDS_SQL,
    "threshold_cross_check": flags.THRESHOLD_CROSS_CHECK_SQL,
    "sustainability_flags": flags.SUSTAINABILITY_FLAGS_SQL,
    "local_calendar": flags.LOCAL_CALENDAR_SQL,
    "hourly_dashboard": flags.HOURLY_DASHBOARD_SQL,
    "hour_status": flags.HOUR_STATUS_SQL,
    "daily_summary_utc": profiles.DAILY_SUMMARY_UTC_SQL,
    "hourly_summary_utc": profiles.HOURLY_SUMMARY_UTC_SQL,
    "latest_daily_summaries": profiles.LATEST_DAILY_SUMMARIES_SQL,
    "flag_totals": profiles.FLAG_TOTALS_SQL,
    "kpi_summary": profiles.KPI_SUMMARY_SQL,
    "describe_measures": profiles.DESCRIBE_MEASURES_SQL,
    "price_distribution": profiles.PRICE_DISTRIBUTION_SQL,
    "measure_histograms": profiles.MEASURE_HISTOGRAMS_SQL,
    "price_by_hour": profiles.PRICE_BY_HOUR_SQL,
    "price_by_weekday": profiles.PRICE_BY_WEEKDAY_SQL,
    "price_heatmap": profiles.PRICE_HEATMAP_SQL,
    "hourly_profile": profiles.HOURLY_PROFILE_SQL,
    "recommendation_profile": profiles.RECOMMENDATION_PROFILE_SQL,
    "correlations": profiles.CORRELATIONS_SQL,
    "linear_trend": profiles.LINEAR_TREND_SQL,
    "price_autocorrelation": profiles.PRICE_AUTOCORRELATION_SQL,
    "daily_trend": profiles.DAILY_TREND_SQL,
    "top_good_hours": profiles.TOP_GOOD_HOURS_SQL,
    "cheapest_hours": profiles.CHEAPEST_HOURS_SQL,
    "available_hours": profiles.AVAILABLE_HOURS_SQL,
    "window_candidates": recommend.WINDOW_CANDIDATES_SQL,
    "rank_windows": recommend.RANK_WINDOWS_SQL,
    "best_window_cost": recommend.BEST_WINDOW_COST_SQL,
    "best_window_carbon": recommend.BEST_WINDOW_CARBON_SQL,
    "best_window_balanced": recommend.BEST_WINDOW_BALANCED_SQL,
    "zone_window_report": recommend.ZONE_WINDOW_REPORT_SQL,
    "recommended_hour_chart": recommend.RECOMMENDED_HOUR_CHART_SQL,
    "weekday_best_windows": recommend.WEEKDAY_BEST_WINDOWS_SQL,
    "weekday_window_report": recommend.WEEKDAY_WINDOW_REPORT_SQL,
    "daily_window_spread": recommend.DAILY_WINDOW_SPREAD_SQL,
    "complete_paired_days": impact.COMPLETE_PAIRED_DAYS_SQL,
    "paired_window_average": impact.PAIRED_WINDOW_AVERAGE_SQL,
    "lookup_task_hours": impact.LOOKUP_TASK_HOURS_SQL,
    "task_shift_savings": impact.TASK_SHIFT_SAVINGS_SQL,
    "task_savings_by_zone": impact.TASK_SAVINGS_BY_ZONE_SQL,
    "household_annual_savings": impact.HOUSEHOLD_ANNUAL_SAVINGS_SQL,
    "fleet_annual_impact": impact.FLEET_ANNUAL_IMPACT_SQL,
    "publish_bi_extract": files.BI_EXTRACT_SQL,
    "load_extract": files.BI_EXTRACT_SQL,
    "scan_raw_csv": files.SCAN_RAW_CSV_SQL,
    "reconcile_counts": quality.RECONCILE_COUNTS_SQL,
    "feature_table": features.FEATURE_TABLE_SQL,
    "chronological_split": features.CHRONOLOGICAL_SPLIT_SQL,
    "baseline_forecasts": features.BASELINE_FORECASTS_SQL,
    "impute_and_scale": features.IMPUTE_AND_SCALE_SQL,
    "expanding_cv_folds": features.EXPANDING_CV_FOLDS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd_dir, name):
    expected = duckdb_frame(odd_dir, with_all_steps(CASES[name]))
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), expected)
