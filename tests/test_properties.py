"""Properties: quartile methods agree, zones are independent, features never
look ahead, and the analysis plans stay on the JVM.

Rows built here are made up for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattshift import schemas
from wattshift.operators import features as fe
from wattshift.operators import flags as fl
from wattshift.operators import profiles as pr
from wattshift.operators import recommend as rc
from wattshift.plans import jobs

START = dt.datetime(2026, 10, 1)
prices = st.lists(st.integers(min_value=-20, max_value=60).map(lambda c: c / 100), min_size=1, max_size=60)


def _hourly(spark, values, zone="Z1"):
    rows = [(zone, START + dt.timedelta(hours=i), p, 0.5, 1.0, 2.0, 100 + 10 * p, 1.0, 1.0) for i, p in enumerate(values)]
    return spark.createDataFrame(rows, schemas.HOURLY)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=prices)
def test_ranked_quartile_equals_direct_percentile(spark, values):
    check = fl.threshold_cross_check(_hourly(spark, values)).collect()
    assert check and all(r.agree for r in check)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=prices, b=prices)
def test_a_keyed_run_equals_one_run_per_zone(spark, a, b):
    zones = spark.createDataFrame(
        [("Z1", "x", "Europe/Amsterdam", 0.0, 0.0), ("Z2", "y", "Europe/Helsinki", 0.0, 0.0)], schemas.ZONES
    )

    def ranked(h):
        flagged = fl.local_calendar(fl.sustainability_flags(h), zones)
        return {(r.zone, r.window_start): (r.rank, round(r.good_rate, 12)) for r in rc.rank_windows(pr.recommendation_profile(flagged)).collect()}

    both = ranked(_hourly(spark, a, "Z1").unionByName(_hourly(spark, b, "Z2")))
    alone = {**ranked(_hourly(spark, a, "Z1")), **ranked(_hourly(spark, b, "Z2"))}
    assert both == alone


def test_features_never_look_past_the_target(spark):
    values = [0.01 * (i % 17) for i in range(80)]
    zones = spark.createDataFrame([("Z1", "x", "Europe/Amsterdam", 0.0, 0.0)], schemas.ZONES)
    base = fe.feature_table(_hourly(spark, values), zones)
    changed = values[:50] + [9.99] * 30
    after = fe.feature_table(_hourly(spark, changed), zones)
    cut = START + dt.timedelta(hours=48)
    cols = [c for c in base.columns if c != "zone"]
    left = sorted(tuple(r) for r in base.where(F.col("timestamp_utc") <= cut).select(*cols).collect())
    right = sorted(tuple(r) for r in after.where(F.col("timestamp_utc") <= cut).select(*cols).collect())
    assert left == right and left


def test_results_ignore_partitioning(spark, odd_dir):
    h = jobs.rank_windows(spark, odd_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.rank_windows(spark, odd_dir)
        assert sorted(map(tuple, h.collect())) == sorted(map(tuple, again.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_analysis_plans_have_no_python_and_windows_are_partitioned(spark, odd_dir):
    for name in ["rank_windows", "zone_window_report", "task_shift_savings", "feature_table", "top_good_hours"]:
        plan = getattr(jobs, name)(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "SinglePartition" not in plan, name


def test_approximate_quartiles_stay_within_the_rank_error(spark):
    import math
    import os

    from wattshift.plans import hourly_etl

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    h = hourly_etl.hourly(spark, folder).toPandas()
    out = jobs.approx_quartile_thresholds(spark, folder).collect()
    assert len(out) == h["zone"].nunique() + 1
    for row in out:
        group = h if row.zone is None else h[h["zone"] == row.zone]
        n = len(group)
        assert row.rows == n
        for column, v in [("electricity_price", row.cheap_price_threshold),
                          ("carbon_intensity_gco2_kwh", row.low_carbon_threshold_gco2_kwh)]:
            below = int((group[column] < v).sum())
            at_or_below = int((group[column] <= v).sum())
            assert below <= math.ceil(0.25 * n) + math.ceil(0.01 * n)
            assert at_or_below >= math.floor(0.25 * n) - math.ceil(0.01 * n)
