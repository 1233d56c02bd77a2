"""The forecasting jobs, with small models so that all of them run in a test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattshift.functions import stats
from wattshift.models import forecast as fc
from wattshift.operators import features as fe
from wattshift.plans import forecasting, hourly_etl, jobs


@pytest.fixture(scope="module")
def small_models():
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "GRID_TREES": (3, 6), "GRID_RATES": (0.1, 0.3), "GRID_DEPTHS": (2,), "BOOST_TREES": 3, "BOOST_DEPTH": 2,
            "FOREST_TREES": 8, "PERMUTATION_REPEATS": 2,
        }.items():
            patch.setattr(fc, name, value)
        yield


@pytest.fixture(scope="module")
def run(spark, odd_dir, small_models):
    found = forecasting.ForecastRun(spark, odd_dir, forest_max_depth=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "forecast_run", lambda *_: found)
        yield found


def rmse(rows, actual="actual", predicted="predicted"):
    return math.sqrt(np.mean([(r[actual] - r[predicted]) ** 2 for r in rows]))


def test_grid_equals_separate_fits(spark, odd_dir, run):
    found = {(r.n_trees, r.learning_rate, r.max_depth): r for r in jobs.grid_search(spark, odd_dir).collect()}
    assert set(found) == {(n, rate, 2) for n in (3, 6) for rate in (0.1, 0.3)}
    assert [r.chosen for r in found.values()].count(True) == 1
    assert min(found.values(), key=lambda r: r.cv_rmse).chosen
    sets = run.sets()
    for setting in [(3, 0.1, 2), (6, 0.3, 2)]:
        errors = []
        for fold in range(fe.FOLDS):
            model = fc.boosting_model(*setting).fit(sets.of_fold(fold, "train"))
            errors.append(fc.score(model.transform(sets.of_fold(fold, "test")))["rmse"])
        assert found[setting].cv_rmse == pytest.approx(np.mean(errors), rel=1e-9)


def test_leaderboard_has_exact_baselines(spark, odd_dir, run):
    board = jobs.model_leaderboard(spark, odd_dir).collect()
    assert [r.rmse for r in board] == sorted(r.rmse for r in board)
    found = {r.model: r for r in board}
    assert set(found) == {"Mean baseline", "Persistence baseline (last price)", *forecasting.MODEL_NAMES.values()}
    rows = run.split().collect()
    by_zone = {}
    for r in rows:
        by_zone.setdefault(r.zone, {}).setdefault(r.split, []).append(r)
    errors = [
        (t.target_price - np.mean([r.target_price for r in zone["train"]])) ** 2 for zone in by_zone.values() for t in zone["test"]
    ]
    assert found["Mean baseline"].rmse == pytest.approx(math.sqrt(np.mean(errors)))
    held_out = [r for r in rows if r.split == "test"]
    assert found["Persistence baseline (last price)"].rmse == pytest.approx(rmse(held_out, "target_price", "price_lag_1"))
    assert found["Linear Regression"].cv_rmse > 0 and found["Mean baseline"].cv_rmse is None


@pytest.mark.parametrize("job", [jobs.fit_random_forest, jobs.fit_gradient_boosting, jobs.fit_linear])
def test_models_beat_the_mean(spark, odd_dir, run, job):
    rows = job(spark, odd_dir).collect()
    split = run.split()
    assert len(rows) == split.where("split = 'test'").count()
    mean = split.where("split = 'train'").agg(F.avg(fe.TARGET)).first()[0]
    assert rmse(rows) <= math.sqrt(np.mean([(r.actual - mean) ** 2 for r in rows]))


def test_residuals_and_their_summaries(spark, odd_dir, run):
    rows = jobs.forecast_residuals(spark, odd_dir).collect()
    assert all(r.residual == pytest.approx(r.actual - r.predicted) for r in rows)
    summary = {r.measure: r for r in jobs.forecast_residual_summary(spark, odd_dir).collect()}
    assert summary["residual"]["mean"] == pytest.approx(np.mean([r.residual for r in rows]))
    bins = jobs.residual_histogram(spark, odd_dir).toPandas()
    assert bins.iloc[:, -1].sum() == len(rows) or bins["count"].sum() == len(rows)
    density = jobs.residual_density(spark, odd_dir).toPandas()
    assert np.trapezoid(density["density"], density["residual"]) == pytest.approx(1, abs=0.01)
    importance = jobs.permutation_importance(spark, odd_dir).collect()
    assert sorted(r["rank"] for r in importance) == list(range(1, 18)) and max(r.importance_mean for r in importance) > 0


def test_latest_hour_of_every_zone(spark, odd_dir, run):
    hourly = hourly_etl.hourly(spark, odd_dir).toPandas()
    found = {r.zone: r for r in jobs.forecast_latest_hour(spark, odd_dir).collect()}
    last = hourly.sort_values("timestamp_utc").groupby("zone").tail(1).set_index("zone")
    assert set(found) == set(last.index)
    for zone, row in found.items():
        assert row.timestamp_utc == last.loc[zone, "timestamp_utc"] and row.persistence == last.loc[zone, "electricity_price"]
        assert (row.target_timestamp - row.timestamp_utc).total_seconds() == 3600 and math.isfinite(row.predicted)


def test_missing_features_are_counted(spark, odd_dir):
    hourly = hourly_etl.hourly(spark, odd_dir)
    zone = hourly.groupBy("zone").count().orderBy(F.desc("count")).first()["zone"]
    rows = hourly.where(F.col("zone") == zone)
    t = rows.agg(F.max("timestamp_utc")).first()[0]
    zones = hourly_etl.zones(spark, odd_dir)

    def missing(hours):
        kept = rows.where(~F.expr(f"timestampdiff(HOUR, timestamp_utc, timestamp_ntz'{t}')").isin(hours))
        return fe.latest_features(kept, zones).first()["missing_features"]

    whole = missing([])
    assert missing(list(range(1, 5000))) == 5  # a zone with one hour: three lags, rolling mean and deviation
    if whole == 0:
        assert missing([5]) == 2


@pytest.mark.parametrize("most_sorted", [50_000, 20])
def test_medians_are_exact(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(stats, "MOST_SORTED", most_sorted)
    random = np.random.default_rng(3)
    n = 1001
    columns = {
        "a": random.normal(size=n), "b": random.integers(0, 3, n).astype(float), "c": np.repeat([1.0, 2.0], [500, 501]),
        "d": random.exponential(size=n) * 1e9, "e": np.zeros(n), "f": np.where(np.arange(n) % 3 == 0, np.nan, random.normal(size=n)),
        "g": np.where(np.arange(n) < 1, np.nan, np.repeat([1.0, 2.0], [501, 500])),
    }
    rows = [[None if math.isnan(x) else float(x) for x in row] for row in zip(*columns.values(), strict=True)]
    df = spark.createDataFrame([(*row, None) for row in rows], ", ".join(f"{c} double" for c in [*columns, "h"]))
    found = stats.exact_medians(df, [*columns, "h"])
    assert found == {c: np.nanmedian(x) for c, x in columns.items()} | {"h": None}
