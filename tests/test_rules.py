"""Hand-built cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wattshift import schemas
from wattshift.operators import features as fe
from wattshift.operators import flags as fl
from wattshift.operators import hourly as ho
from wattshift.operators import impact as im
from wattshift.operators import profiles as pr
from wattshift.operators import recommend as rc
from wattshift.sources import payloads

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def ntz(*a):
    return dt.datetime(*a)


# ------------------------------------------------------------------ prices
def test_prices_parse_offsets_and_skip_bad_bodies(spark):
    body = json.dumps(
        {
            "Prices": [
                {"readingDate": "2026-10-01T00:00:00Z", "price": 0.1},
                {"readingDate": "2026-10-01T03:00:00+02:00", "price": 0.2},
                {"readingDate": "2026-10-01T02:00:00+00:00", "price": None},
                {"readingDate": "2026-10-01T03:15:00Z"},
            ]
        }
    )
    rows = [
        ("Z1", dt.date(2026, 10, 1), ts(2026, 9, 30, 12), body),
        ("Z1", dt.date(2026, 10, 1), ts(2026, 9, 30, 12), body),  # identical landing
        ("Z1", dt.date(2026, 10, 1), ts(2026, 10, 2, 12), body),  # fetched again later
        ("Z1", dt.date(2026, 10, 2), ts(2026, 10, 1, 12), None),
        ("Z1", dt.date(2026, 10, 3), ts(2026, 10, 2, 12), "not json"),
        ("Z1", dt.date(2026, 10, 4), ts(2026, 10, 3, 12), '{"Prices": []}'),
    ]
    df = spark.createDataFrame(rows, schemas.PRICE_PAYLOADS)
    out = payloads.ingest_prices(df).collect()
    got = sorted((r.timestamp_utc, r.electricity_price) for r in out)
    one = [(ntz(2026, 10, 1, 0), 0.1), (ntz(2026, 10, 1, 1), 0.2), (ntz(2026, 10, 1, 2), None), (ntz(2026, 10, 1, 3, 15), None)]
    assert got == sorted(one + one, key=lambda x: (x[0], x[1] is None, x[1]))


# ----------------------------------------------------------------- weather
def test_weather_rejects_unequal_arrays_and_keeps_nulls(spark):
    good = {"hourly": {"time": ["2026-10-01T00:00", "2026-10-01T01:00"], "wind_speed_10m": [3.0, None],
                       "shortwave_radiation": [0.0, 5.0]}}
    uneven = {"hourly": {"time": ["2026-10-01T00:00"], "wind_speed_10m": [1.0, 2.0], "shortwave_radiation": [0.0]}}
    missing = {"hourly": {"time": ["2026-10-01T00:00"], "wind_speed_10m": [1.0]}}
    rows = [
        ("Z1", ts(2026, 12, 1), json.dumps(good)),
        ("Z2", ts(2026, 12, 1), json.dumps(uneven)),
        ("Z3", ts(2026, 12, 1), json.dumps(missing)),
        ("Z4", ts(2026, 12, 1), "{oops"),
    ]
    df = spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS)
    out = sorted(tuple(r) for r in payloads.ingest_weather(df).collect())
    assert out == [("Z1", ntz(2026, 10, 1, 0), 3.0, 0.0), ("Z1", ntz(2026, 10, 1, 1), None, 5.0)]
    rej = {(r.zone, r.reason) for r in payloads.weather_rejections(df).collect()}
    assert rej == {("Z2", "array_lengths"), ("Z3", "unparsable"), ("Z4", "unparsable")}


# ------------------------------------------------------------------ carbon
def _footprint(zone="Z1", scope="life-cycle", series=None):
    return {"footprint_type": "carbon", "scope": scope, "zone": zone, "unit": "gCO2/kWh", "coverage": "global",
            "series": series or []}


def _series(values, valid=True, status="complete"):
    return {"valid": valid, "zone_status": status, "values": values}


def _carbon_rows(spark, bodies):
    rows = [("Z1", ts(2026, 10, 1), ts(2026, 10, 8), ts(2026, 10, 8, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.CARBON_PAYLOADS)


def test_carbon_footprint_selection_and_rejection_reasons(spark):
    v = [["2026-10-01T00:00:00Z", "1.0"]]
    bodies = [
        json.dumps([_footprint(scope="direct", series=[_series(v)]), _footprint(series=[_series(v)])]),  # ok
        json.dumps([_footprint(scope="direct", series=[_series(v)])]),  # no_match
        json.dumps([_footprint(series=[_series(v)]), _footprint(series=[_series(v)])]),  # ambiguous
        json.dumps([_footprint(series=[_series(v, valid=False), _series(v, status="partial")])]),  # no_complete_series
        json.dumps([_footprint(series=[_series([])])]),  # empty
        json.dumps([_footprint(series=[_series([["2026-10-01T00:00:00Z", "n/a"]])])]),  # bad_value
        json.dumps([_footprint(series=[_series([["2026-10-01T00:00:00Z", "-3"]])])]),  # negative_value
        json.dumps({"not": "a list"}),  # unparsable
    ]
    df = _carbon_rows(spark, bodies)
    status = {r.fetched_at.hour: r.status for r in payloads.select_carbon_footprint(df).collect()}
    assert status == {0: "ok", 1: "no_match", 2: "ambiguous", 3: "ok", 4: "ok", 5: "ok", 6: "ok", 7: "unparsable"}
    reasons = {r.fetched_at.hour: r.reason for r in payloads.carbon_rejections(df).collect()}
    assert reasons == {1: "no_match", 2: "ambiguous", 3: "no_complete_series", 4: "empty", 5: "bad_value",
                       6: "negative_value", 7: "unparsable"}


def test_carbon_last_value_wins_and_hour_needs_four_values(spark):
    hour0 = [[f"2026-10-01T00:{m:02d}:00Z", "100"] for m in (0, 15, 30, 45)]
    hour1 = [[f"2026-10-01T01:{m:02d}:00Z", "200"] for m in (0, 15, 30)] + [["2026-10-01T01:45:00Z", "NaN"]]
    first = json.dumps([_footprint(series=[_series(hour0 + hour1)])])
    # A later fetch revises one slot of hour 0 and fills the NaN slot of hour 1.
    later = json.dumps([_footprint(series=[_series([["2026-10-01T00:00:00Z", "140"], ["2026-10-01T01:45:00Z", "240"]])])])
    df = _carbon_rows(spark, [first, later])
    hourly = {r.timestamp_utc: r.carbon_intensity_gco2_kwh for r in ho.hourly_carbon_complete(payloads.ingest_carbon(df)).collect()}
    assert hourly == {ntz(2026, 10, 1, 0): pytest.approx(110.0), ntz(2026, 10, 1, 1): pytest.approx(210.0)}
    only_first = _carbon_rows(spark, [first])
    hourly = {r.timestamp_utc for r in ho.hourly_carbon_complete(payloads.ingest_carbon(only_first)).collect()}
    assert hourly == {ntz(2026, 10, 1, 0)}


# -------------------------------------------------------------- generation
def test_generation_mix_means_per_type_then_sums(spark):
    rows = [
        ("Z1", ts(2026, 10, 1, 0, 0), "Hydro Pumped Storage", "Actual Aggregated", 10.0, ts(2026, 10, 1, 2)),
        ("Z1", ts(2026, 10, 1, 0, 15), "Hydro Pumped Storage", "Actual Aggregated", 30.0, ts(2026, 10, 1, 2)),
        ("Z1", ts(2026, 10, 1, 0, 0), "Geothermal", "Actual Aggregated", 60.0, ts(2026, 10, 1, 2)),
        ("Z1", ts(2026, 10, 1, 0, 0), "Geothermal", "Actual Aggregated", 80.0, ts(2026, 10, 1, 5)),  # revision
        ("Z1", ts(2026, 10, 1, 0, 0), "Wind Onshore", "Actual Consumption", 999.0, ts(2026, 10, 1, 2)),
        ("Z1", ts(2026, 10, 1, 1, 0), "Solar", "Actual Aggregated", None, ts(2026, 10, 1, 2)),
    ]
    df = spark.createDataFrame(rows, schemas.GENERATION_READINGS)
    mix = {r.timestamp_utc: r for r in ho.hourly_generation_mix(payloads.ingest_generation(df)).collect()}
    h0 = mix[ntz(2026, 10, 1, 0)]
    assert (h0.total_generation, h0.renewable_generation) == (100.0, 20.0)
    assert h0.renewable_share == pytest.approx(0.2)
    h1 = mix[ntz(2026, 10, 1, 1)]
    assert (h1.total_generation, h1.renewable_generation, h1.renewable_share) == (0.0, 0.0, None)


# -------------------------------------------------------------- thresholds
def _hourly(spark, values, zone="Z1", start=ntz(2026, 10, 1)):
    rows = [
        (zone, start + dt.timedelta(hours=i), p, 0.5, 1.0, 2.0, c, 1.0, 1.0)
        for i, (p, c) in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.HOURLY)


def test_quartile_interpolates_and_flags_are_inclusive(spark):
    h = _hourly(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (10.0, 10.0)])
    t = fl.quartile_thresholds(h).first()
    assert t.cheap_price_threshold == pytest.approx(1.75)
    assert fl.threshold_cross_check(h).where(~F.col("agree")).count() == 0
    ties = _hourly(spark, [(0.1, 5.0)] * 3 + [(0.2, 9.0)])
    flagged = fl.sustainability_flags(ties).collect()
    assert sum(r.is_cheap for r in flagged) == 3


def test_local_calendar_keeps_both_hours_when_clocks_go_back(spark):
    h = _hourly(spark, [(0.1, 1.0)] * 2, start=ntz(2026, 10, 25, 0))
    zones = spark.createDataFrame([("Z1", "x", "Europe/Amsterdam", 0.0, 0.0)], schemas.ZONES)
    rows = fl.local_calendar(h, zones).orderBy("timestamp_utc").collect()
    assert [r.timestamp_local for r in rows] == [ntz(2026, 10, 25, 2), ntz(2026, 10, 25, 2)]
    assert rows[0].weekday_name_local == "Sunday"


# ---------------------------------------------------------------- windows
def _profile(spark, hours):
    rows = [("Z1", h, p, c, 0.5, g) for h, p, c, g in hours]
    return spark.createDataFrame(
        rows,
        "zone string, hour_local int, electricity_price double, carbon_intensity_gco2_kwh double, "
        "renewable_share double, cheap_low_carbon_rate double",
    )


def test_window_candidates_skip_windows_with_a_missing_hour(spark):
    hours = [(h, 1.0, 1.0, 0.0) for h in range(24) if h != 10]
    cands = {r.window_start for r in rc.window_candidates(_profile(spark, hours)).collect()}
    assert cands == set(range(21)) - {7, 8, 9, 10}


def test_balanced_scores_are_null_on_a_flat_range_and_rate_decides(spark):
    hours = [(h, 1.0, 5.0 + h, 0.1 if h != 6 else 0.9) for h in range(24)]
    flat_price = rc.best_window_balanced(rc.window_candidates(_profile(spark, hours))).first()
    assert flat_price.balanced_score is None
    assert flat_price.window_start == 3


def test_pooled_rank_uses_present_hours(spark):
    rows = [("Z1", 12, 0.1, 0.5, 1.0, 1, 1, 1.0), ("Z1", 20, 0.2, 0.5, 1.0, 0, 3, 0.0)]
    rec = spark.createDataFrame(
        rows,
        "zone string, hour_local int, avg_price double, avg_renewable_share double, avg_carbon_intensity double, "
        "cheap_low_carbon_hours long, observed_hours long, cheap_low_carbon_rate double",
    )
    ranked = rc.rank_windows(rec).orderBy("rank").collect()
    assert ranked[0].window_start == 9 and ranked[0].label == "09:00–13:00"
    assert {r.window_start for r in ranked} == set(range(9, 13)) | set(range(17, 21))


# ------------------------------------------------------------ daily trend
def test_daily_trend_keeps_empty_days(spark):
    rows = [("Z1", ntz(2026, 10, 1, 12), dt.date(2026, 10, 1), 1.0), ("Z1", ntz(2026, 10, 3, 12), dt.date(2026, 10, 3), 3.0)]
    hl = spark.createDataFrame(rows, "zone string, timestamp_utc timestamp_ntz, date_local date, electricity_price double")
    out = [(r.daily_mean_price, r.trend_7d) for r in pr.daily_trend(hl).orderBy("date_local").collect()]
    assert out == [(1.0, 1.0), (None, 1.0), (3.0, 2.0)]


# --------------------------------------------------------------- features
def test_lags_never_bridge_a_gap(spark):
    values = [(0.01 * i, 100.0 + i) for i in range(40)]
    h = _hourly(spark, values).where(F.col("timestamp_utc") != F.lit(ntz(2026, 10, 1, 5)))
    zones = spark.createDataFrame([("Z1", "x", "UTC", 0.0, 0.0)], schemas.ZONES)
    feats = fe.feature_table(h, zones).orderBy("timestamp_utc").collect()
    # A row at t needs hours t - 23 .. t and t + 1; hour 5 is missing, so t runs 29 .. 38.
    assert [r.timestamp_utc.hour + 24 * (r.timestamp_utc.day - 1) for r in feats] == list(range(29, 39))
    first = feats[0]
    assert first.price_lag_1 == pytest.approx(0.29)
    assert first.price_lag_24 == pytest.approx(0.06)
    assert first.target_price == pytest.approx(0.30)
    assert first.price_rolling_mean_24 == pytest.approx(sum(0.01 * i for i in range(6, 30)) / 24)


def test_expanding_folds_match_the_documented_example(spark):
    rows = [("Z1", ntz(2026, 10, 1) + dt.timedelta(hours=i), i + 1, "train", 0.0, 0.0) for i in range(23)]
    split = spark.createDataFrame(
        rows, "zone string, timestamp_utc timestamp_ntz, position long, split string, target_price double, price_lag_1 double"
    )
    folds = fe.expanding_cv_folds(split).orderBy("fold").collect()
    assert [(r.train_rows, r.test_rows) for r in folds] == [(7, 4), (11, 4), (15, 4), (19, 4)]
    assert folds[0].test_first == ntz(2026, 10, 1, 7)


# ------------------------------------------------------------------ tasks
def test_task_lookup_defaults_and_fall_back_hour(spark):
    fl_rows = [
        ("Z1", ntz(2026, 10, 24, 22), dt.date(2026, 10, 25), 0, 0.1, 100.0),
        ("Z1", ntz(2026, 10, 25, 0), dt.date(2026, 10, 25), 2, 0.2, 200.0),
        ("Z1", ntz(2026, 10, 25, 1), dt.date(2026, 10, 25), 2, 0.3, 300.0),
        ("Z1", ntz(2026, 10, 25, 6), dt.date(2026, 10, 25), 7, 0.4, 400.0),
        ("Z1", ntz(2026, 10, 26, 13), dt.date(2026, 10, 26), 14, 0.5, 500.0),
    ]
    flagged_local = spark.createDataFrame(
        fl_rows,
        "zone string, timestamp_utc timestamp_ntz, date_local date, hour_local int, electricity_price double, "
        "carbon_intensity_gco2_kwh double",
    )
    tasks = spark.createDataFrame(
        [
            (1, 9, "Z1", dt.date(2026, 10, 25), 2, "Dishwasher", None, ts(2026, 10, 1)),
            (2, 9, "Z1", dt.date(2026, 10, 25), None, None, 1.0, ts(2026, 10, 1)),
            (3, 9, "Z1", dt.date(2026, 10, 26), None, None, 1.0, ts(2026, 10, 1)),
            (5, 9, "Z1", dt.date(2026, 10, 26), -1, None, 1.0, ts(2026, 10, 1)),
            (6, 9, "Z1", dt.date(2026, 10, 26), 0, None, 1.0, ts(2026, 10, 1)),
            (4, 9, "Z1", dt.date(2026, 10, 26), 24, None, 1.0, ts(2026, 10, 1)),
            (4, 9, "Z1", dt.date(2026, 10, 26), 24, None, 1.0, ts(2026, 10, 1)),
        ],
        schemas.LOAD_TASKS,
    )
    out = {r.task_id: r for r in im.lookup_task_hours(im.distinct_tasks(tasks), im.hour_lookup(flagged_local)).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].timestamp_utc == ntz(2026, 10, 25, 0)
    # Date 2026-10-25 has hours 0, 2, 7 (no 14): position 3 // 2 = 1 gives hour 2.
    assert out[2].hour_local == 2
    assert out[3].hour_local == 14
