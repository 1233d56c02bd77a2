"""Histograms, random numbering, and what households are told about their tasks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wattshift.operators import impact as im
from wattshift.operators.profiles import equal_width_histogram
from wattshift.plans import jobs
from wattshift.plans.forecasting import in_random_order
from wattshift.sources import payloads


def test_histogram_counts_agree_with_its_edges(spark):
    chosen = random.Random(4)
    values = [("A", round(chosen.uniform(-0.2, 0.6), 2)) for _ in range(3000)] + [("B", 1.5)] * 3
    rows = equal_width_histogram(spark.createDataFrame(values, "zone string, value double"), ["zone"], F.lit(40)).collect()
    assert len(rows) == 41
    for row in rows:
        last = row.bin == 40 or row.zone == "B"
        inside = [v for z, v in values if z == row.zone and row.bin_start <= v and (v < row.bin_end or last)]
        assert len(inside) == row.rows
    assert sum(row.rows for row in rows) == len(values)


def test_random_order_numbers_every_row_once(spark):
    rows = spark.range(500).select(F.lit("Z").alias("zone"), F.col("id").alias("timestamp_utc"))
    numbered, n = in_random_order(rows, 3)
    places = {r.timestamp_utc: r.place for r in numbered.collect()}
    assert n == 500 and sorted(places.values()) == list(range(500))
    assert sum(abs(place - at) > 50 for at, place in places.items()) > 300


def test_carbon_list_may_follow_white_space(spark):
    row = ("Z", dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 8), dt.datetime(2026, 10, 9), "\n\t []")
    schema = "zone string, request_start timestamp, request_end timestamp, fetched_at timestamp, body string"
    checked = payloads.checked_carbon_payloads(spark.createDataFrame([row], schema)).first()
    assert checked.reason == "no_match"


def _priced(spark):
    rows = [
        (1, "Z", dt.date(2026, 10, 5), 9, 2.0, "both", 12, 0.015, 0.2, "good"),
        (2, "Z", dt.date(2026, 10, 5), 12, 1.0, "neither", 12, -1.25, 1e-12, "mixed"),
        (3, "Z", dt.date(2026, 10, 5), 9, 4.0, "one", 12, 0.0, -0.5, "wait"),
    ]
    return spark.createDataFrame(
        rows,
        "task_id long, zone string, date_local date, hour_local int, kwh double, verdict string, window_start int, "
        "cost_saving double, carbon_saving_kg double, status string",
    )


def test_load_curve_moves_only_tasks_that_gain_both(spark):
    curve = {r.hour_local: r for r in im.shifted_load_curve(_priced(spark)).collect()}
    assert sorted(curve) == list(range(24))
    assert (curve[9].current_kwh, curve[9].shifted_kwh) == (6.0, 4.0)
    assert [curve[h].shifted_kwh for h in (12, 13, 14, 15, 16)] == [1.5, 0.5, 0.5, 0.5, 0.0]
    assert {h for h in curve if curve[h].in_window} == {12, 13, 14, 15}


def test_advice_words(spark):
    advice = {r.task_id: tuple(r)[1:] for r in im.task_advice(_priced(spark)).collect()}
    assert advice[1] == (
        "05 October 2026", "09:00", "Good time to use electricity", "12:00–16:00",
        "€0.02 estimated saving", "0.20 kg lower associated carbon",
    )
    assert advice[2][4:] == ("€1.25 higher estimated cost", "No associated carbon difference")
    assert advice[3][2:] == (
        "Better to wait if possible", "12:00–16:00", "No estimated cost difference", "0.50 kg higher associated carbon",
    )


def test_every_priced_task_gets_advice_and_counts_in_the_curve(spark, odd_dir):
    savings = jobs.task_shift_savings(spark, odd_dir)
    assert jobs.task_advice(spark, odd_dir).count() == savings.count()
    total = savings.agg(F.sum("kwh")).first()[0]
    curve = jobs.shifted_load_curve(spark, odd_dir).agg(F.sum("current_kwh"), F.sum("shifted_kwh")).first()
    assert abs(curve[0] - total) < 1e-6 and abs(curve[1] - total) < 1e-6
