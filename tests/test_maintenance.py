"""Changes to stored tables: refreshing parts, adding a column, testing the advice."""

import itertools
import shutil

import numpy as np
import pandas as pd
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from wattshift.operators import backtest
from wattshift.operators.hourly import classify_candidates
from wattshift.plans import hourly_etl, jobs, maintenance, storage
from wattshift.schemas import HOURLY_COLUMNS
from wattshift.sources.tables import Sources


def full_build(spark, folder):
    return classify_candidates(hourly_etl.Feeds(spark, folder).candidates()).where("rule IS NULL").select(*HOURLY_COLUMNS)


def test_refresh_rebuilds_only_what_changed(spark, odd_dir, tmp_path):
    landed, table = str(tmp_path / "landed"), str(tmp_path / "table")
    src = Sources(spark, odd_dir)
    late = F.col("delivery_date") >= F.lit("2026-11-10").cast("date")
    zone = src.price_payloads.agg(F.min("zone")).first()[0]
    of_zone = F.col("zone") == zone
    for feed in hourly_etl.FEED_TABLES:
        rows = src.table(feed)
        first = rows.where(~(late & of_zone)) if feed == "price_payloads" else rows
        first.coalesce(2).write.parquet(f"{landed}/{feed}.parquet")

    assert {r.removed for r in jobs.refresh_hourly_table(spark, landed, table).collect()} == {0}
    assert_same_rows(maintenance.read_parts(spark, table), full_build(spark, landed).toPandas())
    version = storage.current_version(spark, f"{table}/state")
    assert sum(r.added + r.changed for r in jobs.refresh_hourly_table(spark, landed, table).collect()) == 0
    assert storage.current_version(spark, f"{table}/state") == version

    before = {(r.zone, r.month): r.version for r in maintenance._state(spark, table, "parts", maintenance.PARTS_SCHEMA).collect()}
    src.price_payloads.where(late & of_zone).coalesce(1).write.mode("append").parquet(f"{landed}/price_payloads.parquet")
    report = jobs.refresh_hourly_table(spark, landed, table).collect()
    assert_same_rows(maintenance.read_parts(spark, table), full_build(spark, landed).toPandas())
    after = {(r.zone, r.month): r.version for r in maintenance._state(spark, table, "parts", maintenance.PARTS_SCHEMA).collect()}
    rebuilt = {part for part, version in after.items() if before.get(part) != version}
    assert rebuilt and {z for z, _ in rebuilt} == {zone} and {m.month for _, m in rebuilt} <= {11, 12}
    assert {(r.zone, r.month) for r in report if r.added} <= rebuilt and sum(r.added for r in report) > 0
    assert all(r.hours_after == r.hours_before + r.added - r.removed for r in report)

    # Made for the test: the landing zone loses all prices, so no hour is left.
    shutil.move(f"{landed}/price_payloads.parquet", f"{landed}/old-prices")
    src.price_payloads.limit(0).write.parquet(f"{landed}/price_payloads.parquet")
    report = jobs.refresh_hourly_table(spark, landed, table).collect()
    assert maintenance.read_parts(spark, table).count() == 0
    assert sum(r.removed for r in report) == sum(r.hours_before for r in report) > 0


def test_upgrade_fills_only_empty_cells(spark, odd_dir, tmp_path):
    table = str(tmp_path / "older")
    hourly = hourly_etl.hourly(spark, odd_dir)
    column = "carbon_intensity_gco2_kwh"
    storage.replace(spark, table, hourly.drop(column))
    upgraded = jobs.upgrade_hourly_table(spark, odd_dir, table)
    assert_same_rows(upgraded, hourly.toPandas())
    version = storage.current_version(spark, table)
    jobs.upgrade_hourly_table(spark, odd_dir, table)
    assert storage.current_version(spark, table) == version
    changed = F.when(F.hour("timestamp_utc") == 3, None).when(F.hour("timestamp_utc") == 4, -1.0).otherwise(F.col(column))
    storage.replace(spark, table, hourly.withColumn(column, changed))
    expected = hourly.withColumn(column, F.when(F.hour("timestamp_utc") == 4, -1.0).otherwise(F.col(column)))
    assert_same_rows(jobs.upgrade_hourly_table(spark, odd_dir, table), expected.toPandas())


def test_later_days_never_change_earlier_advice(spark, odd_dir):
    local = hourly_etl.hourly_local(spark, odd_dir)
    middle = F.lit("2026-10-10").cast("date")
    changed = local.withColumn("electricity_price", F.when(F.col("date_local") > middle, -5.0).otherwise(F.col("electricity_price")))
    whole = backtest.backtest_recommended_window(local).where(F.col("date_local") <= middle)
    assert_same_rows(backtest.backtest_recommended_window(changed).where(F.col("date_local") <= middle), whole.toPandas())
    assert whole.count() > 0


def test_confidence_equals_the_exact_chance(spark):
    # Made up: each day favours other hours.
    rows = []
    for day, hour in enumerate([2, 10, 15], 1):
        for h in range(24):
            price = 1.0 if hour <= h < hour + 4 else 9.0 - day
            rows.append(("z", f"2026-09-0{day} {h:02d}:00:00", f"2026-09-0{day}", h, price, price))
    schema = "zone string, timestamp_utc string, date_local string, hour_local int, electricity_price double, carbon_intensity_gco2_kwh double"
    local = spark.createDataFrame(rows, schema).withColumn("date_local", F.col("date_local").cast("date"))
    ranked = spark.range(21).selectExpr("'z' AS zone", "int(id) AS window_start", "int(id + 1) AS rank", "'x' AS label")
    found = {r.window_start: r.win_share for r in backtest.recommendation_confidence(local, ranked).collect()}
    assert len(found) == 21 and sum(found.values()) == pytest.approx(1)
    expected = np.zeros(24)
    days = [pd.DataFrame([r for r in rows if r[2].endswith(str(day))], columns=local.columns) for day in (1, 2, 3)]
    for drawn in itertools.product(days, repeat=3):
        together = pd.concat(drawn)
        expected[backtest._zone_hours(together).best_start(np.ones(len(together)))] += 1 / 27
    assert np.count_nonzero(expected) > 1
    assert all(found[start] == pytest.approx(expected[start], abs=0.06) for start in found)


def test_best_start_equals_the_ranking_job(spark, odd_dir):
    local = hourly_etl.hourly_local(spark, odd_dir)
    best = {r.zone: r.window_start for r in jobs.rank_windows(spark, odd_dir).where("rank = 1").collect()}
    for zone, start in best.items():
        rows = local.where(F.col("zone") == zone).toPandas()
        assert backtest._zone_hours(rows).best_start(np.ones(len(rows))) == start
