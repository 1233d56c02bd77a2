"""Sinks, scans, atomic replacement, streams and models.

Rows built here are made up for the tests.
"""

import os
import tempfile

import numpy as np
import pytest
from compare import assert_same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattshift.models import forecast as fc
from wattshift.operators import features as fe
from wattshift.plans import jobs, hourly_etl, storage
from wattshift.sources import files
from wattshift.streaming import streams


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="wattshift-test-"), name)


def test_raw_csv_round_trip_is_lossless(spark, odd_dir):
    folder = _fresh("raw")
    prices = hourly_etl.Feeds(spark, odd_dir).prices()
    files.write_feed_csv(prices, f"{folder}/prices")
    back = files.scan_raw_csv(spark, {"prices": f"{folder}/prices"})
    expected = prices.where(F.col("electricity_price").isNotNull()).select(
        F.lit("prices").alias("feed"), "zone", "timestamp_utc", F.lit("electricity_price").alias("measure"),
        F.col("electricity_price").alias("value"),
    ).toPandas()
    assert_same_rows(back, expected)


def test_scan_fails_on_unparsable_timestamp(spark):
    folder = _fresh("bad")
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write("zone,timestamp_utc,electricity_price\nZ1,2026-10-01T00:00:00+00:00,0.1\nZ1,yesterday,0.2\n")
    with pytest.raises(Exception, match="unparsable timestamp"):
        files.scan_raw_csv(spark, {"prices": folder}).collect()


def test_scan_fails_on_empty_timestamp(spark):
    folder = _fresh("bad")
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write("zone,timestamp_utc,electricity_price\nZ1,,0.1\n")
    with pytest.raises(Exception, match="unparsable timestamp"):
        files.scan_raw_csv(spark, {"prices": folder}).collect()


def test_last_commit_wins_whichever_version_was_started_first(spark):
    table = _fresh("numbers")
    early, late = storage.new_version(), storage.new_version()
    for version, value in ((late, 2), (early, 1)):
        storage.replace(spark, table, spark.range(value), version=version)
    assert storage.current_version(spark, table) == early
    assert storage.read_current(spark, table).count() == 1


def test_a_rewritten_file_in_a_subfolder_is_noticed(spark):
    folder = _fresh("input")
    os.makedirs(f"{folder}/day=1")
    path = f"{folder}/day=1/part-0"
    with open(path, "w") as fh:
        fh.write("a")
    before = storage.fingerprint(spark, [folder])
    assert storage.fingerprint(spark, [folder]) == before
    os.utime(path, (1, 1))
    assert storage.fingerprint(spark, [folder]) != before


def test_a_table_made_elsewhere_is_not_replaced(spark):
    from wattshift.plans import views

    table = _fresh("stored")
    storage.replace(spark, table, spark.range(3))
    spark.sql(f"CREATE TABLE made_elsewhere USING parquet LOCATION '{_fresh('own')}' AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="did not make"):
        views.register_table(spark, table, "made_elsewhere")
    assert spark.table("made_elsewhere").count() == 1


def test_catalog_table_shows_a_new_version(spark):
    from wattshift.plans import views

    table = _fresh("stored")
    storage.replace(spark, table, spark.range(3))
    views.register_table(spark, table, "followed")
    assert spark.table("followed").count() == 3
    storage.replace(spark, table, spark.range(5))
    views.follow(spark, table, "followed")
    assert spark.table("followed").count() == 5


def test_stream_reads_only_newly_landed_files(spark, odd_dir):
    folder = _fresh("landed")
    readings = spark.read.parquet(f"{odd_dir}/generation_readings.parquet")
    zones = [row[0] for row in readings.select("zone").distinct().orderBy("zone").limit(2).collect()]
    for zone in zones:
        readings.where(F.col("zone") == zone).coalesce(1).write.mode("append").parquet(f"{folder}/generation_readings.parquet")
        streamed = streams.stream_hourly_generation(spark, folder)
        assert_same_rows(streamed, jobs.hourly_generation_mix(spark, folder).toPandas(), abs_=1e-6)
    written = spark.read.parquet(f"{streams._stream_root(spark, folder, 'generation')}/out")
    assert written.agg(F.max("version")).first()[0] == 1


def test_load_extract_names_missing_columns(spark, odd_dir):
    folder = _fresh("extract")
    extract = files.bi_extract(hourly_etl.flagged_local(spark, odd_dir)).drop("hour_local", "date_local")
    extract.write.option("header", True).csv(folder)
    with pytest.raises(files.MissingColumnsError, match="date_local, hour_local"):
        files.load_extract(spark, folder)


def test_extract_round_trip(spark, odd_dir):
    back = jobs.load_extract(spark, odd_dir)
    assert_same_rows(back, files.bi_extract(hourly_etl.flagged_local(spark, odd_dir)).toPandas())


def test_replacement_is_all_or_nothing(spark, odd_dir):
    table = _fresh("hourly")
    h = hourly_etl.hourly(spark, odd_dir)
    storage.replace(spark, table, h.limit(10))
    before = storage.current_version(spark, table)
    bad = h.unionByName(h.limit(1))
    with pytest.raises(storage.ValidationError):
        jobs.reload_hourly_table(spark, table, bad)
    assert storage.current_version(spark, table) == before
    assert storage.read_current(spark, table).count() == 10
    jobs.reload_hourly_table(spark, table, h)
    assert_same_rows(storage.read_current(spark, table), h.toPandas())


def test_generation_stream_equals_batch_and_resumes(spark, odd_dir):
    batch = jobs.hourly_generation_mix(spark, odd_dir)
    first = streams.stream_hourly_generation(spark, odd_dir)
    assert_same_rows(first, batch.toPandas(), rel=1e-9, abs_=1e-6)
    again = streams.stream_hourly_generation(spark, odd_dir)
    assert again.count() == first.count()


def test_carbon_stream_equals_batch(spark, odd_dir):
    batch = jobs.hourly_carbon_complete(spark, odd_dir)
    out = streams.stream_carbon_hourly(spark, odd_dir)
    assert_same_rows(out, batch.toPandas(), rel=1e-9, abs_=1e-6)


def test_linear_model_equals_least_squares(spark, odd_dir):
    split = fe.chronological_split(fe.feature_table(hourly_etl.hourly(spark, odd_dir), hourly_etl.zones(spark, odd_dir)))
    sets = fc.TrainingSets(split, fc.Scaling.read(fe.feature_scaling(split.where("split = 'train'"))))
    train = sets.of("train")
    model = fc.linear_model().fit(train)
    rows = train.select("features", "label").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    design = np.hstack([np.ones((len(x), 1)), x])
    keep = np.linalg.matrix_rank(design) == design.shape[1]
    if keep:
        coef, *_ = np.linalg.lstsq(design, y, rcond=None)
        test = sets.of("test")
        pred = np.array([r.prediction for r in model.transform(test).select("features", "prediction").collect()])
        xt = np.array([r.features.toArray() for r in test.select("features").collect()])
        ref = np.hstack([np.ones((len(xt), 1)), xt]) @ coef
        assert np.allclose(pred, ref, rtol=1e-6, atol=1e-8)


def test_boosting_beats_the_mean_on_a_planted_signal(spark):
    rng = np.random.default_rng(7)
    # Made-up feature rows: the target is a noisy function of two features.
    n = 400
    data = []
    for i in range(n):
        row = {f: float(rng.normal()) for f in fe.FEATURES}
        row[fe.TARGET] = 2 * row["price_lag_1"] - row["wind_speed"] + 0.1 * float(rng.normal())
        data.append(row)
    df = spark.createDataFrame(data)
    scaling = fc.Scaling.read(fe.feature_scaling(df))
    assembled = fc.assemble(df, scaling)
    train, test = assembled.limit(300), assembled.subtract(assembled.limit(300))
    model = fc.boosting_model(20, 0.1, 3).fit(train)
    rmse = fc.score(model.transform(test))["rmse"]
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2)))).first()[0]
    assert rmse < base


def test_views_register_repeatably_and_columns_are_added_once(spark, odd_dir):
    from wattshift.plans import views

    first = [tuple(r) for r in jobs.register_views(spark, odd_dir).collect()]
    again = [tuple(r) for r in jobs.register_views(spark, odd_dir).collect()]
    assert first == again
    assert first == [("hourly_data", "table"), ("vw_analysis_thresholds", "view"), ("vw_daily_summary_utc", "view"),
                     ("vw_hourly_dashboard", "view"), ("vw_hourly_summary_utc", "view")]
    assert spark.table("vw_hourly_dashboard").count() == hourly_etl.hourly(spark, odd_dir).count()
    assert views.ensure_column(spark, "hourly_data", "demand_mw") is True
    assert views.ensure_column(spark, "hourly_data", "demand_mw") is False
    assert spark.table("hourly_data").where(F.col("demand_mw").isNotNull()).count() == 0


def test_generation_wide_hourly_holds_type_means(spark, odd_dir):
    from wattshift.sources import payloads

    wide = jobs.generation_wide_hourly(spark, odd_dir)
    types = [c for c in wide.columns if c not in ("zone", "timestamp_utc")]
    assert types == sorted(types) and len(types) >= 7
    long = wide.unpivot(["zone", "timestamp_utc"], types, "production_type", "mw").where(F.col("mw").isNotNull())
    readings = payloads.ingest_generation(
        jobs._src(spark, odd_dir).generation_readings
    ).withColumn("timestamp_utc", F.date_trunc("hour", "timestamp_utc").cast("timestamp_ntz"))
    expected = readings.groupBy("zone", "timestamp_utc", "production_type").agg(F.avg("mw").alias("mw")).where(
        F.col("mw").isNotNull()
    )
    assert_same_rows(long, expected.toPandas())


def test_each_priced_task_occurs_once(spark, odd_dir):
    priced = jobs.task_shift_savings(spark, odd_dir)
    assert priced.groupBy("task_id").count().where(F.col("count") > 1).count() == 0
    rejected = jobs.rejected_tasks(spark, odd_dir)
    assert rejected.where(F.col("kwh").between(0.1, 100)).count() == 0


def test_generation_stream_handles_late_rows_across_batches(spark, odd_dir):
    """Readings arrive newest publication first, four files, one per micro-batch."""
    folder = _fresh("landed")
    readings = spark.read.parquet(f"{odd_dir}/generation_readings.parquet")
    newest_first = Window.orderBy(F.col("published_at").desc())
    cut = readings.select(F.ntile(4).over(newest_first).alias("part"), "*")
    for part in (1, 2, 3, 4):
        cut.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{folder}/generation_readings.parquet"
        )
    streamed = streams.stream_hourly_generation(spark, folder, max_files=1)
    batch = jobs.hourly_generation_mix(spark, folder)
    assert_same_rows(streamed, batch.toPandas(), abs_=1e-6)
    again = streams.stream_hourly_generation(spark, folder, max_files=1)
    assert_same_rows(again, batch.toPandas(), abs_=1e-6)


def test_carbon_stream_handles_refetches_across_batches(spark, odd_dir):
    """Payloads arrive latest fetch first, three files, one per micro-batch."""
    folder = _fresh("landed")
    landed = spark.read.parquet(f"{odd_dir}/carbon_payloads.parquet")
    newest_first = Window.orderBy(F.col("fetched_at").desc())
    cut = landed.select(F.ntile(3).over(newest_first).alias("part"), "*")
    for part in (1, 2, 3):
        cut.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{folder}/carbon_payloads.parquet"
        )
    streamed = streams.stream_carbon_hourly(spark, folder, max_files=1)
    batch = jobs.hourly_carbon_complete(spark, folder)
    assert_same_rows(streamed, batch.toPandas(), abs_=1e-6)
