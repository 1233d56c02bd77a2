"""Incremental hourly generation and carbon tables from streams of landed rows.

Readings may arrive in any order and arbitrarily late, and revisions replace
earlier values, so no watermark can close an hour. Each zone and UTC day is
instead a keyed state (the current readings of that day, about a thousand at
15-minute grain) kept by ``applyInPandasWithState``: a micro-batch updates the
states of the days it touches and re-emits their hours with a new version
number. The append-only file sink and the state store are both
committed with the checkpoint, so a stopped job resumes where it left off
without counting anything twice; the current table is the latest version of
every hour.

The state functions merge with vectorised pandas operations; the renewable
classification, payload validation and parsing are Spark expressions
evaluated before the state step.
"""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattshift import schemas, session
from wattshift.functions.columns import is_renewable
from wattshift.operators.hourly import READINGS_PER_HOUR
from wattshift.plans import hourly_etl, storage
from wattshift.sources import payloads

GENERATION_OUT = (
    "zone string, hour long, total_generation double, renewable_generation double, "
    "renewable_share double, version long"
)
CARBON_OUT = "zone string, hour long, carbon_intensity_gco2_kwh double, complete boolean, version long"
GENERATION_STATE = (
    "ts array<long>, production_type array<string>, pub array<long>, mw array<double>, "
    "renewable array<boolean>, version long"
)
CARBON_STATE = (
    "ts array<long>, fetched array<long>, series_pos array<int>, value_pos array<int>, "
    "value array<double>, version long"
)

FILES_PER_BATCH = 1000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

GENERATION_FIELDS = ["ts", "production_type", "pub", "mw", "renewable"]
CARBON_FIELDS = ["ts", "fetched", "series_pos", "value_pos", "value"]

# The state functions travel to the Python workers by value, so the workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_source(spark: SparkSession, data_dir: str, table: str, schema, max_files: int) -> DataFrame:
    """A landed table read as a stream of its files.

    A table folder is streamed as it is; a table kept as a single file is
    streamed from its parent folder, filtered to that file's name.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output and checkpoint stay here, so that newly landed files alone are read next time."""
    return f"{hourly_etl.job_root(spark, data_dir)}/streams/{name}"


def _merged(state: GroupState, fields: list[str], batches: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, int]:
    """The state's rows followed by the new batch rows, and the state version."""
    frames = []
    version = 0
    if state.exists:
        *arrays, version = state.get
        frames.append(pd.DataFrame({f: list(a) for f, a in zip(fields, arrays)}))
    frames.extend(pdf[fields] for pdf in batches)
    return pd.concat(frames, ignore_index=True), int(version)


def _save(state: GroupState, current: pd.DataFrame, fields: list[str], version: int) -> None:
    state.update(tuple([current[f].tolist() for f in fields] + [version]))


# --------------------------------------------------------------- generation
def merge_generation(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge the readings of one zone and UTC day, then re-emit its hours.

    A reading is (instant, production type); the latest publication wins.
    Each hour sums its production types' mean power over non-null readings.
    """
    zone, _ = key
    rows, version = _merged(state, GENERATION_FIELDS, batches)
    current = (
        rows.sort_values(["ts", "production_type", "pub"], kind="stable")
        .drop_duplicates(["ts", "production_type"], keep="last")
        .reset_index(drop=True)
    )
    current["mw"] = current["mw"].astype("float64")
    version += 1
    _save(state, current, GENERATION_FIELDS, version)
    current["hour"] = current["ts"] // MICROS_PER_HOUR
    grouped = current.groupby(["hour", "production_type"], sort=False)
    means = grouped["mw"].mean()
    renewable = grouped["renewable"].first().astype(bool)
    hour_of = means.index.get_level_values(0)
    total = means.fillna(0.0).groupby(hour_of).sum()
    green = means.where(renewable, 0.0).fillna(0.0).groupby(hour_of).sum()
    share = (green / total).where(total != 0)
    yield pd.DataFrame(
        {
            "zone": zone,
            "hour": total.index.astype("int64"),
            "total_generation": total.to_numpy(dtype="float64"),
            "renewable_generation": green.to_numpy(dtype="float64"),
            "renewable_share": share.to_numpy(dtype="float64"),
            "version": version,
        }
    )


GENERATION_ROWS = (
    "zone string, day long, ts long, production_type string, pub long, mw double, renewable boolean"
)
CARBON_ROWS = "zone string, day long, ts long, fetched long, series_pos int, value_pos int, value double"


def _latest_in_batches(keys: list[str], order: list[str]):
    """A map-side combine for streams: keep the last row per key in each Arrow batch.

    Last-wins is associative, so reducing each input batch before the shuffle
    changes no result, and copies of one reading, however many, cross the
    network at most once per input batch.
    """

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.sort_values(order, kind="stable").drop_duplicates(keys, keep="last")

    return combine


def generation_updates(readings: DataFrame) -> DataFrame:
    """Streaming hour updates from a stream of landed generation readings.

    State is kept per zone and UTC day: a late reading or a revision re-emits
    that day's hours, and no key holds more than one day of one zone.
    """
    kept = readings.where(
        F.col("metric").isNull() | (F.col("metric") == F.lit(payloads.AGGREGATED_METRIC))
    )
    ts = F.unix_micros(F.col("timestamp"))
    rows = kept.select(
        "zone",
        F.floor(ts / MICROS_PER_DAY).cast("long").alias("day"),
        ts.alias("ts"),
        "production_type",
        F.unix_micros("published_at").alias("pub"),
        "mw",
        is_renewable("production_type").alias("renewable"),
    )
    combine = _latest_in_batches(["zone", "ts", "production_type"], ["pub"])
    rows = rows.mapInPandas(combine, GENERATION_ROWS)
    return rows.groupBy("zone", "day").applyInPandasWithState(
        merge_generation, GENERATION_OUT, GENERATION_STATE, "append", GroupStateTimeout.NoTimeout
    )


def _latest(out: DataFrame) -> DataFrame:
    w = Window.partitionBy("zone", "hour").orderBy(F.col("version").desc())
    return out.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "version")


def _hour_ts(c="hour") -> F.Column:
    return F.timestamp_micros(F.col(c) * MICROS_PER_HOUR).cast("timestamp_ntz")


# One running query per checkpoint within this process.
_running = threading.Lock()


def run_to_end(updates: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process everything available now, appending to ``out_dir``; resumable."""
    with _running:
        _run(updates, out_dir, checkpoint)


def _run(updates: DataFrame, out_dir: str, checkpoint: str) -> None:
    q = (
        updates.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_generation(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly generation table from the stream's output."""
    latest = _latest(spark.read.schema(GENERATION_OUT).parquet(out_dir))
    return latest.select(
        "zone",
        _hour_ts().alias("timestamp_utc"),
        "total_generation",
        "renewable_generation",
        "renewable_share",
    )


def stream_hourly_generation(spark: SparkSession, data_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Run the generation stream over the landed readings, then return the table."""
    session.prepare(spark)
    root = _stream_root(spark, data_dir, "generation")
    source = stream_source(spark, data_dir, "generation_readings", schemas.GENERATION_READINGS, max_files)
    run_to_end(generation_updates(source), f"{root}/out", f"{root}/checkpoint")
    return current_generation(spark, f"{root}/out")


# ------------------------------------------------------------------ carbon
def merge_carbon(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge the values of one zone and UTC day, then re-emit its hours.

    The value that arrived last wins per instant: latest fetch, then later
    series, then later position. An hour is complete when exactly four of
    its instants hold a value.
    """
    zone, _ = key
    rows, version = _merged(state, CARBON_FIELDS, batches)
    current = (
        rows.sort_values(["ts", "fetched", "series_pos", "value_pos"], kind="stable")
        .drop_duplicates(["ts"], keep="last")
        .reset_index(drop=True)
    )
    current["value"] = current["value"].astype("float64")
    version += 1
    _save(state, current, CARBON_FIELDS, version)
    current["hour"] = current["ts"] // MICROS_PER_HOUR
    hours = current.groupby("hour").agg(n=("value", "count"), mean=("value", "mean")).reset_index()
    complete = hours["n"] == READINGS_PER_HOUR
    yield pd.DataFrame(
        {
            "zone": zone,
            "hour": hours["hour"].astype("int64"),
            "carbon_intensity_gco2_kwh": hours["mean"].where(complete).astype("float64"),
            "complete": complete,
            "version": version,
        }
    )


def carbon_updates(landed: DataFrame) -> DataFrame:
    """Streaming hour updates from a stream of landed carbon payloads, kept per zone and day."""
    values = payloads.carbon_values(landed)
    ts = F.unix_micros(F.col("timestamp_utc").cast("timestamp"))
    rows = values.select(
        "zone",
        F.floor(ts / MICROS_PER_DAY).cast("long").alias("day"),
        ts.alias("ts"),
        F.unix_micros("fetched_at").alias("fetched"),
        F.col("series_pos").cast("int").alias("series_pos"),
        F.col("value_pos").cast("int").alias("value_pos"),
        "value",
    )
    combine = _latest_in_batches(["zone", "ts"], ["fetched", "series_pos", "value_pos"])
    rows = rows.mapInPandas(combine, CARBON_ROWS)
    return rows.groupBy("zone", "day").applyInPandasWithState(
        merge_carbon, CARBON_OUT, CARBON_STATE, "append", GroupStateTimeout.NoTimeout
    )


def current_carbon(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark.read.schema(CARBON_OUT).parquet(out_dir))
    return latest.where(F.col("complete")).select(
        "zone", _hour_ts().alias("timestamp_utc"), "carbon_intensity_gco2_kwh"
    )


def stream_carbon_hourly(spark: SparkSession, data_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Run the carbon stream (and its rejection log) over the landed payloads."""
    session.prepare(spark)
    root = _stream_root(spark, data_dir, "carbon")

    def source():
        return stream_source(spark, data_dir, "carbon_payloads", schemas.CARBON_PAYLOADS, max_files)

    rejected = payloads.checked_carbon_payloads(source()).where(F.col("reason").isNotNull()).select(
        F.lit("carbon").alias("source"),
        "zone",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.col("request_start").cast("timestamp_ntz").alias("window_start"),
        "reason",
    )
    run_to_end(rejected, f"{root}/rejections", f"{root}/rejections_checkpoint")
    run_to_end(carbon_updates(source()), f"{root}/out", f"{root}/checkpoint")
    return current_carbon(spark, f"{root}/out")


def carbon_stream_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payloads the carbon stream refused so far."""
    root = _stream_root(spark, data_dir, "carbon")
    schema = "source string, zone string, fetched_at timestamp_ntz, window_start timestamp_ntz, reason string"
    return (
        spark.read.schema(schema)
        .parquet(f"{root}/rejections")
        .dropDuplicates(["zone", "fetched_at", "window_start"])
    )
