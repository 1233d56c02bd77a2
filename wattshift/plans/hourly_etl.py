"""The hourly ETL job and the shared inputs of every analysis.

``build_clean_hourly`` runs the whole chain, landed payloads → raw feeds →
hourly resampling → four-way join → validation, and publishes the validated
hourly table H with all-or-nothing replacement. Every analysis then reads the
published table (``hourly``), the way a warehouse table is read, instead of
re-parsing the payloads. The table has one fixed place for each input folder; a
changed input makes a new version of it.
"""

from __future__ import annotations

import hashlib
import threading
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift import session
from wattshift.operators import flags as flag_ops
from wattshift.operators import hourly as hourly_ops
from wattshift.operators import quality as quality_ops
from wattshift.plans import storage, views
from wattshift.schemas import HOURLY_COLUMNS, MEASURES
from wattshift.sources import payloads
from wattshift.sources.tables import Sources

FEED_TABLES = ["price_payloads", "weather_payloads", "generation_readings", "carbon_payloads"]
# Inputs whose change invalidates the stored tables derived here.
FINGERPRINTED_TABLES = FEED_TABLES + ["zones"]

_build_lock = threading.Lock()


class Feeds:
    """Raw feeds of one input folder, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str, src: Sources | None = None):
        self.spark = session.prepare(spark)
        self.data_dir = data_dir
        self.src = src or Sources(spark, data_dir)

    def prices(self) -> DataFrame:
        return payloads.ingest_prices(self.src.price_payloads)

    def weather(self) -> DataFrame:
        return payloads.ingest_weather(self.src.weather_payloads)

    def generation(self) -> DataFrame:
        return payloads.ingest_generation(self.src.generation_readings)

    def carbon(self) -> DataFrame:
        return payloads.ingest_carbon(self.src.carbon_payloads)

    def generation_mix(self) -> DataFrame:
        return hourly_ops.hourly_generation_mix(payloads.current_generation(self.src.generation_readings))

    def carbon_hourly(self) -> DataFrame:
        values = payloads.carbon_values(self.src.carbon_payloads)
        return hourly_ops.hourly_carbon_complete(payloads.last_value_per_instant(values))

    def candidates(self) -> DataFrame:
        return hourly_ops.candidate_hours(
            self.prices(), self.generation_mix(), self.weather(), self.carbon_hourly()
        )


def _input_paths(data_dir: str) -> list[str]:
    base = data_dir.rstrip("/")
    return [f"{base}/{t}.parquet" for t in FINGERPRINTED_TABLES]


def _code_tag() -> str:
    """A digest of this package's source, so changed logic never reuses old tables."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(path.read_bytes())
    return digest.hexdigest()


CODE_TAG = _code_tag()


def job_root(spark: SparkSession, data_dir: str) -> str:
    """The one folder of everything stored for an input folder."""
    return session.workspace(spark, data_dir, "hourly")


def inputs_tag(spark: SparkSession, data_dir: str) -> str:
    """Changes with any input file and with this package's source."""
    found = storage.fingerprint(spark, _input_paths(data_dir)) + CODE_TAG
    return hashlib.sha1(found.encode()).hexdigest()[:16]


def hourly_table_path(spark: SparkSession, data_dir: str) -> str:
    """Location of the stored hourly table of an input folder."""
    return f"{job_root(spark, data_dir)}/hourly_data"


def validate_hourly(df: DataFrame) -> None:
    """Refuse a candidate that breaks any table rule; raises ``ValidationError``."""
    bad = hourly_ops.constraint_violations(df).where(
        (F.col("rows_with_null") > 0)
        | (F.col("duplicate_key_rows") > 0)
        | (F.col("share_out_of_range") > 0)
        | (F.col("negative_carbon") > 0)
        | (F.col("negative_renewable") > 0)
        | (F.col("nonpositive_total") > 0)
    )
    offenders = bad.limit(5).collect()
    if offenders:
        raise storage.ValidationError(f"hourly candidate breaks table rules: {offenders}")


def build_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly ETL and publish H; returns the published table.

    Steps: classify every candidate row of the four-way join by the first
    rule it breaks and write that once (one pass over the payloads); then
    publish the clean rows as a new table version, validated before commit,
    and keep the quarantined rows with their rule, and the counts of null
    patterns among all candidates, beside it. A rerun after a stop starts a new
    uncommitted version and ends in the same table. A catalog table that stands
    for it, and with it the views, shows the new version from then on.
    """
    feeds = Feeds(spark, data_dir)
    root = job_root(spark, data_dir)
    version = storage.new_version(inputs_tag(spark, data_dir))
    classified = storage.write_once(
        hourly_ops.classify_candidates(feeds.candidates()), f"{root}/candidates/{version}"
    )
    storage.write_once(
        classified.where(F.col("rule").isNotNull() & (F.col("rule") != "null_measure")),
        f"{root}/quarantine/{version}",
    )
    storage.write_once(quality_ops.null_patterns(classified), f"{root}/null_patterns/{version}")
    clean = classified.where(F.col("rule").isNull()).select(*HOURLY_COLUMNS)
    published = storage.replace(spark, f"{root}/hourly_data", clean, validate_hourly, version)
    views.follow(spark, f"{root}/hourly_data")
    return published


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published hourly table H, built on first use and after a change of an input."""
    session.prepare(spark)
    table = hourly_table_path(spark, data_dir)
    with _build_lock:
        version = storage.current_version(spark, table)
        if version is not None and storage.tag_of(version) == inputs_tag(spark, data_dir):
            current = spark.read.parquet(f"{table}/data/{version}")
        else:
            current = build_clean_hourly(spark, data_dir)
    return current.select(*HOURLY_COLUMNS)


def _latest_side_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """The side table ``name`` written by the build that made the current version."""
    root = job_root(spark, data_dir)
    path = f"{root}/{name}/{storage.current_version(spark, f'{root}/hourly_data')}"
    return spark.read.parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined candidate rows of the current build, with their rule."""
    schema = ", ".join(["zone string", "timestamp_utc timestamp_ntz"] + [f"{m} double" for m in MEASURES] + ["rule string"])
    return _latest_side_table(spark, data_dir, "quarantine", schema)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, how many candidate rows of the current build had which columns null."""
    return _latest_side_table(spark, data_dir, "null_patterns", "zone string, pattern bigint, rows bigint")


def null_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, candidate rows the current build dropped for a null measure."""
    dropped = null_patterns(spark, data_dir).where("pattern > 0")
    return dropped.groupBy("zone").agg(F.sum("rows").alias("rows_dropped_for_nulls"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).zones


def flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """F: H with the sustainability flags of its zone."""
    return flag_ops.sustainability_flags(hourly(spark, data_dir))


def flagged_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """F with the local calendar of each zone."""
    return flag_ops.local_calendar(flagged(spark, data_dir), zones(spark, data_dir))


def hourly_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """H with the local calendar of each zone."""
    return flag_ops.local_calendar(hourly(spark, data_dir), zones(spark, data_dir))


__all__ = [
    "Feeds",
    "build_clean_hourly",
    "flagged",
    "flagged_local",
    "hourly",
    "hourly_local",
    "hourly_table_path",
    "inputs_tag",
    "job_root",
    "null_drops",
    "null_patterns",
    "quarantine",
    "validate_hourly",
    "zones",
]
