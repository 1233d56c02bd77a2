"""Change a stored hourly table without building it anew.

``refresh`` keeps a table in parts, one for each zone and UTC month::

    <table>/rows/version=<version>/     rows of the parts that a refresh rebuilt
    <table>/state/                      versioned: the version of each part, and an index
                                        that says which input file holds which zones and months

A refresh lists the input files. The parts that new, changed and vanished files hold are
rebuilt from all rows now present; the others stay where they are. Committing the new
state replaces the table at once, so readers see either table whole, and a refresh that
was stopped is simply run again.

``fill_column`` upgrades a table of ``wattshift.plans.storage`` that lacks a column.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift.operators.hourly import classify_candidates
from wattshift.plans import hourly_etl, storage
from wattshift.schemas import HOURLY_COLUMNS, MEASURES
from wattshift.sources.tables import Sources

PART = ["zone", "month"]
FILE = ["feed", "path", "size", "changed_at"]
TOLERANCE = 1e-6

PARTS_SCHEMA = "zone string, month date, hours long, version string"
FILES_SCHEMA = "feed string, path string, size long, changed_at timestamp, zone string, month date"
REPORT_COLUMNS = ["hours_before", "added", "changed", "removed", "hours_after"]


def _month(instant: Column) -> Column:
    return F.trunc(instant.cast("date"), "month")


def _months(feed: str) -> Column:
    """The UTC months that a landed row may have readings of.

    Payloads are searched for the dates in their text. A date may be local, so the
    days beside it count as well.
    """
    if feed == "generation_readings":
        return F.array(_month(F.col("timestamp")))
    dates = F.array_distinct(F.regexp_extract_all("body", F.lit(r'"(\d{4}-\d{2}-\d{2})[T ]'), F.lit(1)))
    days = F.transform(dates, lambda d: d.try_cast("date"))
    around = F.flatten(F.transform(days, lambda d: F.array(_month(F.date_sub(d, 1)), _month(F.date_add(d, 1)))))
    return F.coalesce(F.array_compact(F.array_distinct(around)), F.array().cast("array<date>"))


def _files(src: Sources, feed: str) -> DataFrame:
    """The files of a landed table. Only their row counts are read."""
    meta = F.col("_metadata")
    return (
        src.table(feed)
        .select(
            F.lit(feed).alias("feed"),
            meta["file_path"].alias("path"),
            meta["file_size"].alias("size"),
            meta["file_modification_time"].alias("changed_at"),
        )
        .distinct()
    )


def _index(src: Sources, feed: str, files: DataFrame) -> DataFrame:
    """Zones and months of the given files of a landed table."""
    held = src.table(feed).select("zone", _months(feed).alias("months"), F.col("_metadata")["file_path"].alias("path"))
    held = held.join(files.where(F.col("feed") == feed), "path")
    return held.select(*FILE, "zone", F.explode("months").alias("month")).distinct()


def _all(tables: list[DataFrame]) -> DataFrame:
    together = tables[0]
    for table in tables[1:]:
        together = together.unionByName(table)
    return together


def _state(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    path = storage.current_path(spark, f"{table}/state")
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(f"{path}/{name}")


def read_parts(spark: SparkSession, table: str, parts: DataFrame | None = None) -> DataFrame:
    """Rows of a refreshed table, or of some parts of its current state."""
    parts = _state(spark, table, "parts", PARTS_SCHEMA) if parts is None else parts
    schema = ", ".join(["zone string", "month date", "timestamp_utc timestamp_ntz", *(f"{m} double" for m in MEASURES), "version string"])
    if not storage.exists(spark, f"{table}/rows"):
        return spark.createDataFrame([], schema).select(*HOURLY_COLUMNS)
    rows = spark.read.schema(schema).parquet(f"{table}/rows")
    return rows.join(parts.select(*PART, "version"), [*PART, "version"], "left_semi").select(*HOURLY_COLUMNS)


def _only(src: Sources, parts: DataFrame) -> SimpleNamespace:
    """The landed rows that the given parts are made of."""
    months = parts.groupBy("zone").agg(F.collect_set("month").alias("wanted"))

    def rows(feed: str) -> DataFrame:
        landed = src.table(feed)
        found = landed.withColumn("months", _months(feed)).join(months, "zone")
        return found.where(F.arrays_overlap("months", "wanted")).select(landed.columns)

    return SimpleNamespace(**{feed: rows(feed) for feed in hourly_etl.FEED_TABLES})


def refresh(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Bring the table up to date with the files now in ``data_dir``, and report on it.

    Returns one row for each zone and month with hours before or after: how many there
    were, how many were added, changed (a measure differs by more than ``TOLERANCE``) or
    removed, and how many there are now. Without a change of any file nothing is written.
    A change of this library's code rebuilds every part.
    """
    src = Sources(spark, data_dir)
    current = storage.current_version(spark, f"{table}/state")
    parts = _state(spark, table, "parts", PARTS_SCHEMA)
    known = _state(spark, table, "files", FILES_SCHEMA)
    version = storage.new_version(hourly_etl.CODE_TAG)
    work = f"{table}/work/{version}"
    is_same_code = storage.tag_of(current) == hourly_etl.CODE_TAG
    files = storage.write_once(_all([_files(src, feed) for feed in hourly_etl.FEED_TABLES]), f"{work}/files")
    usable = known if is_same_code else known.limit(0)
    fresh = files.join(usable, FILE, "left_anti")
    gone = known.join(files, FILE, "left_anti") if is_same_code else known
    if not (fresh.isEmpty() and gone.isEmpty()):
        added = storage.write_once(_all([_index(src, feed, fresh) for feed in hourly_etl.FEED_TABLES]), f"{work}/index")
        touched = storage.write_once(added.select(*PART).union(gone.select(*PART)).distinct(), f"{work}/parts")
        hours = hourly_etl.Feeds(spark, data_dir, _only(src, touched)).candidates()
        clean = classify_candidates(hours).where("rule IS NULL").withColumn("month", _month(F.col("timestamp_utc")))
        rows = clean.join(touched, PART, "left_semi").select("month", *HOURLY_COLUMNS)
        rebuilt = storage.write_once(rows, f"{table}/rows/version={version}")
        hourly_etl.validate_hourly(rebuilt)
        now = rebuilt.groupBy(*PART).agg(F.count("*").alias("hours")).withColumn("version", F.lit(version))
        state = f"{table}/state/data/{version}"
        storage.write_once(parts.join(touched, PART, "left_anti").select(now.columns).union(now), f"{state}/parts")
        storage.write_once(known.join(files, FILE, "left_semi").join(added, FILE, "left_anti").union(added), f"{state}/files")
        storage.commit(spark, f"{table}/state", version)
    else:
        touched = parts.select(*PART).limit(0)
    return _report(spark, table, parts, touched)


def _report(spark: SparkSession, table: str, before: DataFrame, touched: DataFrame) -> DataFrame:
    """What a refresh did. Only the rows of touched parts are compared."""
    after = _state(spark, table, "parts", PARTS_SCHEMA)
    keys = ["zone", "timestamp_utc"]

    def rows(parts: DataFrame, name: str) -> DataFrame:
        chosen = read_parts(spark, table, parts.join(touched, PART, "left_semi"))
        return chosen.select(*keys, F.struct(*MEASURES).alias(name))

    old, new = F.col("old"), F.col("new")
    differs = F.greatest(*[F.abs(old[m] - new[m]) for m in MEASURES]) > TOLERANCE
    compared = rows(before, "old").join(rows(after, "new"), keys, "full").groupBy("zone", _month(F.col("timestamp_utc")).alias("month"))
    counts = compared.agg(
        F.count("old").alias("hours_before"),
        F.count_if(old.isNull()).alias("added"),
        F.count_if(differs).alias("changed"),
        F.count_if(new.isNull()).alias("removed"),
        F.count("new").alias("hours_after"),
    )
    none, hours = F.lit(0).cast("long"), F.col("hours")
    same = after.join(touched, PART, "left_anti").select(
        *PART, *[(hours if name.startswith("hours") else none).alias(name) for name in REPORT_COLUMNS]
    )
    return same.union(counts.select(same.columns))


def fill_column(spark: SparkSession, table: str, values: DataFrame) -> DataFrame:
    """Give a stored hourly table the column that ``values`` has besides zone and hour.

    The column is added where it is absent. Only its empty cells are filled, from the
    value of the same zone and hour; all rows and other values stay. Where there is
    nothing to add or fill, no version is written, so a second run changes nothing.
    """
    keys = ["zone", "timestamp_utc"]
    (column,) = (c for c in values.columns if c not in keys)
    stored = storage.read_current(spark, table)
    is_new = column not in stored.columns
    old = stored.withColumn(column, F.lit(None).cast("double")) if is_new else stored
    found = old.join(values.withColumnRenamed(column, "found"), keys, "left")
    if not is_new and found.where(F.col(column).isNull() & F.col("found").isNotNull()).isEmpty():
        return stored
    filled = found.withColumn(column, F.coalesce(column, "found")).select(old.columns)

    def keeps_rows(candidate: DataFrame) -> None:
        if (rows := candidate.count()) != (before := stored.count()):
            raise storage.ValidationError(f"{before} rows became {rows}")

    return storage.replace(spark, table, filled, keeps_rows)
