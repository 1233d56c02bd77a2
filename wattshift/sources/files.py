"""File sinks and scans: raw feed CSVs and the BI extract.

Raw feeds land as header CSV folders with offset-carrying timestamps, the
layout other tools exchange; the BI extract is a header CSV folder in a fixed
column order. Scans parse strictly: an unparsable timestamp or number fails
the job instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Instants in files: ISO-8601 with a numeric UTC offset, e.g. 2026-09-01T00:00:00+00:00.
CSV_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"

EXTRACT_COLUMNS = [
    ("zone", "string"),
    ("timestamp_utc", "timestamp_ntz"),
    ("timestamp_local", "timestamp_ntz"),
    ("date_local", "date"),
    ("hour_local", "int"),
    ("weekday_name_local", "string"),
    ("electricity_price", "double"),
    ("renewable_share", "double"),
    ("renewable_generation", "double"),
    ("total_generation", "double"),
    ("carbon_intensity_gco2_kwh", "double"),
    ("wind_speed", "double"),
    ("solar_radiation", "double"),
    ("is_cheap", "int"),
    ("is_low_carbon", "int"),
    ("is_cheap_and_low_carbon", "int"),
    ("is_clean", "int"),
    ("is_cheap_and_clean", "int"),
    ("is_negative_price", "int"),
]

EXTRACT_REQUIRED = [
    "timestamp_utc",
    "timestamp_local",
    "date_local",
    "hour_local",
    "electricity_price",
    "renewable_share",
    "carbon_intensity_gco2_kwh",
    "is_cheap",
    "is_low_carbon",
    "is_cheap_and_low_carbon",
]


class MissingColumnsError(ValueError):
    """An extract lacks required columns."""


def _instant_text(c: str) -> Column:
    """A UTC wall-clock value written as an instant with its offset."""
    return F.date_format(F.col(c).cast("timestamp"), CSV_INSTANT_FORMAT)


def write_feed_csv(feed: DataFrame, path: str, time_column: str = "timestamp_utc") -> None:
    """Land one raw feed as a header CSV folder, replacing the previous one."""
    out = feed.withColumn(time_column, _instant_text(time_column))
    out.write.mode("overwrite").option("header", True).csv(path)


def generation_wide(generation: DataFrame, hourly: bool = False) -> DataFrame:
    """Generation pivoted wide: one mean-power column per production type.

    At the readings' own grain by default, or per UTC hour (mean of the
    non-null readings). The type list is whatever the data holds; a type a
    zone lacks is an empty cell.
    """
    g = generation
    if hourly:
        g = g.withColumn("timestamp_utc", F.date_trunc("hour", F.col("timestamp_utc")).cast("timestamp_ntz"))
    types = sorted(r[0] for r in g.select("production_type").distinct().collect())
    return g.groupBy("zone", "timestamp_utc").pivot("production_type", types).agg(F.avg("mw"))


def _strict_instant(text: Column, what: str) -> Column:
    parsed = F.try_to_timestamp(text, F.lit(CSV_INSTANT_FORMAT))
    shown = F.coalesce(text, F.lit("(empty)"))
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparsable timestamp in {what}: "), shown))).otherwise(
        parsed.cast("timestamp_ntz")
    )


def _strict_double(text: Column, what: str) -> Column:
    parsed = text.try_cast("double")
    bad = text.isNotNull() & (F.trim(text) != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"non-numeric value in {what}: "), text))).otherwise(parsed)


def scan_feed_csv(spark: SparkSession, path: str, feed: str, time_column: str = "timestamp_utc") -> DataFrame:
    """One raw feed CSV folder as long rows (feed, zone, timestamp_utc, measure, value).

    Every non-empty measure cell gives a row; the measure is its column name.
    """
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    measures = [c for c in raw.columns if c not in ("zone", time_column)]
    typed = raw.select(
        "zone",
        _strict_instant(F.col(time_column), path).alias("timestamp_utc"),
        *[_strict_double(F.col(f"`{m}`"), path).alias(m) for m in measures],
    )
    long = typed.unpivot(["zone", "timestamp_utc"], measures, "measure", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.lit(feed).alias("feed"), "zone", "timestamp_utc", "measure", "value"
    )


def scan_raw_csv(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """All raw feed folders ``{feed: path}`` as one long, typed table."""
    out = None
    for feed, path in folders.items():
        part = scan_feed_csv(spark, path, feed)
        out = part if out is None else out.unionByName(part)
    return out


def bi_extract(flagged_local: DataFrame) -> DataFrame:
    """The extract's rows in the fixed column order."""
    return flagged_local.select(*[F.col(c).cast(t).alias(c) for c, t in EXTRACT_COLUMNS])


def publish_bi_extract(flagged_local: DataFrame, path: str) -> None:
    """Write the BI extract as a header CSV folder, replacing the previous one.

    Timestamps are written as zone-less wall-clock text.
    """
    out = bi_extract(flagged_local)
    for c, t in EXTRACT_COLUMNS:
        if t == "timestamp_ntz":
            out = out.withColumn(c, F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
    out.write.mode("overwrite").option("header", True).csv(path)


def load_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back: require the core columns, type them, order by local time.

    Raises ``MissingColumnsError`` naming every missing required column in
    ascending order.
    """
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    missing = sorted(set(EXTRACT_REQUIRED) - set(raw.columns))
    if missing:
        raise MissingColumnsError(f"extract is missing required columns: {', '.join(missing)}")
    cols = []
    for c, t in EXTRACT_COLUMNS:
        if c not in raw.columns:
            cols.append(F.lit(None).cast(t).alias(c))
        elif t == "timestamp_ntz":
            cols.append(F.to_timestamp_ntz(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return raw.select(*cols).orderBy("zone", "timestamp_local", "timestamp_utc")


# Reference SQL (DuckDB) over the steps of ``wattshift/plans/hourly_table_ctes.sql``
# and ``wattshift.operators.flags.FLAGGED_CTES``.
BI_EXTRACT_SQL = """
SELECT zone, timestamp_utc, timestamp_local, date_local, hour_local, weekday_name_local, electricity_price,
       renewable_share, renewable_generation, total_generation, carbon_intensity_gco2_kwh, wind_speed,
       solar_radiation, is_cheap, is_low_carbon, is_cheap_and_low_carbon, is_clean, is_cheap_and_clean,
       is_negative_price
FROM fl"""

SCAN_RAW_CSV_SQL = """
SELECT 'prices' AS feed, zone, timestamp_utc, 'electricity_price' AS measure, electricity_price AS value
FROM prices WHERE electricity_price IS NOT NULL
UNION ALL SELECT 'weather', zone, timestamp_utc, 'wind_speed', wind_speed FROM weather WHERE wind_speed IS NOT NULL
UNION ALL SELECT 'weather', zone, timestamp_utc, 'solar_radiation', solar_radiation FROM weather WHERE solar_radiation IS NOT NULL
UNION ALL SELECT 'carbon', zone, timestamp_utc, 'carbon_intensity_gco2_kwh', carbon_intensity_gco2_kwh
FROM carbon WHERE carbon_intensity_gco2_kwh IS NOT NULL
UNION ALL SELECT 'generation', zone, timestamp_utc, production_type, mw FROM generation WHERE mw IS NOT NULL"""
