"""The stored hourly table and the four SQL views over it.

``register_views`` is repeatable: the table entry is re-pointed at the
current committed version and every view is created or replaced. The views
are Spark SQL over the stored table, so readers of a view always see the
published rows, never a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift.plans import storage

HOURLY_TABLE = "hourly_data"
STORED_TABLE = "wattshift.stored_table"  # property with the folder that the catalog table shows

THRESHOLDS_VIEW_SQL = f"""
CREATE OR REPLACE TEMP VIEW vw_analysis_thresholds AS
SELECT zone,
       percentile(electricity_price, 0.25) AS cheap_price_threshold,
       percentile(carbon_intensity_gco2_kwh, 0.25) AS low_carbon_threshold_gco2_kwh,
       count(*) AS rows
FROM {HOURLY_TABLE}
GROUP BY zone
"""

DASHBOARD_VIEW_SQL = f"""
CREATE OR REPLACE TEMP VIEW vw_hourly_dashboard AS
SELECT h.zone, h.timestamp_utc, h.electricity_price, h.renewable_share, h.renewable_generation,
       h.total_generation, h.carbon_intensity_gco2_kwh, h.wind_speed, h.solar_radiation,
       to_date(h.timestamp_utc) AS date_utc,
       hour(h.timestamp_utc) AS hour_utc,
       dayofweek(h.timestamp_utc) - 1 AS weekday_number_utc,
       date_format(h.timestamp_utc, 'EEEE') AS weekday_name_utc,
       CAST(h.electricity_price <= t.cheap_price_threshold AS INT) AS is_cheap,
       CAST(h.carbon_intensity_gco2_kwh <= t.low_carbon_threshold_gco2_kwh AS INT) AS is_low_carbon,
       CAST(h.electricity_price <= t.cheap_price_threshold
            AND h.carbon_intensity_gco2_kwh <= t.low_carbon_threshold_gco2_kwh AS INT) AS is_cheap_and_low_carbon
FROM {HOURLY_TABLE} h
JOIN vw_analysis_thresholds t ON t.zone = h.zone
"""

DAILY_VIEW_SQL = """
CREATE OR REPLACE TEMP VIEW vw_daily_summary_utc AS
SELECT zone, date_utc,
       count(*) AS hours_observed,
       avg(electricity_price) AS avg_price,
       min(electricity_price) AS min_price,
       max(electricity_price) AS max_price,
       avg(renewable_share) AS avg_renewable_share,
       avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity,
       avg(wind_speed) AS avg_wind_speed,
       avg(solar_radiation) AS avg_solar_radiation,
       CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours
FROM vw_hourly_dashboard
GROUP BY zone, date_utc
"""

HOURLY_SUMMARY_VIEW_SQL = """
CREATE OR REPLACE TEMP VIEW vw_hourly_summary_utc AS
SELECT zone, hour_utc,
       count(*) AS hours_observed,
       avg(electricity_price) AS avg_price,
       avg(renewable_share) AS avg_renewable_share,
       avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity,
       CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours,
       CAST(sum(is_cheap_and_low_carbon) AS DOUBLE) / count(*) AS good_rate
FROM vw_hourly_dashboard
GROUP BY zone, hour_utc
"""

VIEW_STATEMENTS = [THRESHOLDS_VIEW_SQL, DASHBOARD_VIEW_SQL, DAILY_VIEW_SQL, HOURLY_SUMMARY_VIEW_SQL]
VIEW_NAMES = ["vw_analysis_thresholds", "vw_hourly_dashboard", "vw_daily_summary_utc", "vw_hourly_summary_utc"]


def _stands_for(spark: SparkSession, name: str) -> str | None:
    """The stored table behind a catalog table; none if this module didn't make it."""
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == STORED_TABLE).first()
    return found["value"] if found else None


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def _point(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(storage.current_path(spark, table))}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{STORED_TABLE}' = {_quoted(table)})")


def register_table(spark: SparkSession, table: str, name: str = HOURLY_TABLE) -> None:
    """Let the catalog table ``name`` show the current version of a stored table.

    A table of that name that was made elsewhere is left alone, with an error.
    """
    if not spark.catalog.tableExists(name):
        location = _quoted(storage.current_path(spark, table))
        properties = f"TBLPROPERTIES ('{STORED_TABLE}' = {_quoted(table)})"
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {location} {properties}")
    elif _stands_for(spark, name) is None:
        raise ValueError(f"there is already a table {name} that this library did not make")
    else:
        _point(spark, table, name)


def follow(spark: SparkSession, table: str, name: str = HOURLY_TABLE) -> None:
    """After a commit to a stored table, show it in the catalog table that stands for it."""
    if spark.catalog.tableExists(name) and _stands_for(spark, name) == table:
        _point(spark, table, name)


def register_views(spark: SparkSession, table: str) -> DataFrame:
    """Register a stored hourly table and its four views; list them by kind, then name."""
    register_table(spark, table)
    for statement in VIEW_STATEMENTS:
        spark.sql(statement)
    wanted = [HOURLY_TABLE, *VIEW_NAMES]
    objects = spark.sql("SHOW TABLES").where(F.col("tableName").isin(wanted))
    kind = F.when(F.col("isTemporary"), F.lit("view")).otherwise(F.lit("table"))
    return objects.select(F.col("tableName").alias("name"), kind.alias("kind")).distinct().orderBy("kind", "name")


def ensure_column(spark: SparkSession, name: str, column: str, data_type: str = "double") -> bool:
    """Add a nullable column to the catalog table ``name`` only when it is absent.

    Returns whether the column was added. Existing rows read it as NULL; the
    Parquet files are not rewritten.
    """
    present = {f.name for f in spark.table(name).schema.fields}
    if column in present:
        return False
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (`{column}` {data_type})")
    return True
