"""Health checks of the hourly table, one row per zone.

Each check is a single aggregate over the table (one pass, partial
aggregation on the map side); a thin caller raises when a count is not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.functions.columns import to_local
from wattshift.schemas import HOURLY_COLUMNS, MEASURES


def _any_null(columns) -> F.Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def quality_summary(hourly: DataFrame) -> DataFrame:
    """Rows, distinct hours, rows with a null measure, hour span and share range."""
    return hourly.groupBy("zone").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("timestamp_utc").alias("distinct_hours"),
        F.count_if(_any_null(MEASURES)).cast("long").alias("rows_with_null"),
        F.min("timestamp_utc").alias("first_hour"),
        F.max("timestamp_utc").alias("last_hour"),
        F.min("renewable_share").alias("min_share"),
        F.max("renewable_share").alias("max_share"),
    )


def column_health(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Null cells, column count, surplus duplicate rows, local span and ranges.

    Duplicate rows are counted as rows minus distinct rows, from one grouping
    on the whole row.
    """
    null_cells = sum((F.col(c).isNull().cast("long") for c in HOURLY_COLUMNS), F.lit(0).cast("long"))
    tz = zones.select("zone", "time_zone")
    local = to_local("timestamp_utc", "time_zone")
    per_row = hourly.join(tz, "zone", "left").select(
        *HOURLY_COLUMNS, null_cells.alias("nulls"), local.alias("local")
    )
    copies = per_row.groupBy(*HOURLY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("nulls").alias("nulls"),
        F.first("local").alias("local"),
    )
    return copies.groupBy("zone").agg(
        F.sum(F.col("nulls") * F.col("copies")).cast("long").alias("null_cells"),
        F.lit(len(HOURLY_COLUMNS)).cast("int").alias("column_count"),
        F.sum(F.col("copies") - 1).cast("long").alias("duplicate_rows"),
        F.min("local").alias("first_local"),
        F.max("local").alias("last_local"),
        F.min("renewable_share").alias("min_share"),
        F.max("renewable_share").alias("max_share"),
        F.min("carbon_intensity_gco2_kwh").alias("min_carbon"),
        F.max("carbon_intensity_gco2_kwh").alias("max_carbon"),
    )


def null_patterns(candidates: DataFrame) -> DataFrame:
    """How many rows of each zone have which columns null.

    ``pattern`` has one bit for each column of the hourly table, so a single aggregate
    answers for every column, and for rows with any null at all.
    """
    bits = (F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(HOURLY_COLUMNS))
    return candidates.groupBy("zone", sum(bits, F.lit(0)).cast("long").alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))


def hourly_column_nulls(patterns: DataFrame, stored: DataFrame) -> DataFrame:
    """Nulls of every column per zone: among the candidates, and in the stored table."""

    def per_column(rows: DataFrame, name: str) -> DataFrame:
        columns = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.getbit("pattern", F.lit(i)).cast("long").alias("is_null"))
                for i, c in enumerate(HOURLY_COLUMNS)
            ]
        )
        return rows.select("zone", "rows", F.inline(columns)).select(
            "zone", "column_name", F.lit(name).alias("of"), "rows", (F.col("rows") * F.col("is_null")).alias("nulls")
        )

    both = per_column(patterns, "candidates").union(per_column(null_patterns(stored), "stored"))
    is_candidate = F.col("of") == "candidates"

    def total(column: str, of_candidates: bool) -> F.Column:
        return F.sum(F.when(is_candidate == of_candidates, F.col(column)).otherwise(0)).cast("long")

    return both.groupBy("zone", "column_name").agg(
        total("rows", True).alias("candidate_rows"),
        total("nulls", True).alias("candidate_nulls"),
        total("nulls", False).alias("stored_nulls"),
    )


def reconcile_counts(
    validated: DataFrame, stored: DataFrame, view: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Validated, stored and view rows per zone, and good hours; ``ok`` when
    the three counts agree and at least one hour is good."""

    def count(df, name, where=None):
        d = df if where is None else df.where(where)
        return d.groupBy("zone").agg(F.count(F.lit(1)).alias(name))

    parts = [
        count(validated, "validated_rows"),
        count(stored, "stored_rows"),
        count(view, "view_rows"),
        count(flagged, "good_hours", F.col("is_cheap_and_low_carbon") == 1),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "zone", "full_outer")
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["validated_rows", "stored_rows", "view_rows", "good_hours"]]
    out = out.select("zone", *filled)
    ok = (
        (F.col("validated_rows") == F.col("stored_rows"))
        & (F.col("stored_rows") == F.col("view_rows"))
        & (F.col("good_hours") >= 1)
    )
    return out.withColumn("ok", ok)


# Reference SQL (DuckDB) over ``h`` (see ``wattshift.plans.sql.with_hourly``).
QUALITY_SUMMARY_SQL = """
SELECT zone, count(*) AS total_rows, count(DISTINCT timestamp_utc) AS distinct_hours,
       count(*) FILTER (WHERE electricity_price IS NULL OR renewable_share IS NULL OR renewable_generation IS NULL
                        OR total_generation IS NULL OR carbon_intensity_gco2_kwh IS NULL OR wind_speed IS NULL
                        OR solar_radiation IS NULL) AS rows_with_null,
       min(timestamp_utc) AS first_hour, max(timestamp_utc) AS last_hour,
       min(renewable_share) AS min_share, max(renewable_share) AS max_share
FROM h GROUP BY zone"""

COLUMN_HEALTH_SQL = """
SELECT h.zone,
       CAST(sum((h.zone IS NULL)::INT + (h.timestamp_utc IS NULL)::INT + (h.electricity_price IS NULL)::INT
                + (h.renewable_share IS NULL)::INT + (h.renewable_generation IS NULL)::INT
                + (h.total_generation IS NULL)::INT + (h.carbon_intensity_gco2_kwh IS NULL)::INT
                + (h.wind_speed IS NULL)::INT + (h.solar_radiation IS NULL)::INT) AS BIGINT) AS null_cells,
       9 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM h h2 WHERE h2.zone = h.zone)) AS duplicate_rows,
       min(timezone(z.time_zone, h.timestamp_utc AT TIME ZONE 'UTC')) AS first_local,
       max(timezone(z.time_zone, h.timestamp_utc AT TIME ZONE 'UTC')) AS last_local,
       min(renewable_share) AS min_share, max(renewable_share) AS max_share,
       min(carbon_intensity_gco2_kwh) AS min_carbon, max(carbon_intensity_gco2_kwh) AS max_carbon
FROM h JOIN zones z USING (zone) GROUP BY h.zone"""

RECONCILE_COUNTS_SQL = """
SELECT zone, count(*) AS validated_rows, count(*) AS stored_rows, count(*) AS view_rows,
       CAST(sum(is_cheap_and_low_carbon) AS BIGINT) AS good_hours, sum(is_cheap_and_low_carbon) >= 1 AS ok
FROM f GROUP BY zone"""

HOURLY_COLUMN_NULLS_SQL = " UNION ALL ".join(
    f"""
SELECT zone, '{column}' AS column_name, count(*) AS candidate_rows, count(*) - count({column}) AS candidate_nulls,
       0 AS stored_nulls FROM candidates GROUP BY zone"""
    for column in HOURLY_COLUMNS
)
