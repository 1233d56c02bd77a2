"""Read the landed tables of one input folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshift import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @property
    def price_payloads(self) -> DataFrame:
        return self.table("price_payloads")

    @property
    def weather_payloads(self) -> DataFrame:
        return self.table("weather_payloads")

    @property
    def generation_readings(self) -> DataFrame:
        return self.table("generation_readings")

    @property
    def carbon_payloads(self) -> DataFrame:
        return self.table("carbon_payloads")

    @property
    def load_tasks(self) -> DataFrame:
        return self.table("load_tasks")

    @property
    def household_loads(self) -> DataFrame:
        return self.table("household_loads")

    @property
    def fleet_scenarios(self) -> DataFrame:
        return self.table("fleet_scenarios")
