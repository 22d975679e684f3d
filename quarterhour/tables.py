"""Access to the input tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterhour.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def metering_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metering_points")


def spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spot_prices")


def price_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_areas")
