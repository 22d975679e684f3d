"""One refresh of every output: profile the raw data, then clean all points and price areas.

Outputs are written into a fresh version folder and become visible together when
one row naming that version is appended to the refresh's commit log.  Readers
take the latest committed version, so a refresh that stops half way leaves the
previous outputs whole, and rerunning it simply writes another version.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.functions.schemas import schema
from quarterhour import tables
from quarterhour.plans import metered, prices, quality
from quarterhour.session import configure, output_root, store_rows
from quarterhour.sources.sinks import write_table

#: The outputs of a refresh, in the order they are written: profiles before cleaning.
OUTPUTS = ("quality_report", "price_profile", "clean_series", "monthly_price")

SUMMARY_SCHEMA = schema("output string, rows bigint")
COMMIT_SCHEMA = schema("version string, committed_at timestamp")


class EmptyInputError(ValueError):
    """Raised before anything is written when an input table has no rows."""


def refresh_root(spark: SparkSession) -> str:
    return f"{output_root(spark)}/refresh"


def _check_inputs(spark: SparkSession, data_dir: str) -> None:
    for name in ("meter_readings", "metering_points", "spot_prices"):
        if tables.read_table(spark, data_dir, name).isEmpty():
            raise EmptyInputError(f"input table {name} has no rows; nothing was written")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version of the outputs under ``root``, if any."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
    except AnalysisException:
        return None
    # Versions begin with their UTC start time, so the greatest is the latest.
    row = log.agg(F.max("version").alias("version")).first()
    return row["version"]


def read_output(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """One output of the latest committed refresh."""
    root = root or refresh_root(spark)
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed refresh under {root}")
    return spark.read.parquet(f"{root}/versions/{version}/{name}")


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and publish all four outputs as one version; returns their row counts."""
    configure(spark)
    _check_inputs(spark, data_dir)
    root = refresh_root(spark)
    now = datetime.datetime.now(datetime.timezone.utc)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    vdir = f"{root}/versions/{version}"

    parsed = store_rows(quality.typed_lines(spark, data_dir))
    write_table(quality.quality_report(spark, data_dir, parsed), f"{vdir}/quality_report")
    write_table(prices.profile_price(spark, data_dir), f"{vdir}/price_profile")
    run = metered.clean_run(spark, data_dir, parsed=parsed)
    write_table(run.series(metered.by_point), f"{vdir}/clean_series")
    write_table(prices.monthly_prices(spark, data_dir)
                .repartitionByRange("area_id", "year", "month")
                .sortWithinPartitions("area_id", "year", "month"), f"{vdir}/monthly_price")

    counts = [(name, spark.read.parquet(f"{vdir}/{name}").count()) for name in OUTPUTS]
    write_table(spark.createDataFrame(counts, SUMMARY_SCHEMA).coalesce(1), f"{vdir}/summary")
    (spark.createDataFrame([(version, now.replace(tzinfo=None))], COMMIT_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/commits"))
    return read_output(spark, "summary", root)


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS output, (SELECT count(*) FROM ({sql})) AS rows"


# DuckDB statement of the same result, over views named after the input tables.
REFRESH_ALL_OUTPUTS_SQL = "\nUNION ALL\n".join([
    _count_of("quality_report", quality.RAW_QUALITY_REPORT_SQL),
    _count_of("price_profile", prices.PROFILE_PRICE_SQL),
    _count_of("clean_series", metered.CLEAN_METERED_SERIES_SQL),
    _count_of("monthly_price", prices.CLEAN_PRICES_MONTHLY_SQL)])
