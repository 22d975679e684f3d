"""Export of the clean series and monthly prices as the dashboard's header CSV files.

The dashboard reads one folder per kind of series, with the value column named
after the kind (``consumption_mwh_h`` or ``production_mwh_h``) and local wall time
as ``startTime_local`` text.  The UTC instant is not written, so in autumn four
local times occur twice.  Files are split by point, and rows of a point are in UTC
time order across its files in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterhour.functions.schemas import schema
from quarterhour import tables
from quarterhour.plans import duckdb_sql as S
from quarterhour.plans import metered, prices
from quarterhour.plans.clean import with_calendar
from quarterhour.session import broadcast_if_small, output_root, store_rows

#: Value column of each kind of series in the dashboard files.
VALUE_COLUMNS = {"consumption": "consumption_mwh_h", "production": "production_mwh_h"}

LOCAL_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CALENDAR = ("is_outlier boolean, year int, month int, month_name string, month_year string, "
             "month_year_sort int, day int, hour int")

EXPORT_COLUMNS = ["point_id", "startTime_local", *VALUE_COLUMNS.values(), "is_outlier", "year",
                  "month", "month_name", "month_year", "month_year_sort", "day", "hour"]


def _file_schema(value_column: str) -> StructType:
    return schema(f"startTime_local string, {value_column} double, {_CALENDAR}")


def write_series_csv(filled: DataFrame, points: DataFrame, root: str) -> None:
    """Write each kind's clean series to ``<root>/<kind>/point_id=<id>/`` as header CSV.

    Range partitioning on ``(point_id, ts)`` spreads a long point over several
    tasks and files while keeping its rows in time order from file to file.  The rows
    get their local time and calendar fields after it, so that it moves narrow rows.
    """
    kinds = broadcast_if_small(points.select("point_id", "out_column"), points.count())
    rows = filled.join(kinds, "point_id")
    for kind, column in VALUE_COLUMNS.items():
        of_kind = rows.where(F.col("out_column") == column).drop("out_column")
        out = with_calendar(metered.by_point(of_kind)).select(
            "point_id", F.date_format("local_time", LOCAL_TEXT_FORMAT).alias("startTime_local"),
            F.col("value").alias(column), "is_outlier", "year", "month", "month_name",
            "month_year", "month_year_sort", "day", "hour")
        out.write.mode("overwrite").partitionBy("point_id").option("header", True).csv(
            f"{root}/{kind}")


def write_monthly_price_csv(monthly: DataFrame, root: str) -> None:
    """Write the monthly prices to ``<root>/prices/area_id=<id>/`` as header CSV, by month."""
    (monthly.repartitionByRange("area_id", "year", "month")
     .sortWithinPartitions("area_id", "year", "month")
     .write.mode("overwrite").partitionBy("area_id").option("header", True)
     .csv(f"{root}/prices"))


def read_series_csv(spark: SparkSession, root: str) -> DataFrame:
    """The exported series read back from the files, both kinds in one table."""
    parts = []
    for kind, column in VALUE_COLUMNS.items():
        df = (spark.read.schema(_file_schema(column)).option("header", True)
              .option("basePath", f"{root}/{kind}").csv(f"{root}/{kind}/point_id=*"))
        df = df.withColumn("point_id", F.col("point_id").cast("bigint"))
        for other in VALUE_COLUMNS.values():
            if other != column:
                df = df.withColumn(other, F.lit(None).cast("double"))
        parts.append(df.select(*EXPORT_COLUMNS))
    return parts[0].unionByName(parts[1])


def export_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean series and monthly prices as dashboard CSV files; return the series.

    The returned rows are read back from the written files.
    """
    root = f"{output_root(spark)}/dashboard"
    # Each kind's files read the slots twice: to find the ranges, and to write them.
    filled = store_rows(metered.clean_run(spark, data_dir).filled)
    write_series_csv(filled, tables.metering_points(spark, data_dir), root)
    write_monthly_price_csv(prices.monthly_prices(spark, data_dir), root)
    return read_series_csv(spark, root)


# DuckDB statement of the same result, over views named after the input tables.
EXPORT_DASHBOARD_FILES_SQL = S.with_ctes(S.CLEAN_CHAIN, """
SELECT c.point_id, strftime(c.local_time, '%Y-%m-%d %H:%M:%S') AS "startTime_local",
       CASE WHEN m.out_column = 'consumption_mwh_h' THEN c.value END AS consumption_mwh_h,
       CASE WHEN m.out_column = 'production_mwh_h' THEN c.value END AS production_mwh_h,
       c.is_outlier, c.year, c.month, c.month_name, c.month_year, c.month_year_sort, c.day, c.hour
FROM clean c JOIN metering_points m USING (point_id)
WHERE m.out_column IN ('consumption_mwh_h', 'production_mwh_h')""")
