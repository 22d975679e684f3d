"""Typed readings and prices from raw extract lines.

Raw lines keep their text; parsing happens here, once, with the strict rules of
:mod:`quarterhour.functions.parsing`.  Each parsed line also gets a ``status``
so that bad lines can be set aside with their raw text instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarterhour.functions.parsing import is_on_quarter_hour, parse_decimal, parse_instant

#: Fixed schema of raw reading lines; nothing is inferred.
RAW_READINGS_SCHEMA = StructType([
    StructField("point_id", LongType(), False),
    StructField("source_file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("start_time", StringType(), True),
    StructField("end_time", StringType(), True),
    StructField("value", StringType(), True),
])

#: Fixed schema of raw price lines.
RAW_PRICES_SCHEMA = StructType([
    StructField("area_id", LongType(), False),
    StructField("source_file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("hour", StringType(), True),
    StructField("price", StringType(), True),
])


def parse_readings(raw: DataFrame, time_col: str = "start_time", value_col: str = "value",
                   key: str = "point_id", keep_text: bool = False) -> DataFrame:
    """``point_id, source_file, line_no, ts, value`` from raw reading lines."""
    cols = [F.col(key), F.col("source_file"), F.col("line_no"),
            parse_instant(time_col).alias("ts"), parse_decimal(value_col).alias("value")]
    if keep_text:
        cols += [F.col(time_col).alias("_time_text"), F.col(value_col).alias("_value_text")]
    return raw.select(*cols)


def parse_prices(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """``area_id, source_file, line_no, ts, price`` from raw price lines."""
    return parse_readings(raw, "hour", "price", "area_id", keep_text).withColumnRenamed(
        "value", "price")


def line_status(ts: Column, value: Column, value_text: Column) -> Column:
    """``bad_time``, ``missing_value``, ``bad_value`` or ``ok``, in that order of precedence."""
    return (F.when(ts.isNull(), F.lit("bad_time"))
            .when(value_text.isNull() | (F.trim(value_text) == ""), F.lit("missing_value"))
            .when(value.isNull(), F.lit("bad_value"))
            .otherwise(F.lit("ok")))


def typed_readings(raw: DataFrame) -> DataFrame:
    """Every raw reading line, typed, with ``status`` and ``on_grid``; raw text kept."""
    p = parse_readings(raw, keep_text=True)
    return p.select(
        "point_id", "source_file", "line_no", "ts", "value",
        line_status(F.col("ts"), F.col("value"), F.col("_value_text")).alias("status"),
        is_on_quarter_hour(F.col("ts")).alias("on_grid"),
        F.col("_time_text").alias("start_time"), F.col("_value_text").alias("value_text"))


def typed_prices(raw: DataFrame) -> DataFrame:
    """Every raw price line, typed, with ``status``; raw text kept."""
    p = parse_prices(raw, keep_text=True)
    return p.select(
        "area_id", "source_file", "line_no", "ts", "price",
        line_status(F.col("ts"), F.col("price"), F.col("_value_text")).alias("status"),
        F.col("_time_text").alias("hour"), F.col("_value_text").alias("price_text"))
