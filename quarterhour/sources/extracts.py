"""Raw CSV extract files read into the line tables the jobs take.

An extract is a header CSV file as exported: readings are ``;``-separated with a
time column and one value column named per dataset, prices are ``,``-separated
with ``hour`` and ``price``.  Every column is read as text (nothing is inferred);
parsing is the jobs' business.  Each line keeps its file's base name and its line
number, the header being line 1, because arrival order - file name, then line - is
what decides which of several revisions of an instant wins.

Scans of text have no row index.  Within one input split, rows come in file order and
``monotonically_increasing_id`` grows by one with each.  A first pass therefore counts
the lines of every split; a line's number is its place in its split plus the lines of the
file's earlier splits.  Only one row per split is sorted and joined, never a file's lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterhour.session import broadcast_if_small, cut_lineage

#: Quotes are doubled inside quoted fields, and spaces belong to the text.
_CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_SPLIT = ["_path", "_split"]


def _located(lines: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of a file scan with each line's file, input split and place in the scan."""
    # File names come percent-encoded, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(*columns, F.col("_metadata.file_path").alias("_path"),
                        name.alias("source_file"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_id"))


def _splits(lines: DataFrame, first_line: Column) -> DataFrame:
    """Every input split with its first id, the lines before it in the file, and the file's ``first_line``.

    Both passes must cut the files into the same splits, so the number of splits that Spark aims
    at, which else follows the executors at hand, is pinned for the session.
    """
    spark = lines.sparkSession
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    counted = lines.groupBy(*_SPLIT, "source_file").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min_by(first_line, "_id").alias("_line"))
    in_file = Window.partitionBy("_path").orderBy("_split")
    earlier = F.sum("_n").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return cut_lineage(counted.select(*_SPLIT, "source_file", "_first", F.coalesce(earlier, F.lit(0)).alias("_before"),
                                      F.first("_line").over(in_file).alias("_line")))


def _numbered(lines: DataFrame, splits: DataFrame, first_number: int) -> DataFrame:
    """``lines`` with their ``line_no`` and the columns of ``splits``."""
    known = broadcast_if_small(splits.drop("source_file"), splits.count())
    changed = F.raise_error(F.concat(F.lit("file changed while it was read: "), F.col("_path"))).cast("long")
    number = F.col("_id") - F.col("_first") + F.col("_before") + first_number
    return lines.join(known, _SPLIT, "left").withColumn("line_no", F.coalesce(number, changed))


def load_extract_files(spark: SparkSession, paths: str | list[str], files: DataFrame, time_column: str = "startTime",
                       end_column: str = "endTime", sep: str = ";") -> DataFrame:
    """Reading lines ``point_id, source_file, line_no, start_time, end_time, value`` of many points' files.

    ``files`` lists every file's base name (``source_file``), its ``point_id`` and the header of its
    value column (``value_column``).  One scan reads all ``paths``; in each file the columns are found
    by the names in its own header, in any order and among others.  Every line after the header is
    kept, also an empty or repeated one; empty fields are null, and other text stays as it is.  A field
    can't hold a line break.  The load fails when no file matches ``paths``, when a file isn't listed
    or is listed for several points, and when a header lacks a column.
    """
    lines = _located(spark.read.text(paths), F.col("value").alias("_text"))
    splits = _splits(lines, F.col("_text"))
    # An upper bound, as a quoted name may hold the separator.
    width = splits.agg(F.max(F.size(F.split("_line", F.lit(f"\\Q{sep}\\E"))))).first()[0] or 1
    columns = [f"c{i}" for i in range(width)]

    def with_fields(df: DataFrame, text: Column) -> DataFrame:
        row = F.from_csv(text, ", ".join(f"{c} string" for c in columns), {"sep": sep, **_CSV_TEXT})
        return df.withColumn("_row", row).withColumn("_fields", F.array(*[F.col("_row")[c] for c in columns])).drop("_row")

    listed = files.groupBy("source_file").agg(F.min("point_id").cast("long").alias("point_id"),
                                              F.min("value_column").alias("value_column"),
                                              (F.count_distinct("point_id", "value_column") == 1).alias("_once"))
    name = F.col("source_file")

    def place(column: Column) -> Column:
        at = F.array_position("_fields", column)
        lacking = F.concat(name, F.lit(" has no column "), column)
        return F.when(at > 0, at).otherwise(F.raise_error(lacking).cast("long")).cast("int")

    unlisted = F.raise_error(F.concat(name, F.lit(" is not listed for exactly one point"))).cast("long")
    header = F.regexp_replace("_line", "^\ufeff", "")
    splits = (with_fields(splits.join(listed, "source_file", "left"), header)
              .withColumn("point_id", F.when(F.col("_once"), F.col("point_id")).otherwise(unlisted))
              .withColumns({"_time": place(F.lit(time_column)), "_end": place(F.lit(end_column)),
                            "_value": place(F.col("value_column"))})
              .drop("_fields", "_line", "_once", "value_column"))
    data = with_fields(_numbered(lines, cut_lineage(splits), 1).where("line_no > 1"), F.col("_text"))

    def text(at: str) -> Column:
        return F.nullif(F.element_at("_fields", F.col(at)), F.lit(""))

    return data.select("point_id", "source_file", "line_no", text("_time").alias("start_time"),
                       text("_end").alias("end_time"), text("_value").alias("value"))


def _read_text_columns(spark: SparkSession, pattern: str, columns: list[str], sep: str) -> DataFrame:
    """The named columns of every file matching ``pattern``, as text, with file and line.

    Fails when no file matches.  ``enforceSchema`` is off, so a file whose header
    does not name the expected columns in that order fails instead of binding
    columns by position.
    """
    text = StructType([StructField(c, StringType(), True) for c in columns])
    df = (spark.read.option("header", True).option("sep", sep).option("enforceSchema", False)
          .schema(text).csv(pattern))
    lines = _located(df, *[F.col(f"`{c}`") for c in columns])
    return _numbered(lines, _splits(lines, F.struct(*[F.col(f"`{c}`") for c in columns])), 2).select(
        *[F.col(f"`{c}`") for c in columns], "source_file", "line_no")


def read_reading_extracts(spark: SparkSession, pattern: str, point_id: int, value_column: str,
                          time_column: str = "startTime", end_column: str | None = "endTime",
                          sep: str = ";") -> DataFrame:
    """Reading lines ``point_id, source_file, line_no, start_time, end_time, value`` of one point.

    ``value_column`` is the header of the value column in the point's extracts
    (the point's ``value_column`` in the point table).
    """
    columns = [time_column, *([end_column] if end_column else []), value_column]
    df = _read_text_columns(spark, pattern, columns, sep)
    end = F.col(f"`{end_column}`") if end_column else F.lit(None).cast("string")
    return df.select(F.lit(point_id).cast("long").alias("point_id"), "source_file", "line_no",
                     F.col(f"`{time_column}`").alias("start_time"), end.alias("end_time"),
                     F.col(f"`{value_column}`").alias("value"))


def read_price_extracts(spark: SparkSession, pattern: str, area_id: int,
                        sep: str = ",") -> DataFrame:
    """Price lines ``area_id, source_file, line_no, hour, price`` of one bidding area."""
    df = _read_text_columns(spark, pattern, ["hour", "price"], sep)
    return df.select(F.lit(area_id).cast("long").alias("area_id"), "source_file", "line_no",
                     "hour", "price")


def union_extracts(frames: list[DataFrame]) -> DataFrame:
    """Lines of several scans (for example one per header layout) as one table, by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
