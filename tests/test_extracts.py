"""Raw CSV extracts read back into the line tables they were written from."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.sources.extracts import (load_extract_files, read_price_extracts, read_reading_extracts,
                                        union_extracts)


def _write_extract(path: str, header: list[str], rows: list[tuple], sep: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(sep.join(header) + "\n")
        for r in rows:
            f.write(sep.join("" if v is None else str(v) for v in r) + "\n")


def test_reading_extracts_round_trip(spark, tiny_dir):
    points = tables.metering_points(spark, tiny_dir)
    point = points.orderBy("point_id").first()
    lines = (tables.meter_readings(spark, tiny_dir).where(F.col("point_id") == point.point_id)
             .where(~F.col("value").contains(";") | F.col("value").isNull())
             .orderBy("source_file", "line_no").collect())
    assert lines
    folder = tempfile.mkdtemp(prefix="quarterhour-extracts-")
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r.source_file, []).append(r)
    expected = []
    for name, rows in by_file.items():
        # Lines are renumbered densely: the table's copies of a line become two lines.
        _write_extract(os.path.join(folder, name), ["startTime", "endTime", point.value_column],
                       [(r.start_time, r.end_time, r.value) for r in rows], ";")
        expected += [(name, i + 2, r.start_time, r.value) for i, r in enumerate(rows)]
    got = read_reading_extracts(spark, f"{folder}/*.csv", point.point_id, point.value_column)
    rows = [(r.source_file, r.line_no, r.start_time, r.value) for r in got.collect()]
    # CSV cannot tell an empty field from a missing one.
    norm = lambda v: None if v in ("", None) else v
    assert sorted((f, n, norm(t), norm(v)) for f, n, t, v in rows) == \
        sorted((f, n, norm(t), norm(v)) for f, n, t, v in expected)
    assert got.select("point_id").distinct().first()[0] == point.point_id


def test_price_extracts_and_layouts(spark):
    folder = tempfile.mkdtemp(prefix="quarterhour-extracts-")
    # Made-up price lines: one file per layout.
    _write_extract(os.path.join(folder, "p-2024.csv"), ["hour", "price"],
                   [("2024-01-01T00:00:00.000Z", "1.5"), ("2024-01-01T01:00:00.000Z", "-0.2")], ",")
    os.makedirs(os.path.join(folder, "swapped"))
    _write_extract(os.path.join(folder, "swapped", "p-2025.csv"), ["price", "hour"],
                   [("3.25", "2025-01-01T00:00:00.000Z")], ",")
    first = read_price_extracts(spark, f"{folder}/*.csv", 9)
    with pytest.raises(Exception):
        read_price_extracts(spark, f"{folder}/swapped/*.csv", 9).collect()
    rows = sorted((r.source_file, r.line_no, r.hour, r.price) for r in first.collect())
    assert rows == [("p-2024.csv", 2, "2024-01-01T00:00:00.000Z", "1.5"),
                    ("p-2024.csv", 3, "2024-01-01T01:00:00.000Z", "-0.2")]
    both = union_extracts([first, first.limit(0)])
    assert both.count() == 2


def test_no_matching_file_fails(spark):
    with pytest.raises(AnalysisException):
        read_price_extracts(spark, "/nonexistent-folder-for-test/*.csv", 1).collect()


#: Made-up extract files: header, lines, and the value column and point they are listed with.
FILES = {
    "a.csv": ("startTime;endTime;load", ["t1;e1;1", ";;", " ;e; ", "startTime;endTime;load", "t2;e2;2", "t2;e2;2"], "load", 1),
    "b.csv": ("\ufeffload;note;startTime;endTime", ['3;"x;y ""z""";t1;e1', ";;t2", '"4;5";;"t ""3""";e3', ""], "load", 2),
    "c d+é.csv": ('"gen;x";endTime;startTime', [f"{i};e;t{i}" for i in range(400)], "gen;x", 1),
    "empty.csv": ("startTime;endTime;load", [], "load", 7),
}


def _write_files(folder, names=FILES):
    for name in names:
        header, lines, _, _ = FILES[name]
        (folder / name).write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def _listed(spark, names=FILES):
    return spark.createDataFrame([(n, FILES[n][3], FILES[n][2]) for n in names],
                                 "source_file string, point_id long, value_column string")


@pytest.mark.parametrize("split_bytes", [64, 1 << 27])
def test_files_of_many_points_in_one_scan(spark, tmp_path, split_bytes):
    _write_files(tmp_path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = load_extract_files(spark, f"{tmp_path}/*.csv", _listed(spark)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(1, "a.csv", 2, "t1", "e1", "1"), (1, "a.csv", 3, None, None, None), (1, "a.csv", 4, " ", "e", " "),
            (1, "a.csv", 5, "startTime", "endTime", "load"), (1, "a.csv", 6, "t2", "e2", "2"), (1, "a.csv", 7, "t2", "e2", "2"),
            (2, "b.csv", 2, "t1", "e1", "3"), (2, "b.csv", 3, "t2", None, None), (2, "b.csv", 4, 't "3"', "e3", "4;5"),
            (2, "b.csv", 5, None, None, None), *[(1, "c d+é.csv", i + 2, f"t{i}", "e", str(i)) for i in range(400)]]
    assert sorted(map(tuple, got), key=lambda r: r[1:3]) == want


def test_files_that_cannot_be_placed_fail(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_extract_files(spark, f"{tmp_path}/*.csv", _listed(spark))
    _write_files(tmp_path, ["a.csv", "b.csv"])
    twice = _listed(spark).unionByName(_listed(spark).where("point_id = 1").withColumn("point_id", F.lit(8).cast("long")))
    other = _listed(spark).withColumn("value_column", F.lit("gone"))
    for files, message in ((_listed(spark, ["a.csv"]), "b.csv is not listed"), (twice, "a.csv is not listed"),
                           (other, "has no column gone")):
        with pytest.raises(Exception, match=message):
            load_extract_files(spark, f"{tmp_path}/*.csv", files).collect()
