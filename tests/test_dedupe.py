"""The keep-last of large tables: numbers alone in its aggregate, and the same rows as with file names."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarterhour.operators.dedupe import file_places, keep_last_by_place, keep_last_with_audit


def test_keep_last_by_place_hashes_rows_and_agrees_with_file_names(spark):
    # Made-up revisions: by name, "b10" comes before "b9"; a later empty value wins; one row occurs twice.
    rows = spark.createDataFrame([
        (1, "b9", 2, 10, 1.0), (1, "b10", 7, 10, 2.0), (1, "a", 9, 10, 3.0), (1, "b9", 3, 20, 4.0),
        (1, "b9", 4, 20, None), (1, "b9", 5, None, 5.0), (1, "a", 5, None, 6.0), (2, "a", 2, 10, 7.0),
        (2, "a", 2, 10, 7.0)], "point_id long, source_file string, line_no long, at long, value double").select(
        "point_id", "source_file", "line_no", F.timestamp_seconds("at").alias("ts"), "value")
    found = keep_last_by_place(rows, F.broadcast(file_places(rows, ["point_id"])), ["point_id"])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    expected = keep_last_with_audit(rows, ["point_id"]).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert {(r.point_id, r.ts and r.ts.second): r.value for r in found.collect()} == {
        (1, 10): 1.0, (1, 20): None, (1, None): 5.0, (2, 10): 7.0}
