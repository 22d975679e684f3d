"""Stores and output folders across stopped batches and restarted applications."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarterhour.functions.parsing import value_dtype
from quarterhour.plans.upserts import CleanSeriesStore
from quarterhour.session import output_root

LINES = "point_id long, source_file string, line_no long, start_time string, end_time string, value string"


def extract(spark, point: int, name: str):
    """A made-up extract file of one point with four quarter hours."""
    return spark.createDataFrame(
        [(point, name, i + 2, f"2024-01-01T00:{15 * i:02d}:00.000Z", None, f"{point}.{i}") for i in range(4)], LINES)


def test_a_stopped_batch_stays_out_until_it_is_applied_again(spark, tmp_path, monkeypatch):
    store = CleanSeriesStore(spark, str(tmp_path / "store"), buckets=1)
    store.apply(extract(spark, 1, "a.csv"))
    with monkeypatch.context() as m:
        m.setattr(store, "_publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.apply(extract(spark, 2, "b.csv"))
    store.apply(extract(spark, 3, "c.csv"))
    points = store.table().select("point_id").distinct()
    assert {r[0] for r in points.collect()} == {1, 3}
    assert store.apply(extract(spark, 2, "b.csv"))
    assert dict(map(tuple, store.table().groupBy("point_id").count().collect())) == {1: 4, 2: 4, 3: 4}


def test_output_folder_does_not_depend_on_the_application(spark):
    assert output_root(spark) == spark.conf.get("spark.checkpoint.dir") + "/quarterhour-outputs"


@pytest.mark.parametrize("texts, expected", [
    (["1.5", "", None, "NaN"], "float64"), (["1.5", "  "], "object"), (["1", " 2"], "int64"), (["1", "1,5"], "object")])
def test_inferred_type_of_a_column(spark, texts, expected):
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert frame.agg(value_dtype(F.col("t"))).first()[0] == expected


def test_a_stopped_withdrawal_has_no_effect(spark, tmp_path, monkeypatch):
    store = CleanSeriesStore(spark, str(tmp_path / "store"), buckets=2)
    for point, name in ((1, "a.csv"), (2, "b.csv")):
        store.apply(extract(spark, point, name))
    names = spark.createDataFrame([("b.csv",), ("never.csv",)], "source_file string")
    write = CleanSeriesStore._write

    def stop_before_log(self, df, part, *rest):
        if part == "log":
            raise RuntimeError("stopped")
        write(self, df, part, *rest)

    with monkeypatch.context() as m:
        m.setattr(CleanSeriesStore, "_write", stop_before_log)
        with pytest.raises(RuntimeError):
            store.withdraw(names)
    assert {r.point_id for r in store.table().collect()} == {1, 2}
    assert store.withdraw(names) and not store.withdraw(names)
    assert {r.point_id for r in store.table().collect()} == {1}
