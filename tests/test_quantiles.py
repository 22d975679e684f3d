"""Exact quantiles by selection against sorted values, with narrow and wide ranges."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarterhour.operators import fences

SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_quantiles_equal_those_of_sorted_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(fences, "RANGE_ACCURACY", accuracy)
    rnd = random.Random(accuracy)
    series = {n: [rnd.choice([rnd.gauss(0, 1), float(rnd.randint(-3, 3)), rnd.random() * 10 ** rnd.randint(-5, 9)])
                  for _ in range(n)] for n in (*range(1, 24), 100, 3001, 20_000)}
    series[30] = [2.5] * 30
    rows = [(n, v) for n, values in series.items() for v in values] + [(7, None), (99, None)]
    got = fences.exact_quantiles(spark.createDataFrame(rows, "k long, v double").repartition(6), ["k"], "v", SHARES)
    found = {r.k: r._q for r in got.collect()}
    assert found.keys() == series.keys()
    for n, values in series.items():
        assert found[n] == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-12, abs=1e-15)
