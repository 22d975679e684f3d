"""Runs of flagged slots, on rows made up for the test and against SQL."""

from __future__ import annotations

import datetime

from quarterhour.operators.episodes import flagged_episodes
from quarterhour.plans import metered
from tests.compare import assert_same_rows
from tests.conftest import duck


def _at(minutes: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=minutes)


def test_each_other_point_counts_once(spark):
    # Point 3 is flagged twice during the first run of point 1, and its slots are off by 7 minutes.
    rows = [(1, 9, 0, 5.0), (1, 9, 15, 8.0), (1, 9, 30, 6.0), (1, 9, 90, 7.0),
            (2, 9, 30, 1.0), (3, 9, 7, 2.0), (3, 9, 37 - 15, 2.5), (4, 8, 15, 3.0)]
    flagged = spark.createDataFrame([(p, a, _at(m), v) for p, a, m, v in rows],
                                    "point_id long, area_id long, ts timestamp, value double")
    got = {tuple(r) for r in flagged_episodes(flagged, "point_id", "area_id").collect()}
    assert got == {(1, _at(0), _at(30), 3, 5.0, 8.0, 2), (1, _at(90), _at(90), 1, 7.0, 7.0, 0),
                   (2, _at(30), _at(30), 1, 1.0, 1.0, 1), (3, _at(7), _at(22), 2, 2.0, 2.5, 1),
                   (4, _at(15), _at(15), 1, 3.0, 3.0, 0)}


def test_no_flagged_slots(spark):
    empty = spark.createDataFrame([], "point_id long, area_id long, ts timestamp, value double")
    assert flagged_episodes(empty, "point_id", "area_id").count() == 0


def test_matches_sql(spark, small_dir):
    result = metered.outlier_episodes(spark, small_dir)
    assert assert_same_rows(result, duck(small_dir).sql(metered.OUTLIER_EPISODES_SQL),
                            ["point_id", "start_ts"]) > 0
