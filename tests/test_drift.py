"""Drift of sensor values and filled series on small records worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tideline.operators.drift import input_drift
from tideline.operators.fill import filled_series

VALUES = "station string, variable string, value double"


def drift(spark, train, later):
    rows = lambda values: spark.createDataFrame([("a", "pwl", v) for v in values], VALUES)
    return [tuple(r)[2:] for r in input_drift(rows(train), rows(later)).collect()]


def test_hand_worked_drift(spark):
    assert drift(spark, [0.0, 2.0, None], [3.0, 3.0, 0.5]) == [(2, 3, pytest.approx(7 / 6), pytest.approx(2 / 3))]
    assert drift(spark, [5.0, 5.0], [6.0]) == [(2, 1, None, 1.0)]
    assert drift(spark, [5.0], []) == [(1, 0, None, None)]
    assert drift(spark, [], [5.0]) == [(0, 1, None, None)]
    assert drift(spark, [None], []) == []


@pytest.mark.parametrize("unit", [1.0, 1e-3, 1e4])
def test_drift_does_not_depend_on_the_unit(spark, unit):
    rng = np.random.default_rng(2)
    train, later = np.round(rng.normal(size=900), 2), np.round(rng.normal(0.3, 2, 500), 2)
    every = np.concatenate((train, later))
    share = lambda values: np.searchsorted(np.sort(values), every, side="right") / len(values)
    got = drift(spark, (train * unit).tolist(), (later * unit).tolist())
    assert got == [(900, 500, pytest.approx((later.mean() - train.mean()) / train.std()), pytest.approx(np.abs(share(train) - share(later)).max()))]


def test_each_filled_hour_tells_its_origin(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [("a", "pwl", start + dt.timedelta(hours=h), v) for h, v in ((0, None), (2, 0.0), (42, 40.0), (44, None))]
    hours = filled_series(spark.createDataFrame(rows, "station string, variable string, hour timestamp_ntz, value double")).orderBy("hour").collect()
    assert [(r.value, r.origin) for r in hours] == (
        [(0.0, "backward")] * 2 + [(0.0, "measured")] + [(float(k), "interpolated") for k in range(1, 7)] + [(6.0, "forward")] * 12
        + [(None, None)] * 9 + [(40.0, "backward")] * 12 + [(40.0, "measured")] + [(40.0, "interpolated")] * 2)
    assert [r.causal_value for r in hours] == [None] * 2 + [0.0] * 13 + [None] * 27 + [40.0] * 3
