"""Exact percentiles and day-by-day blends, against numpy over whole groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from tideline.operators.percentiles import exact_percentiles
from tideline.operators.rolling import rolling_blends


def test_percentiles_of_a_group_spread_over_tasks(spark):
    rng = np.random.default_rng(2)
    groups = {"large": np.append(rng.normal(0, 1e-3, 3000), [1e300, -1e300, 0.0, -0.0]), "same": np.full(50, 2.5), "one": [7.0],
              "two": [-1.0, 4.0], "ties": rng.integers(-3, 3, 400)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    shares = [0.0, 0.025, 0.5, 0.975, 1.0]
    got = exact_percentiles(spark.createDataFrame(rows, "g string, v double").repartition(7, F.rand(1)), ["g"], "v", shares).collect()
    assert {r.g: r.n for r in got} == {g: len(v) for g, v in groups.items()}
    for r in got:
        assert np.allclose(r.percentiles, np.quantile(groups[r.g], shares), rtol=1e-12, atol=1e-15)
