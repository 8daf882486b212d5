"""Model properties on a synthetic tide built here."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pytest
from tideline.operators.modelling import build_feature_table

START = dt.datetime(2024, 3, 1)
STATIONS = ("001", "002", "003")


def test_features_read_the_grid_once_and_move_it_once_for_the_neighbours(spark, scratch_dir, capsys):
    """Two gauges; ``b`` is the north neighbour of ``a``, half a metre higher and 2 hPa lower."""
    start = dt.datetime(2025, 1, 1)
    rows = [(s, start + dt.timedelta(hours=h), h + up, 1.0, 1.0, 1.0, 1.0, 1.0, 1000.0 - 4 * up)
            for s, up in (("a", 0.0), ("b", 0.5)) for h in range(60)]
    spark.createDataFrame(rows, "station string, hour timestamp_ntz, pwl double, atp double, wtp double, wsd double, wgt double, wdr double, bpr double") \
         .write.parquet(f"{scratch_dir}/grid")
    links = spark.createDataFrame([("a", "north", "b")], "station string, role string, neighbor string")
    table, _ = build_feature_table(spark.read.parquet(f"{scratch_dir}/grid"), links)
    table.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and len(re.findall(r"Exchange hashpartitioning\(station#\d+, \d+\)", plan)) <= 2
    found = {(r.station, r.hour): r for r in table.collect()}
    own, other = found["a", start + dt.timedelta(hours=50)], found["b", start + dt.timedelta(hours=50)]
    assert len(found) == 24 and (own.pressure_north, own.level_anomaly, own.n_neighbors) == (-2.0, -0.5, 1.0)
    assert (other.pressure_north, other.level_anomaly, other.n_neighbors) == (0.0, 0.0, 0.0)
