"""Live levels, tides and training periods on small records worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.functions.time import ntz
from tideline.operators.features import share_cutoff, standardize_features, time_split
from tideline.operators.live import levels_known_live
from tideline.operators.quality import global_rank
from tideline.operators.tide_fit import PERIODS, tide_and_surge

START = dt.datetime(2024, 5, 1)
FEED = "reading_id long, station string, variable string, ts timestamp_ntz, value double, loaded_at timestamp_ntz, source_file string"


def at(hours):
    return START + dt.timedelta(hours=hours)


def feed(spark, rows):
    """Rows of (observation hour, value, arrival hour)."""
    return spark.createDataFrame([(i, "a", " PWL", at(ts), value, at(loaded), "f") for i, (ts, value, loaded) in enumerate(rows)], FEED)


def live(spark, rows):
    return {(r.issue_hour - START).total_seconds() / 3600: ((r.known_ts - START).total_seconds() / 3600, r.known_level, r.final_level)
            for r in levels_known_live(feed(spark, rows)).collect() if r.known_ts}


def test_late_and_corrected_levels(spark):
    found = live(spark, [(0, 1.0, 0), (1.5, 2.0, 1.5), (1.5, 2.5, 60.2), (3, None, 3), (3, 9.0, 70), (2, 5.0, 4.5), (80, 1.0, 80)])
    assert found[0] == found[1] == (0, 1.0, 1.0)
    assert found[2] == found[4] == (1.5, 2.0, 2.5)
    assert found[5] == found[69] == (2, 5.0, 5.0)
    assert found[70] == found[79] == (3, 9.0, 9.0)
    assert found[80] == (80, 1.0, 1.0)


def test_a_correction_can_take_a_level_back(spark):
    found = live(spark, [(0, 1.0, 0), (1, 2.0, 1), (1, float("nan"), 55), (99, None, 99)])
    assert found[54] == (1, 2.0, None)
    assert found[55] == found[99] == (0, 1.0, 1.0)


def test_later_arrivals_change_only_the_final_level(spark):
    rng = np.random.default_rng(3)
    rows = [(float(ts), float(v), float(ts + late)) for ts, v, late in
            zip(rng.integers(0, 200, 400), rng.normal(size=400), rng.choice([0, 0, 0.5, 3, 40, 90], 400))] + [(0.0, 0.0, 0.0), (200.0, 0.0, 200.0)]
    full, cut = live(spark, rows), live(spark, [r for r in rows if r[2] <= 100] + [(200.0, None, 300.0)])
    assert all(full[h][:2] == cut[h][:2] for h in range(101))


@pytest.mark.parametrize("hours", [range(48), [*range(0, 40), *range(90, 200, 3)], range(2000)])
def test_tide_is_the_least_squares_fit(spark, hours):
    rng = np.random.default_rng(1)
    t = np.array([(at(int(h)) - dt.datetime(2000, 1, 1)).total_seconds() / 3600 for h in hours])
    waves = np.column_stack([np.ones(len(t)), *[f(2 * np.pi * t / period) for period in PERIODS for f in (np.sin, np.cos)]])
    levels = 1000 + waves @ rng.normal(size=9) + rng.normal(size=len(t))
    want = waves @ np.linalg.lstsq(waves, levels, rcond=None)[0]
    rows = [("a", at(int(h)), float(v)) for h, v in zip(hours, levels)] + [("short", at(h), 1.0) for h in range(47)]
    got = tide_and_surge(spark.createDataFrame(rows, "station string, hour timestamp_ntz, level double")).orderBy("hour").collect()
    assert {r.station for r in got} == {"a"}
    assert np.allclose([r.tide for r in got], want, atol=1e-6)
    assert abs(sum(r.surge for r in got)) < 1e-6


def test_three_quarters_of_the_hours_train(spark):
    rows = [("a", at(h), float(h % 2), 7.0) for h in range(10)]
    grid = spark.createDataFrame(rows, "station string, hour timestamp_ntz, pwl double, atp double")
    cutoff = share_cutoff(grid)
    assert [r.split for r in time_split(grid, cutoff).orderBy("hour").collect()] == ["train"] * 7 + ["validation"] * 3
    scales = {r.variable: tuple(r)[2:] for r in standardize_features(grid, cutoff, ("pwl", "atp")).collect()}
    assert scales == {"pwl": (7, pytest.approx(3 / 7), pytest.approx(np.std([0, 1, 0, 1, 0, 1, 0]))), "atp": (7, 7.0, 1.0)}
    assert time_split(grid, ntz("2024-05-01 02:00:00").cast("timestamp_ntz")).where("split = 'train'").count() == 2


def test_ranks_lose_no_row_of_a_wide_table(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        rows = spark.range(50_000).select((F.col("id") * 7919 % 50_000).alias("key"), F.repeat(F.lit("x"), F.lit(50)).alias("extra"))
        ranked = global_rank(rows, [F.col("key")])
        assert ranked.where("rank = key + 1").count() == 50_000
    finally:
        spark.conf.set(size, before)
