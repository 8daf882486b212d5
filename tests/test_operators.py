"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.functions.grading import quality_grade
from tideline.operators import features, fill, forecasts, quality
from tideline.operators.cleaning import latest_readings
from tideline.operators.hourly import hourly_series, station_grid
from tideline.operators.modelling import fill_chain
from tideline.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def readings(spark, series: dict[tuple[str, str], list], start=T0, step_hours=1):
    """Feed rows: one per value (None values included), hourly from ``start``."""
    rows, rid = [], 0
    for (station, variable), values in series.items():
        for i, v in enumerate(values):
            ts = start + dt.timedelta(hours=i * step_hours)
            rid += 1
            rows.append((rid, station, variable, ts, v, ts + dt.timedelta(minutes=5), "feed.csv"))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def by_hour(df, col="value"):
    return [r[col] for r in df.orderBy("hour").collect()]


def test_fill_chain_closes_30_hour_gap_and_leaves_one_null_in_31(spark):
    grid = station_grid(latest_readings(readings(spark, {("001", "pwl"): [0.0] + [None] * 31 + [32.0]})))
    out = by_hour(fill_chain(grid, ["pwl"]), "pwl")
    gap = out[1:32]
    assert gap[:6] == pytest.approx([1, 2, 3, 4, 5, 6])
    assert gap[6:18] == pytest.approx([6.0] * 12)
    assert gap[18] is None
    assert gap[19:] == pytest.approx([32.0] * 12)


def test_fill_chain_leading_inner_trailing(spark):
    values = [None] * 15 + [1.0] + [None] * 30 + [2.0] + [None] * 25
    grid = station_grid(latest_readings(readings(spark, {("001", "pwl"): values})))
    out = by_hour(fill_chain(grid, ["pwl"]), "pwl")
    assert len(out) == 72
    assert sum(v is None for v in out[:15]) == 3
    assert sum(v is None for v in out[16:46]) == 0
    assert sum(v is None for v in out[47:]) == 7


def test_interpolate_then_nulls(spark):
    h = hourly_series(latest_readings(readings(spark, {("001", "pwl"): [0.0] + [None] * 31 + [32.0]})))
    out = by_hour(fill.interpolate_gaps(h))
    assert out[1:7] == pytest.approx([1, 2, 3, 4, 5, 6])
    assert all(v is None for v in out[7:32])


def test_hybrid_fill_all_null_is_zero(spark):
    h = hourly_series(latest_readings(readings(spark, {("001", "wsd"): [None] * 5})))
    assert by_hour(fill.hybrid_fill(h)) == [0.0] * 5


def test_longest_missing_run_none_and_all(spark):
    h = hourly_series(latest_readings(readings(spark, {("001", "pwl"): [1.0, 2.0, 3.0],
                                                       ("002", "pwl"): [None, None, None, None]})))
    got = {r["station"]: (r["n_hours"], r["longest_gap_hours"]) for r in fill.longest_missing_run(h).collect()}
    assert got == {"001": (3, 0), "002": (4, 4)}


def test_quality_grade_boundaries(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (20.0,), (50.0,), (4.999,)], "m double")
    assert [r[0] for r in df.select(quality_grade(F.col("m"))).collect()] == \
        ["Good", "Acceptable", "Poor", "Unusable", "Excellent"]


def test_time_gaps_steps(spark):
    times = [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=27),
             T0 + dt.timedelta(hours=52)]
    rows = [(i, "001", "pwl", t, 1.0, t, "f") for i, t in enumerate(times)]
    r = quality.time_gaps(latest_readings(spark.createDataFrame(rows, READINGS_SCHEMA))).collect()[0]
    assert (r["n_steps"], r["n_gaps"], r["max_step_hours"], r["n_over_24h"]) == (4, 3, 25.0, 1)


def test_monthly_counts_fill_empty_month(spark):
    rows = [(1, "001", "pwl", dt.datetime(2024, 1, 5), 1.0, dt.datetime(2024, 1, 5), "f"),
            (2, "001", "pwl", dt.datetime(2024, 3, 5), 1.0, dt.datetime(2024, 3, 5), "f")]
    out = quality.monthly_counts(latest_readings(spark.createDataFrame(rows, READINGS_SCHEMA)))
    got = {r["month_end"]: r["n_hours"] for r in out.collect()}
    assert got == {dt.date(2024, 1, 31): 1, dt.date(2024, 2, 29): 0, dt.date(2024, 3, 31): 1}


def test_rolling_prior_and_trailing(spark):
    grid = station_grid(latest_readings(readings(spark, {("001", "pwl"): [1.0, 2.0, 3.0, 4.0]})))
    prior = features.rolling_prior_stats(grid, sizes=(3,)).orderBy("hour").collect()
    assert [r["mean_3"] for r in prior] == [None, None, None, 2.0]
    trail = features.rolling_trailing_stats(grid, sizes=(3,)).orderBy("hour").collect()
    assert [r["mean_3"] for r in trail] == pytest.approx([1.0, 1.5, 2.0, 3.0])
    assert trail[0]["std_3"] == 0.0


def test_sequence_windows_count_and_first(spark):
    values = [float(i) for i in range(30)]
    grid = station_grid(latest_readings(readings(spark, {("001", "pwl"): values})))
    w = features.sequence_windows(grid, length=24).orderBy("hour").collect()
    assert len(w) == 6
    assert [x[0] for x in w[0]["window"]] == values[:24]
    assert w[0]["label"] == 24.0


def test_wind_and_weekday(spark):
    grid = station_grid(latest_readings(readings(spark, {("001", "wsd"): [10.0], ("001", "wdr"): [90.0]})))
    r = features.wind_components(grid).collect()[0]
    assert r["wind_u"] == pytest.approx(0.0, abs=1e-9) and r["wind_v"] == pytest.approx(10.0)
    meteo = features.wind_components(grid, "meteo").collect()[0]
    assert meteo["wind_u"] == pytest.approx(-10.0) and meteo["wind_v"] == pytest.approx(0.0, abs=1e-9)
    hours = spark.createDataFrame([(T0,)], "hour timestamp_ntz")
    assert features.calendar_features(hours).collect()[0]["weekday"] == 0


def forecast_rows(spark, actual, preds: dict[str, list], station="001", split="validation", horizon=1):
    rows = []
    for m, p in preds.items():
        for i, (a, y) in enumerate(zip(actual, p)):
            rows.append((station, split, horizon, m, T0 + dt.timedelta(hours=i), a, y, "run"))
    return spark.createDataFrame(rows, "station string, split string, horizon int, model string, "
                                       "ts timestamp_ntz, actual double, prediction double, run_id string")


def test_scatter_sample_is_seeded_and_capped(spark):
    n = 2300
    fc = forecast_rows(spark, [float(i) for i in range(n)], {"m": [float(i) for i in range(n)]})
    clean = forecasts.clean_forecasts(fc)
    a = {r["ts"] for r in forecasts.scatter_sample(clean, 2000, seed=1).collect()}
    b = {r["ts"] for r in forecasts.scatter_sample(clean, 2000, seed=1).collect()}
    c = {r["ts"] for r in forecasts.scatter_sample(clean, 2000, seed=2).collect()}
    assert len(a) == 2000 and a == b and a != c
    small = forecast_rows(spark, [1.0, 2.0], {"m": [1.0, 2.0]})
    assert forecasts.scatter_sample(forecasts.clean_forecasts(small), 2000).count() == 2


def test_global_rank_matches_row_number(spark):
    rng = np.random.default_rng(11)
    vals = [(f"{i:06d}", float(v)) for i, v in enumerate(rng.integers(0, 50, size=500))]
    df = spark.createDataFrame(vals, "station string, m double").repartition(7)
    ranked = quality.global_rank(df, [F.col("m").asc(), F.col("station").asc()]).collect()
    expected = {s: i + 1 for i, (s, _) in enumerate(sorted(vals, key=lambda t: (t[1], t[0])))}
    assert {r["station"]: r["rank"] for r in ranked} == expected


def test_constant_series_has_null_correlation(spark):
    from tideline.operators.correlation import station_correlation
    h = hourly_series(latest_readings(readings(spark, {("001", "pwl"): [1.0] * 30,
                                                       ("002", "pwl"): [float(i) for i in range(30)]})))
    rows = station_correlation(h.repartition(5)).collect()
    assert len(rows) == 2 and all(r["r"] is None and r["n"] == 30 for r in rows)


@pytest.mark.parametrize("block_size", [1, 2, 3, 64])
def test_blocked_correlation_equals_join_over_all_pairs(spark, block_size):
    from tideline.operators.correlation import station_correlation
    rng = np.random.default_rng(7)
    tide = np.sin(np.arange(60) / 2.0)
    series = {(f"00{i}", "pwl"): [float(round(a * tide[h] + rng.normal(0, 0.1), 3)) if rng.random() > 0.2 else None
                                  for h in range(60)] for i, a in enumerate([1.0, -2.0, 0.5, 3.0, 1.5])}
    # Constant on some hours, a gauge with a single value, one with no overlap at all.
    series[("005", "pwl")] = [2.0] * 30 + [None] * 30
    series[("006", "pwl")] = [None] * 59 + [4.0]
    series[("007", "pwl")] = [1.0, 2.0]
    series[("008", "pwl")] = [None, None] + [1.0, 1.0, 5.0]
    h = hourly_series(latest_readings(readings(spark, series)))
    names = sorted(s for s, _ in series)
    pairs = spark.createDataFrame([(a, b) for a in names for b in names if a < b], "station_a string, station_b string")
    blocked = {(r["station_a"], r["station_b"]): (r["n"], r["r"])
               for r in station_correlation(h.repartition(3), block_size=block_size).collect()}
    joined = {(r["station_a"], r["station_b"]): (r["n"], r["r"])
              for r in station_correlation(h, pairs=pairs).collect()}
    assert len(blocked) == len(names) * (len(names) - 1)
    for key, (n, r) in blocked.items():
        jn, jr = joined.get(key, (0, None))
        assert n == jn, key
        assert (r is None and jr is None) or r == pytest.approx(jr, rel=1e-9, abs=1e-12), key


def test_profile_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    feed = readings(spark, {("001", "pwl"): [None if rng.random() < 0.3 else float(v) for v in rng.normal(size=200)],
                            ("002", "atp"): [float(v) for v in rng.normal(size=150)]})
    a = quality.station_summary(latest_readings(feed), hourly_series(latest_readings(feed))).collect()
    f2 = feed.repartition(13)
    b = quality.station_summary(latest_readings(f2), hourly_series(latest_readings(f2))).collect()
    got_a = {r["station"]: (r["total_columns"], r["overall_missing_pct"]) for r in a}
    got_b = {r["station"]: (r["total_columns"], r["overall_missing_pct"]) for r in b}
    assert got_a.keys() == got_b.keys()
    for k in got_a:
        assert got_a[k][0] == got_b[k][0] and got_a[k][1] == pytest.approx(got_b[k][1])


def test_latest_correction_wins(spark):
    ts = T0
    rows = [(1, "001", "PWL ", ts, 1.0, ts, "a"), (1, "001", "PWL ", ts, 1.0, ts, "a"),
            (2, "001", "pwl", ts, 9.0, ts + dt.timedelta(days=3), "b"), (3, "001", "pwl", ts, math.nan, ts, "c")]
    out = latest_readings(spark.createDataFrame(rows, READINGS_SCHEMA), with_versions=True).collect()
    assert len(out) == 1 and out[0]["value"] == 9.0 and out[0]["variable"] == "pwl" and out[0]["versions"] == 3


def test_sensor_status_limits(spark):
    from tideline.functions.grading import sensor_status, station_recommendation
    df = spark.createDataFrame([(9.99,), (10.0,), (25.0,), (30.0,)], "m double")
    got = df.select(sensor_status(F.col("m")).alias("s"), station_recommendation(F.col("m")).alias("r")).collect()
    assert [r["s"] for r in got] == ["recommended", "caution", "caution", "not recommended"]
    assert [r["r"] for r in got] == ["recommended", "use with caution", "not recommended", "not recommended"]


def test_correlation_adds_up_slices_of_the_record(spark, monkeypatch):
    from tideline.operators import correlation
    rng = np.random.default_rng(5)
    x = [float(v) for v in np.arange(50) / 10 + rng.normal(size=50)]
    y = [v + float(e) for v, e in zip(x, rng.normal(size=50))]
    steps = [3.0] * 20 + [4.0] * 30
    h = hourly_series(latest_readings(readings(spark, {("a", "pwl"): x, ("b", "pwl"): y, ("c", "pwl"): steps, ("d", "pwl"): [0.1] * 50,
                                                       ("e", "pwl"): [None] * 40 + x[40:], ("f", "pwl"): x[:9]})))
    monkeypatch.setattr(correlation, "SLICE_HOURS", 10)
    got = {(r.station_a, r.station_b): (r.n, r.r) for r in correlation.station_correlation(h, n_stations=6).collect()}
    assert len(got) == 30 and got["e", "f"] == (0, None) and got["a", "d"] == got["d", "a"] == (50, None)
    assert got["b", "a"] == got["a", "b"] == (50, pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9))
    assert got["c", "a"] == (50, pytest.approx(np.corrcoef(x, steps)[0, 1], rel=1e-9))
