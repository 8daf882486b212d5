"""Hours of each station's record, and how the levels of its neighbours reach them."""

from __future__ import annotations

import datetime as dt

from tideline.operators.cleaning import normalize_readings
from tideline.operators.hourly import station_hours
from tideline.plans import jobs
from tideline.sources.tables import READINGS_SCHEMA

START = dt.datetime(2025, 1, 1)


def readings(spark, rows):
    """Rows of (station, variable, hours after the start, value)."""
    at = [START + dt.timedelta(hours=hour) for _, _, hour, _ in rows]
    return spark.createDataFrame([(i, s, variable, ts, value, ts, "f") for i, ((s, variable, _, value), ts) in enumerate(zip(rows, at))], READINGS_SCHEMA)


def test_hours_reach_from_the_first_row_of_any_variable_to_the_last(spark):
    rows = [("a", "atp", 0.5, None), ("a", "PWL ", 2.0, 1.0), ("a", "other", 3.9, 2.0), ("b", "pwl", 7.0, 1.0), (None, "pwl", 1.0, 1.0)]
    found = station_hours(normalize_readings(readings(spark, rows))).collect()
    hours = sorted((r.station, (r.hour - START).total_seconds() / 3600) for r in found)
    assert hours == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 7)]


def test_only_levels_are_sorted_and_nothing_is_grouped_before_it_is_moved(spark, scratch_dir, capsys):
    """``b`` is the north neighbour of ``a``, whose record has no level at all."""
    readings(spark, [("a", "atp", 1.0, 5.0), ("a", "atp", 3.0, 5.0), ("b", "pwl", 0.0, 7.0), ("b", "pwl", 1.0, 8.0)]).write.parquet(f"{scratch_dir}/readings.parquet")
    spark.createDataFrame([("a", "north", "b")], "station string, role string, neighbor string").write.parquet(f"{scratch_dir}/station_links.parquet")
    lags = jobs.neighbor_level_lags(spark, scratch_dir)
    assert {(r.station, r.hour.hour): r.north_lag_1 for r in lags.collect()} == {("a", 1): 7.0, ("a", 2): 8.0, ("a", 3): None, ("b", 0): None, ("b", 1): None}
    capsys.readouterr()
    jobs.neighbor_level_lags(spark, scratch_dir).explain()
    plan = capsys.readouterr().out
    top = plan[:plan.index("Union")]
    assert top.index("partial_max(own") < top.index("Exchange hashpartitioning(station")
    moved = plan[plan.index("Window"):]
    assert "= pwl)" in moved[moved.index("Exchange"):]
