"""Parsing of export cells. The cells are made up for the test."""

from __future__ import annotations

import datetime as dt

from tideline.sources.exports import parse_wide_exports


def parsed(spark, rows):
    cells = spark.createDataFrame([("a.csv", t, "008-PWL", c) for t, c in rows],
                                  "file_name string, time_text string, column_name string, cell_text string")
    return [(r.ts, r.value) for r in parse_wide_exports(cells).orderBy("ts", "value").collect()]


def test_only_the_three_time_layouts_are_read(spark):
    good = [" 2025-01-05 03:04:59 ", "2025-01-05T03:04", "2025-01-05 03:04"]
    bad = ["2025-01-05 03:04:60", "2025-1-5 3:4", "2025-01-05T03:04:05", "2025-02-30 00:00", "2025-01-05 24:00",
           "Total", "", None]
    assert parsed(spark, [(t, "1") for t in good + bad]) == [
        (dt.datetime(2025, 1, 5, 3, 4), 1.0), (dt.datetime(2025, 1, 5, 3, 4), 1.0), (dt.datetime(2025, 1, 5, 3, 4, 59), 1.0)]


def test_cells_hold_decimal_numbers_or_nothing(spark):
    cells = {"1.5": 1.5, " -0.25 ": -0.25, "+.5": 0.5, "2e1": 20.0,
             "1.5d": None, "Infinity": None, "NaN": None, "--": None, "N/A": None, "": None, None: None}
    rows = [(f"2025-01-05 00:{i:02}", c) for i, c in enumerate(cells)]
    assert [v for _, v in parsed(spark, rows)] == list(cells.values())
