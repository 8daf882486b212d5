"""Stop-and-resume and streaming behaviour against full rebuilds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.frames import compare, duck
from tideline.operators import sql
from tideline.plans import jobs
from tideline.plans.incremental import merge_late_readings
from tideline.session import state_folder
from tideline.sources.commit import committed_path, list_committed
from tideline.sources.tables import read_table
from tideline.streaming.hourly_means import day_versions, hourly_statistics

KEY = ["station", "variable", "ts"]


def test_merge_resumes_after_stop_and_equals_rebuild(spark, scratch_dir):
    folder = tables("sf0.001")
    raw, known = read_table(spark, folder, "readings"), read_table(spark, folder, "sensor_vars")
    state = os.path.join(scratch_dir, "merge")
    merge_late_readings(raw, known, state, max_batches=3).count()
    assert len(list_committed(spark, f"{state}/days")) == 3
    final = merge_late_readings(raw, known, state)
    n_days = raw.select(F.to_date("loaded_at")).distinct().count()
    assert len(list_committed(spark, f"{state}/days")) == n_days
    want = duck(sql.load("merge_late_readings"), folder)
    problems = compare(final.toPandas(), want, KEY)
    assert not problems, "\n".join(problems)
    again = merge_late_readings(raw, known, state)
    assert again.count() == final.count()


def test_rows_added_to_a_merged_day_are_not_lost(spark, scratch_dir):
    """The registered job, run again after the same day and a new one have grown."""
    schema = ("reading_id long, station string, variable string, ts timestamp_ntz, value double, "
              "loaded_at timestamp_ntz, source_file string")
    day = lambda d, h: dt.datetime(2025, 1, d, h)
    root = os.path.join(scratch_dir, "feed")
    spark.createDataFrame([("pwl", "level", "m", -5.0, 5.0)], "variable string, label string, unit string, "
                          "lower_limit double, upper_limit double").write.parquet(f"{root}/sensor_vars.parquet")

    def deliver(*rows):
        spark.createDataFrame([(*r, "f") for r in rows], schema).write.mode("append").parquet(f"{root}/readings.parquet")
        return {(r.station, r.ts.hour): r.value for r in jobs.merge_late_readings(spark, root).collect()}

    assert deliver((1, "a", "pwl", day(1, 1), 1.0, day(1, 2)), (2, "a", "pwl", day(1, 2), 2.0, day(2, 3))) == {
        ("a", 1): 1.0, ("a", 2): 2.0}
    folder = state_folder(spark, "merge_late_readings", f"{root}/readings.parquet")
    before = set(list_committed(spark, f"{folder}/days"))
    got = deliver((3, "b", "pwl", day(1, 1), 3.0, day(1, 9)), (4, "a", "PWL ", day(1, 2), 2.5, day(3, 1)))
    assert got == {("a", 1): 1.0, ("a", 2): 2.5, ("b", 1): 3.0}
    added = set(list_committed(spark, f"{folder}/days")) - before
    assert {name[:14] for name in added} == {"day=2025-01-01", "day=2025-01-03"}


def test_days_are_merged_again_when_a_variable_becomes_known(spark, scratch_dir):
    raw = spark.sql("""SELECT 1L AS reading_id, 'a' AS station, v AS variable, TIMESTAMP_NTZ'2025-01-01 00:00:00' AS ts, 1.0D AS value,
                       TIMESTAMP_NTZ'2025-01-01 01:00:00' AS loaded_at, 'f' AS source_file FROM VALUES ('pwl'), ('sal') AS t(v)""")
    known = lambda *names: spark.createDataFrame([(n,) for n in names], "variable string")
    assert merge_late_readings(raw, known("pwl"), scratch_dir).count() == 1
    assert merge_late_readings(raw, known("pwl", "sal"), scratch_dir).count() == 2


def test_small_days_are_written_together_and_recorded_one_by_one(spark, scratch_dir):
    raw = spark.range(40).selectExpr(
        "id AS reading_id", "'a' AS station", "IF(id = 7, 'other', 'pwl') AS variable", "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS ts", "id + 0.5D AS value",
        "TIMESTAMP_NTZ'2025-01-01 05:00:00' + make_dt_interval(CAST(id AS int)) AS loaded_at", "'f' AS source_file")
    known = spark.createDataFrame([("pwl",)], "variable string")
    merge_late_readings(raw, known, scratch_dir, max_batches=10)
    merged = merge_late_readings(raw, known, scratch_dir).collect()
    assert [(r.value, r.first_loaded_at) for r in merged] == [(39.5, dt.datetime(2025, 1, 1, 5))]
    days = list_committed(spark, f"{scratch_dir}/days")
    assert len(days) == 40
    assert len({os.path.basename(committed_path(spark, f"{scratch_dir}/days/{day}")) for day in days}) == 2


def test_hours_of_a_day_follow_from_its_versions_without_python_workers(spark):
    feed = spark.sql("""SELECT id AS reading_id, 'a' AS station, v AS variable, TIMESTAMP_NTZ'2025-01-01 03:00:00' + make_dt_interval(0, 0, m) AS ts, x AS value,
                        TIMESTAMP_NTZ'2025-01-02 00:00:00' + make_dt_interval(0, 0, late) AS loaded_at, 'f' AS source_file
                        FROM VALUES (1L, 'pwl', 0, 1.0D, 0), (2L, ' PWL', 0, 5.0D, 9), (1L, 'pwl', 0, 1.0D, 0), (3L, 'pwl', 30, double('NaN'), 0),
                                    (4L, 'pwl', 70, 2.0D, 0) AS t(id, v, m, x, late)""")
    found = hourly_statistics(day_versions(feed))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.hour.hour, *r[3:]) for r in found.orderBy("hour").collect()] == [(3, 2, 1, 5.0, 5.0, 5.0), (4, 1, 1, 2.0, 2.0, 2.0)]
