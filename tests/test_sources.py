"""Readers and writers on files written here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from tideline.sources.commit import committed_path, list_committed, write_committed
from tideline.sources.tables import write_partitions
from tideline.sources.wide import read_sensor_export


def test_wide_csv_keeps_station_zeros_and_drops_footer(spark, scratch_dir):
    path = os.path.join(scratch_dir, "levels.csv")
    with open(path, "w") as f:
        f.write("Date Time,005-pwl,013-PWL\n")
        f.write("2025-01-01 00:00:00,1.25, 2.5\n")
        f.write("2025-01-01T01:00,n/a,--\n")
        f.write("junk,3.0,4.0\n")
        f.write("END OF FILE,,\n")
    rows = read_sensor_export(spark, path).orderBy("station", "ts").collect()
    assert {r["station"] for r in rows} == {"005", "013"}
    assert {r["variable"] for r in rows} == {"pwl"}
    assert len(rows) == 4
    got = {(r["station"], r["ts"]): r["value"] for r in rows}
    assert got[("005", dt.datetime(2025, 1, 1, 0))] == 1.25
    assert got[("013", dt.datetime(2025, 1, 1, 0))] == 2.5
    assert got[("005", dt.datetime(2025, 1, 1, 1))] is None


def test_write_once_commit_is_reused(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    first = write_committed(spark.range(3), table)
    second = write_committed(spark.range(5), table)
    assert first == second == committed_path(spark, table)
    assert spark.read.parquet(first).count() == 3
    assert list_committed(spark, scratch_dir) == ["t"]


def test_published_table_prunes_partitions(spark, scratch_dir):
    from tideline.plans.curate import publish_forecasts, read_published
    from tideline.sources.tables import read_table
    from tests.conftest import tables
    log = read_table(spark, tables("sf0.001"), "forecast_log")
    table = os.path.join(scratch_dir, "published")
    full = publish_forecasts(log, table)
    n_all = full.count()
    some = read_published(spark, table, horizons=[6], split="holdout")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "horizon" in plan
    assert some.count() == full.where("horizon = 6 AND split = 'holdout'").count() > 0
    # Republishing only the 1-hour rows leaves the other partitions in place.
    publish_forecasts(log.where("horizon = 1"), table)
    assert read_published(spark, table).count() == n_all


def test_time_range_and_first_per_key(spark):
    from tideline.operators.cleaning import filter_time_range
    from tideline.operators.forecasts import first_per_key
    df = spark.createDataFrame([(1, dt.datetime(2024, 12, 31)), (1, dt.datetime(2025, 1, 2)),
                                (2, dt.datetime(2025, 1, 3))], "k int, ts timestamp_ntz")
    assert filter_time_range(df, "2025-01-01 00:00:00").count() == 2
    firsts = {r["k"]: r["ts"] for r in first_per_key(df, ["k"], ["ts"]).collect()}
    assert firsts == {1: dt.datetime(2024, 12, 31), 2: dt.datetime(2025, 1, 3)}


def test_large_partitions_are_written_by_several_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "forecasts")
    log = spark.range(400_000).select(F.col("id"), F.rand(1).alias("x"), (F.col("id") % 2).cast("int").alias("horizon"))
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(advisory, "256k")
    try:
        write_partitions(log.repartition(16), path, ["horizon"])
    finally:
        spark.conf.unset(advisory)
    written = spark.read.parquet(path)
    assert written.where("horizon = 0").select(F.input_file_name()).distinct().count() > 1
    write_partitions(log.where("horizon = 1 and id < 100"), path, ["horizon"])
    assert {r.horizon: r["count"] for r in spark.read.parquet(path).groupBy("horizon").count().collect()} == {0: 200_000, 1: 50}
