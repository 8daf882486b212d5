"""Hourly statistics per station and variable, kept current from the feed
read as a stream in arrival order.

A late row or a correction can change an hour that was already reported, so
the state must remember the versions of every observation. It is a streaming
aggregate per ``(station, variable, day)``: the set of ``(ts, loaded_at,
reading_id, value)`` that arrived for that day. Each micro-batch merges its
rows into the touched keys, and the hours of these days are worked out anew
from their versions by an ordinary aggregate (update mode). Keying by day
bounds every state entry by one day of one sensor.

Emitted updates are written per micro-batch as write-once parts; the table
is the latest update of every hour. Progress (offsets and state) lives in
the streaming checkpoint, so a restarted query resumes after the last
completed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import clock_hour
from tideline.session import job_folder
from tideline.sources.commit import committed_path, list_committed, write_committed
from tideline.sources.tables import READINGS_SCHEMA, table_path

OUTPUT_SCHEMA = ("station string, variable string, hour timestamp_ntz, n_rows long, n_values long, "
                 "mean_value double, min_value double, max_value double")
COLUMNS = ["station", "variable", "hour", "n_rows", "n_values", "mean_value", "min_value", "max_value"]


def day_versions(stream: DataFrame) -> DataFrame:
    """Streaming DataFrame of the touched sensor-days, with all versions of their observations."""
    rows = stream.select(
        "station", F.lower(F.trim("variable")).alias("variable"), F.to_date("ts").alias("day"),
        F.struct("ts", "loaded_at", "reading_id", F.nanvl("value", F.lit(None).cast("double")).alias("value")).alias("version"))
    return rows.groupBy("station", "variable", "day").agg(F.collect_set("version").alias("versions"))


def hourly_statistics(days: DataFrame) -> DataFrame:
    """Statistics of every hour of ``day_versions``, from each observation's latest version."""
    versions = days.select("station", "variable", F.inline("versions"))
    latest = versions.groupBy("station", "variable", clock_hour("ts").alias("hour"), "ts").agg(
        F.max_by(F.struct("value"), F.struct("loaded_at", "reading_id")).alias("w"))
    return latest.groupBy("station", "variable", "hour").agg(
        F.count("*").alias("n_rows"), F.count("w.value").alias("n_values"), F.avg("w.value").alias("mean_value"),
        F.min("w.value").alias("min_value"), F.max("w.value").alias("max_value"))


def run_hourly_means(spark: SparkSession, feed_path: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every feed file available now and return the hourly table.

    ``feed_path`` is a folder (or file) of feed Parquet files in arrival
    order; new files are picked up by the next run. Progress is kept in
    ``out_dir/checkpoint``.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(feed_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        # A file stream watches a folder: watch the file's folder, this file only.
        reader = reader.option("pathGlobFilter", p.getName())
        feed_path = p.getParent().toString()
    stream = reader.parquet(feed_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_committed(hourly_statistics(batch).withColumn("batch_id", F.lit(batch_id).cast("long")),
                        f"{out_dir}/updates/batch={batch_id:012d}")

    query = (day_versions(stream).writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return hourly_table(spark, out_dir)


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted statistics of every hour."""
    parts = [committed_path(spark, f"{out_dir}/updates/{b}") for b in list_committed(spark, f"{out_dir}/updates")]
    if not parts:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    upd = spark.read.parquet(*parts)
    latest = upd.groupBy("station", "variable", "hour").agg(
        F.max_by(F.struct(*COLUMNS[3:]), F.col("batch_id")).alias("w"))
    return latest.select("station", "variable", "hour", *[F.col(f"w.{c}").alias(c) for c in COLUMNS[3:]])


def stream_hourly_means_job(spark: SparkSession, root: str) -> DataFrame:
    feed = table_path(root, "readings")
    return run_hourly_means(spark, feed, job_folder(spark, "stream_hourly_means", feed))

