"""Curated tables: readings ingest, the published forecast table, metrics
tables and the data-quality report.

Each job takes its input DataFrames and an output folder. The ``*_job``
wrappers read a folder of tables and write below the session's shared
checkpoint folder (``spark.checkpoint.dir``), keyed by the input folder, so
a rerun over the same input finds and returns the same table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import correlation, forecasts, quality, scoring
from tideline.operators.cleaning import latest_readings
from tideline.operators.hourly import hourly_series
from tideline.operators.lookup import lookup_side
from tideline.session import job_folder
from tideline.sources.commit import read_committed, write_committed
from tideline.sources.tables import read_table, write_partitions

CURATED_COLUMNS = ["station", "variable", "ts", "value", "reading_id", "loaded_at", "in_range", "versions"]


# ---------------------------------------------------------------- readings

def curate_readings(raw: DataFrame, sensor_vars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into curated readings and quarantined rows.

    Curated: one row per (station, variable, ts), the latest correction
    winning, with the plausible-range flag and the number of versions.
    Quarantined: feed rows whose cleaned variable code is unknown, kept as
    delivered with the reason.
    """
    known = lookup_side(sensor_vars.select("variable", "lower_limit", "upper_limit"))
    norm_var = F.lower(F.trim("variable"))
    quarantine = raw.join(known.select(F.col("variable").alias("_v")), norm_var == F.col("_v"), "left_anti") \
                    .withColumn("reason", F.lit("unknown variable"))
    valid = raw.join(known.select(F.col("variable").alias("_v")), norm_var == F.col("_v"), "left_semi")
    latest = latest_readings(valid, with_versions=True)
    v = F.col("value")
    curated = latest.join(known, "variable").select(
        "station", "variable", "ts", "value", "reading_id", "loaded_at",
        F.when(v.isNull(), F.lit(None).cast("boolean"))
         .otherwise((v >= F.col("lower_limit")) & (v <= F.col("upper_limit"))).alias("in_range"),
        F.col("versions").cast("int").alias("versions"))
    return curated, quarantine


def ingest_readings(raw: DataFrame, sensor_vars: DataFrame, out_dir: str) -> DataFrame:
    """Write the curated readings and the quarantine below ``out_dir``;
    return the curated table as written."""
    spark = raw.sparkSession
    curated, quarantine = curate_readings(raw, sensor_vars)
    write_committed(quarantine, f"{out_dir}/quarantine")
    write_committed(curated, f"{out_dir}/curated")
    return read_committed(spark, f"{out_dir}/curated").select(*CURATED_COLUMNS)


def ingest_readings_job(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "ingest_readings", root)
    return ingest_readings(read_table(spark, root, "readings"), read_table(spark, root, "sensor_vars"), out)


# ---------------------------------------------------------------- forecasts

PUBLISHED_COLUMNS = ["station", "split", "horizon", "model", "ts", "target_ts", "actual", "prediction", "run_id"]
METRIC_COLUMNS = ["station", "split", "horizon", "model", "n", "mse", "rmse", "mae", "medae", "maxerr",
                  "std_e", "r2", "within_15_pct"]


def publish_forecasts(log: DataFrame, table: str) -> DataFrame:
    """Write the conformed forecast table partitioned by split and horizon,
    replacing only the partitions present in ``log``; return it as written."""
    spark = log.sparkSession
    write_partitions(forecasts.publish_forecasts(forecasts.clean_forecasts(log)), table, ["split", "horizon"])
    return spark.read.parquet(table).select(*PUBLISHED_COLUMNS)


def publish_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    table = f"{job_folder(spark, 'publish_forecasts', root)}/forecasts"
    return publish_forecasts(read_table(spark, root, "forecast_log"), table)


def read_published(spark: SparkSession, table: str, horizons: list[int] | None = None,
                   split: str | None = None) -> DataFrame:
    """The published forecast table; filters on split and horizon prune
    whole partitions, and absent partitions simply give no rows."""
    df = spark.read.parquet(table)
    if horizons is not None:
        df = df.where(F.col("horizon").isin(*horizons))
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select(*PUBLISHED_COLUMNS)


def score_forecasts(log: DataFrame, table: str) -> DataFrame:
    """Write per-model metrics partitioned by split and horizon; return them."""
    spark = log.sparkSession
    metrics = scoring.score_forecasts(forecasts.clean_forecasts(log))
    write_partitions(metrics, table, ["split", "horizon"])
    return spark.read.parquet(table).select(*METRIC_COLUMNS)


def score_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    table = f"{job_folder(spark, 'score_forecasts', root)}/metrics"
    return score_forecasts(read_table(spark, root, "forecast_log"), table)


# ---------------------------------------------------------------- quality

def quality_report(raw: DataFrame, sensor_vars: DataFrame, out_dir: str,
                   n_stations: int | None = None) -> DataFrame:
    """Write the network's data-quality report and return the station summary.

    Tables written below ``out_dir``: ``sensor_profile``, ``station_summary``,
    ``temporal_coverage``, ``monthly_counts``, ``level_correlation`` and
    ``correlated_pairs``. The cleaned readings are written once first and
    every report reads them back, so the feed is cleaned a single time and
    each report's lineage starts at that table. ``n_stations`` (e.g. the
    gauge table's row count) sizes the gauge blocks of the correlation.
    """
    spark = raw.sparkSession
    clean_path = write_committed(latest_readings(raw), f"{out_dir}/clean_readings")
    clean = spark.read.parquet(clean_path)
    h = hourly_series(clean)

    def correlations() -> None:
        corr_path = write_committed(correlation.station_correlation(h, n_stations=n_stations), f"{out_dir}/level_correlation")
        write_committed(correlation.correlated_pairs(spark.read.parquet(corr_path)), f"{out_dir}/correlated_pairs")

    # The reports are independent Spark jobs over the same written table;
    # submitting them from several driver threads lets the scheduler run
    # their stages side by side.
    tasks = [
        lambda: write_committed(quality.sensor_profile(clean, h, sensor_vars), f"{out_dir}/sensor_profile"),
        lambda: write_committed(quality.station_summary(clean, h), f"{out_dir}/station_summary"),
        lambda: write_committed(quality.temporal_coverage(clean), f"{out_dir}/temporal_coverage"),
        lambda: write_committed(quality.monthly_counts(clean), f"{out_dir}/monthly_counts"),
        correlations,
    ]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()
    return read_committed(spark, f"{out_dir}/station_summary").select(
        "station", "has_level", "met_variables", "total_columns", "overall_missing_pct", "recommendation")


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "quality_report", root)
    return quality_report(read_table(spark, root, "readings"), read_table(spark, root, "sensor_vars"), out,
                          n_stations=read_table(spark, root, "gauges").count())

