"""Jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``readings.parquet``, ``sensor_vars.parquet``,
``station_links.parquet``, ``export_cells.parquet``, ``forecast_log.parquet``
and ``gauges.parquet``. Every job reads what it needs with fixed schemas and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import ntz
from tideline.operators import (correlation, drift, ensemble, features, fill, forecasts, live, percentiles, quality, rolling, scoring,
                                spatial, tide_fit)
from tideline.operators.cleaning import VARIABLES, feed_extent, latest_readings, normalize_readings
from tideline.operators.hourly import hourly_panel as panel_of
from tideline.operators.hourly import hourly_series, network_hour_bounds, station_grid, station_hours
from tideline.session import job_folder
from tideline.sources import exports
from tideline.sources.commit import write_committed
from tideline.sources.tables import read_table

NEW_DATA_CUTOFF = "2025-01-01 00:00:00"


# ---------------------------------------------------------------- inputs

def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return latest_readings(read_table(spark, root, "readings"))


def hourly(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean readings, their hourly series, and the feed's hours (the
    network grid's extent, read without a shuffle)."""
    raw = read_table(spark, root, "readings")
    clean = latest_readings(raw)
    return clean, hourly_series(clean), feed_extent(raw)


def grid(spark: SparkSession, root: str) -> DataFrame:
    return station_grid(clean_readings(spark, root))


def training_end(spark: SparkSession, root: str) -> Column:
    """The hour that splits the readings: three quarters of the network's clock hours lie before it."""
    return features.share_cutoff(feed_extent(read_table(spark, root, "readings")))


def clean_forecast_log(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.clean_forecasts(read_table(spark, root, "forecast_log"))


# ---------------------------------------------------------------- quality

def sensor_profile(spark: SparkSession, root: str) -> DataFrame:
    clean, h, extent = hourly(spark, root)
    return quality.sensor_profile(clean, h, read_table(spark, root, "sensor_vars"), extent)


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.station_summary(*hourly(spark, root))


def recommendation_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.recommendation_counts(station_summary(spark, root))


def availability_matrix(spark: SparkSession, root: str) -> DataFrame:
    return quality.availability_matrix(*hourly(spark, root))


def variable_availability(spark: SparkSession, root: str) -> DataFrame:
    return quality.variable_availability(*hourly(spark, root))


def usable_sensors(spark: SparkSession, root: str) -> DataFrame:
    return quality.usable_sensors(*hourly(spark, root))


def rank_sensors(spark: SparkSession, root: str) -> DataFrame:
    return quality.rank_sensors(*hourly(spark, root))


def temporal_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.temporal_coverage(clean_readings(spark, root))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.monthly_counts(clean_readings(spark, root))


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.time_gaps(clean_readings(spark, root))


def list_stations(spark: SparkSession, root: str) -> DataFrame:
    return quality.list_stations(clean_readings(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return quality.dataset_overview(clean_readings(spark, root))


def nonfinite_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.nonfinite_audit(read_table(spark, root, "readings"))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.range_violations(clean_readings(spark, root), read_table(spark, root, "sensor_vars"))


def missing_sensors(spark: SparkSession, root: str, cutoff: str = NEW_DATA_CUTOFF) -> DataFrame:
    return quality.missing_sensors(clean_readings(spark, root), ntz(cutoff))


def variable_mismatch(spark: SparkSession, root: str, cutoff: str = NEW_DATA_CUTOFF) -> DataFrame:
    return quality.variable_mismatch(clean_readings(spark, root), ntz(cutoff))


def longest_missing_run(spark: SparkSession, root: str) -> DataFrame:
    return fill.longest_missing_run(hourly(spark, root)[1])


def station_correlation(spark: SparkSession, root: str) -> DataFrame:
    # The gauge table's row count (a metadata read) sizes the gauge blocks.
    gauges = read_table(spark, root, "gauges").count()
    return correlation.station_correlation(hourly(spark, root)[1], n_stations=gauges)


def correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return correlation.correlated_pairs(station_correlation(spark, root))


def prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    return correlation.prune_correlated(clean_readings(spark, root))


# ---------------------------------------------------------------- gaps

def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fill.interpolate_gaps(hourly(spark, root)[1])


def forward_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fill.forward_fill_gaps(hourly(spark, root)[1])


def backward_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fill.backward_fill_gaps(hourly(spark, root)[1])


def hybrid_fill(spark: SparkSession, root: str) -> DataFrame:
    return fill.hybrid_fill(hourly(spark, root)[1])


def filled_series(spark: SparkSession, root: str) -> DataFrame:
    return fill.filled_series(hourly(spark, root)[1])


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return fill.impute_mean(hourly(spark, root)[1])


# ---------------------------------------------------------------- features

def hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_of(clean_readings(spark, root), VARIABLES, only_listed=True)


def tidal_harmonics(spark: SparkSession, root: str) -> DataFrame:
    return features.tidal_harmonics(grid(spark, root))


def lunar_cycle(spark: SparkSession, root: str) -> DataFrame:
    return features.lunar_cycle(grid(spark, root))


def wind_components(spark: SparkSession, root: str) -> DataFrame:
    return features.wind_components(grid(spark, root))


def wind_stress(spark: SparkSession, root: str) -> DataFrame:
    return features.wind_stress(grid(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return features.lag_features(grid(spark, root))


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    return features.rate_of_change(grid(spark, root))


def pressure_acceleration(spark: SparkSession, root: str) -> DataFrame:
    return features.pressure_acceleration(grid(spark, root))


def rolling_prior_stats(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_prior_stats(grid(spark, root))


def rolling_trailing_stats(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_trailing_stats(grid(spark, root))


def drop_warmup(spark: SparkSession, root: str) -> DataFrame:
    return features.drop_warmup(grid(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return features.time_split(grid(spark, root), training_end(spark, root))


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    return features.horizon_labels(grid(spark, root))


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    return features.persistence_forecast(grid(spark, root))


def split_metadata(spark: SparkSession, root: str) -> DataFrame:
    return features.split_metadata(grid(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardize_features(grid(spark, root), training_end(spark, root))


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    return features.sequence_windows(grid(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    first, last = network_hour_bounds(feed_extent(read_table(spark, root, "readings")))
    hours = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return features.calendar_features(hours)


def neighbor_gradients(spark: SparkSession, root: str) -> DataFrame:
    g = grid(spark, root)
    return spatial.neighbor_gradients(g, g, read_table(spark, root, "station_links"))


def neighbor_level_lags(spark: SparkSession, root: str) -> DataFrame:
    levels = panel_of(clean_readings(spark, root), ("pwl",))
    hours = station_hours(normalize_readings(read_table(spark, root, "readings")))
    return spatial.neighbor_level_lags(hours, levels, read_table(spark, root, "station_links"))


def spatial_anomaly(spark: SparkSession, root: str) -> DataFrame:
    g = grid(spark, root)
    return spatial.spatial_anomaly(g, g, read_table(spark, root, "station_links"))


def station_graph(spark: SparkSession, root: str) -> DataFrame:
    return spatial.station_graph(read_table(spark, root, "station_links"))


def node_features(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "readings")
    return spatial.node_features(feed_extent(raw), panel_of(latest_readings(raw), only_listed=False))


# ---------------------------------------------------------------- sources

def parse_wide_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write the long readings of the export sheets once and return them."""
    readings = exports.parse_wide_exports(read_table(spark, root, "export_cells"))
    return spark.read.parquet(write_committed(readings, f"{job_folder(spark, 'parse_wide_exports', root)}/readings"))


# ---------------------------------------------------------------- forecasts

def canonical_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.canonical_forecasts(read_table(spark, root, "forecast_log"))


def aligned_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.aligned_forecasts(clean_forecast_log(spark, root))


def pad_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.pad_forecasts(clean_forecast_log(spark, root))


def forecast_residuals(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.forecast_residuals(clean_forecast_log(spark, root))


def first_week(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.first_rows(clean_forecast_log(spark, root), 168)


def scatter_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return forecasts.scatter_sample(clean_forecast_log(spark, root), 2000, seed)


def error_distribution(spark: SparkSession, root: str) -> DataFrame:
    return scoring.error_distribution(clean_forecast_log(spark, root))


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    return scoring.error_histogram(clean_forecast_log(spark, root))


def skill_vs_persistence(spark: SparkSession, root: str) -> DataFrame:
    return scoring.skill_vs_persistence(clean_forecast_log(spark, root))


def best_model(spark: SparkSession, root: str) -> DataFrame:
    return scoring.best_model(clean_forecast_log(spark, root))


def compare_splits(spark: SparkSession, root: str) -> DataFrame:
    return scoring.compare_splits(clean_forecast_log(spark, root))


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scorecard(clean_forecast_log(spark, root))


def metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    return scoring.metric_matrix(clean_forecast_log(spark, root))


def ensemble_mean(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.ensemble_mean(clean_forecast_log(spark, root))


def ensemble_available(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.ensemble_available(clean_forecast_log(spark, root))


def ensemble_weighted(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.ensemble_weighted(clean_forecast_log(spark, root))


def ensemble_stacked(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.ensemble_stacked(clean_forecast_log(spark, root))


# ---------------------------------------------------------------- written tables

def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    from tideline.plans import curate
    return curate.ingest_readings_job(spark, root)


def publish_forecasts(spark: SparkSession, root: str) -> DataFrame:
    from tideline.plans import curate
    return curate.publish_forecasts_job(spark, root)


def score_forecasts(spark: SparkSession, root: str) -> DataFrame:
    from tideline.plans import curate
    return curate.score_forecasts_job(spark, root)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    from tideline.plans import curate
    return curate.quality_report_job(spark, root)


def merge_late_readings(spark: SparkSession, root: str) -> DataFrame:
    from tideline.plans import incremental
    return incremental.merge_late_readings_job(spark, root)


def stream_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    from tideline.streaming import hourly_means
    return hourly_means.stream_hourly_means_job(spark, root)


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    return percentiles.forecast_bands(clean_forecast_log(spark, root))


def rolling_blends(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_blends(clean_forecast_log(spark, root))


# ---------------------------------------------------------------- levels

def levels_known_live(spark: SparkSession, root: str) -> DataFrame:
    return live.levels_known_live(read_table(spark, root, "readings"))


def live_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return live.live_accuracy(read_table(spark, root, "readings"))


def tide_and_surge(spark: SparkSession, root: str) -> DataFrame:
    levels = panel_of(clean_readings(spark, root), ("pwl",)).where("pwl is not null")
    return tide_fit.tide_and_surge(levels.withColumnRenamed("pwl", "level"))


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which sensors of the later exports no longer look like the readings."""
    later = exports.parse_wide_exports(read_table(spark, root, "later_cells")).withColumn("variable", F.trim("variable"))
    return drift.input_drift(clean_readings(spark, root), later)


# ---------------------------------------------------------------- baseline

def persistence_scores(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the persistence forecast rebuilt from the readings, per
    gauge, split and horizon, with the forecast metrics."""
    pf = features.persistence_forecast(grid(spark, root))
    rows = pf.select("station", features.split_of(training_end(spark, root), "ts").alias("split"), "horizon",
                     F.lit("persistence").alias("model"), "ts", "actual", "prediction")
    return scoring.score_forecasts(rows)
