"""Each job against its reference SQL, on the small and the irregular tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import tables
from tests.frames import compare, duck
from tideline.operators import sql
from tideline.plans import jobs

# Result key of every query with reference SQL.
KEYS = {
    "sensor_profile": ["station", "variable"], "station_summary": ["station"],
    "recommendation_counts": ["recommendation"], "availability_matrix": ["station"],
    "variable_availability": ["variable"], "usable_sensors": ["station", "variable"],
    "rank_sensors": ["station", "variable"], "temporal_coverage": ["station", "variable"],
    "monthly_counts": ["station", "month_end"], "time_gaps": ["station"], "list_stations": ["station"],
    "dataset_overview": [], "nonfinite_audit": ["station", "variable"],
    "range_violations": ["station", "variable", "ts"], "missing_sensors": ["station", "variable"],
    "variable_mismatch": ["variable"], "longest_missing_run": ["station", "variable"],
    "station_correlation": ["station_a", "station_b"], "correlated_pairs": ["station_a", "station_b"],
    "interpolate_gaps": ["station", "variable", "hour"], "forward_fill_gaps": ["station", "variable", "hour"],
    "backward_fill_gaps": ["station", "variable", "hour"], "hybrid_fill": ["station", "variable", "hour"],
    "impute_mean": ["station", "variable", "hour"], "hourly_panel": ["station", "hour"],
    "tidal_harmonics": ["station", "hour"], "lunar_cycle": ["station", "hour"],
    "wind_components": ["station", "hour"], "wind_stress": ["station", "hour"],
    "lag_features": ["station", "hour"], "rate_of_change": ["station", "hour"],
    "pressure_acceleration": ["station", "hour"], "rolling_prior_stats": ["station", "hour"],
    "rolling_trailing_stats": ["station", "hour"], "drop_warmup": ["station", "hour"],
    "time_split": ["station", "hour"], "horizon_labels": ["station", "hour", "horizon"],
    "persistence_forecast": ["station", "ts", "horizon"], "split_metadata": ["station", "split"],
    "standardize_features": ["station", "variable"], "calendar_features": ["hour"],
    "neighbor_gradients": ["station", "hour"], "spatial_anomaly": ["station", "hour"],
    "station_graph": ["src", "dst"], "node_features": ["station", "hour"],
    "parse_wide_exports": ["file_name", "station", "variable", "ts"],
    "canonical_forecasts": ["split", "raw_model"],
    "aligned_forecasts": ["station", "horizon", "ts"], "ensemble_mean": ["station", "horizon", "ts"],
    "pad_forecasts": ["station", "horizon", "ts"], "ensemble_available": ["station", "horizon", "ts"],
    "forecast_residuals": ["station", "split", "horizon", "model", "ts"],
    "first_week": ["station", "split", "horizon", "model", "ts"],
    "publish_forecasts": ["station", "split", "horizon", "model", "ts"],
    "score_forecasts": ["station", "split", "horizon", "model"],
    "error_distribution": ["station", "split", "horizon", "model"],
    "skill_vs_persistence": ["station", "split", "horizon", "model"],
    "best_model": ["station", "split", "horizon"], "compare_splits": ["station", "horizon", "model"],
    "metric_matrix": ["station", "split", "model"], "scorecard": ["station", "horizon"],
    "ingest_readings": ["station", "variable", "ts"], "merge_late_readings": ["station", "variable", "ts"],
    "stream_hourly_means": ["station", "variable", "hour"], "quality_report": ["station"], "prune_correlated": ["station", "variable"],
    "sequence_windows": ["station", "hour"],
    "levels_known_live": ["station", "issue_hour"], "live_accuracy": ["station", "horizon"],
    "forecast_bands": ["horizon", "model"],
    "filled_series": ["station", "variable", "hour"], "neighbor_level_lags": ["station", "hour"],
    "input_drift": ["station", "variable"],
}

SCALES = ["sf0.001", "sf0.01", "odd"]


def _job(name):
    return getattr(jobs, name, None)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", [n for n in sql.names() if n in KEYS])
def test_job_matches_reference_sql(spark, name, scale):
    job = _job(name)
    if job is None:
        pytest.skip(f"{name} is not a jobs function")
    folder = tables(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    got = job(spark, folder).toPandas()
    want = duck(sql.load(name), folder)
    problems = compare(got, want, KEYS[name])
    assert not problems, "\n".join(problems)
