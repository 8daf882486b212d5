"""Forecast-log cleaning, layout and sampling.

The forecast log holds rows written by several model runs, with model names
spelled in several ways and some runs appended twice. Cleaning maps every
spelling to a canonical lower-case name and keeps one row per
``(station, split, horizon, model, ts)`` -- the row of the greatest
``run_id`` when a key came from several runs, which also counts exact
repeats once.

Partitioning: cleaned forecasts are hash-partitioned by
``(station, split, horizon)``. Every later aggregate (per model) and every
cross-model join (on the issue time) groups by a superset of those keys, so
the whole scoring pipeline runs on that single exchange. A group holds at
most one row per model and hour of its period, so no group grows with the
size of the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import add_hours

# Stored model spellings and their canonical names; any other spelling is
# lower-cased.
MODEL_ALIASES = {
    "XGBoost": "xgboost",
    "xgb": "xgboost",
    "Random Forest": "random_forest",
    "RF": "random_forest",
    "LSTM": "lstm",
    "GNN": "gnn",
    "Persistence": "persistence",
    "Ensemble_Stacking": "ensemble_stacking",
    "Stacking": "ensemble_stacking",
}

LEARNED_MODELS = ("xgboost", "random_forest", "lstm", "gnn")
HOLDOUT_MODELS = ("persistence", "xgboost", "random_forest", "lstm", "ensemble")
FORECAST_KEY = ("station", "split", "horizon", "model", "ts")
GROUP_KEY = ("station", "split", "horizon", "model")


def canonical_model(col: Column, aliases: dict[str, str] = MODEL_ALIASES) -> Column:
    """Canonical model name for a stored spelling."""
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.element_at(mapping, col), F.lower(col))


def clean_forecasts(log: DataFrame) -> DataFrame:
    """One row per forecast key with canonical model names.

    Columns: station, split, horizon, model, ts, actual, prediction, run_id.
    """
    canon = log.select("station", "split", "horizon", canonical_model(F.col("model")).alias("model"),
                       "ts", "actual", "prediction", "run_id")
    keyed = canon.repartition("station", "split", "horizon").groupBy(*FORECAST_KEY).agg(
        F.max_by(F.struct("actual", "prediction", "run_id"),
                 F.struct("run_id", "actual", "prediction")).alias("w"))
    return keyed.select(*FORECAST_KEY, F.col("w.actual").alias("actual"),
                        F.col("w.prediction").alias("prediction"), F.col("w.run_id").alias("run_id"))


def scored(clean: DataFrame) -> DataFrame:
    """Rows with a prediction, which is what every accuracy metric uses."""
    return clean.where(F.col("prediction").isNotNull())


def canonical_forecasts(log: DataFrame) -> DataFrame:
    """Per split and stored spelling: its canonical name, stored rows and
    distinct rows."""
    cols = ["station", "split", "horizon", "model", "ts", "actual", "prediction", "run_id"]
    per_row = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("split", F.col("model").alias("raw_model")).agg(
        F.sum("copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).select("split", "raw_model", canonical_model(F.col("raw_model")).alias("model"),
             "n_rows", "n_distinct")


def publish_forecasts(clean: DataFrame) -> DataFrame:
    """Clean forecasts with their target time, ready to be written by split
    and horizon."""
    return clean.select("station", "split", "horizon", "model", "ts",
                        add_hours(F.col("ts"), F.col("horizon")).alias("target_ts"),
                        "actual", "prediction", "run_id")


def forecast_residuals(clean: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Signed and absolute error (m), error in cm, and the tolerance flag."""
    e = F.col("actual") - F.col("prediction")
    return clean.select("station", "split", "horizon", "model", "ts",
                        e.alias("error"), F.abs(e).alias("abs_error"), (e * 100.0).alias("error_cm"),
                        (F.abs(e) <= tolerance).alias("within_15"))


def side_by_side(clean: DataFrame, split: str, models: Sequence[str], keep: Column | None = None,
                 actual_from: str | None = None) -> DataFrame:
    """One row per (station, horizon, ts) of ``split`` with one prediction
    column per model; ``_has_<m>`` tells whether the model has a row."""
    rows = clean.where((F.col("split") == split) & F.col("model").isin(*models))
    actual = (F.max(F.when(F.col("model") == actual_from, F.col("actual"))) if actual_from
              else F.max("actual"))
    wide = rows.groupBy("station", "horizon", "ts").agg(
        actual.alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in models],
        *[F.max(F.when(F.col("model") == m, F.lit(True))).alias(f"_has_{m}") for m in models])
    if keep is not None:
        wide = wide.where(keep)
    return wide


def aligned_forecasts(clean: DataFrame, models: Sequence[str] = LEARNED_MODELS) -> DataFrame:
    """Validation issue times where every learned model has a prediction."""
    keep = F.lit(True)
    for m in models:
        keep = keep & F.col(m).isNotNull()
    wide = side_by_side(clean, "validation", models, keep)
    return wide.select("station", "horizon", "ts", "actual", *models)


def pad_forecasts(clean: DataFrame, models: Sequence[str] = HOLDOUT_MODELS) -> DataFrame:
    """Holdout forecasts side by side on the baseline's issue times."""
    wide = side_by_side(clean, "holdout", models, F.col("_has_persistence").isNotNull(),
                        actual_from="persistence")
    return wide.select("station", "horizon", "ts", "actual", *models)


def first_rows(clean: DataFrame, rows: int = 168) -> DataFrame:
    """The first ``rows`` forecasts by issue time of every model group."""
    w = Window.partitionBy(*GROUP_KEY).orderBy("ts")
    return clean.select("station", "split", "horizon", "model", "ts", "actual", "prediction",
                        F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= rows).drop("_rn")


def scatter_sample(clean: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Up to ``n`` scored rows per model group, drawn without replacement.

    Rows are ordered by a seeded hash of their key, so the same seed draws
    the same rows on any cluster layout.
    """
    w = Window.partitionBy(*GROUP_KEY).orderBy("_r", "ts")
    r = F.xxhash64(F.lit(seed), *[F.col(c) for c in FORECAST_KEY])
    return scored(clean).select("station", "split", "horizon", "model", "ts", "actual", "prediction",
                                r.alias("_r")) \
        .select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= n) \
        .drop("_r", "_rn")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` (a table that repeats rows per
    key, such as an appended results table)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).drop("_rn")
