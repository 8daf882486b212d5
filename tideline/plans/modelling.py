"""Modelling jobs: feature table, forecasters, tuning, saved-model scoring,
batch scoring of user models, backtest and holdout report.

The feature table is built once per input and written to the shared
checkpoint folder; every model fit reads that table, so repeated MLlib
passes never recompute the cleaning and feature windows and a lost
executor only costs the partitions of that table it held.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import ensemble, forecasts, models, scoring, spatial
from tideline.operators.cleaning import latest_readings
from tideline.operators.hourly import station_grid
from tideline.operators.modelling import features_of, filled_hours, usable_hours
from tideline.session import job_folder
from tideline.sources import exports
from tideline.sources.commit import committed_path, read_committed, write_committed
from tideline.sources.model_store import has_model, load_model, manifest_table, save_model, write_manifest
from tideline.sources.tables import read_table

# Features left out at longer horizons: the most recent level changes and
# short rolling statistics, which mostly echo persistence.
HORIZON_EXCLUDES = {
    1: (),
    6: ("dlag_1", "dlag_2", "dlag_3", "dmean_6", "std_6"),
    12: ("dlag_1", "dlag_2", "dlag_3", "dmean_6", "std_6", "dlag_6", "dmean_12", "std_12"),
}
LEARNED = ("boosted_trees", "random_forest", "sequence_24", "graph")


def horizon_features(kept: Sequence[str], horizon: int) -> list[str]:
    return [f for f in kept if f not in HORIZON_EXCLUDES.get(horizon, ())]


# ---------------------------------------------------------------- feature table

def feature_table(grid: DataFrame, links: DataFrame, folder: str, train_share: float = 0.75,
                  warmup: int = 48) -> tuple[DataFrame, dict[int, list[str]]]:
    """Write (once) and read back the labelled, split feature table, and the
    pruned feature list of each horizon.

    The filled hours, a few columns, are written before it: the cutoff, the features
    and the graph's nodes all start from them.
    """
    spark = grid.sparkSession
    hours = spark.read.parquet(write_committed(filled_hours(grid), f"{folder}/hours"))
    table, names = features_of(hours, links, warmup=warmup)
    table = models.with_labels(models.with_split(table, models.span_cutoff(usable_hours(hours, warmup), train_share)))
    data = write_committed(table, f"{folder}/feature_table")
    stored = spark.read.parquet(data)
    manifest = f"{folder}/manifest"
    if committed_path(spark, manifest) is None:
        train = stored.where(F.col("split") == "train")
        kept = models.prune_features(train, names)
        write_manifest(spark, manifest, {h: horizon_features(kept, h) for h in models.HORIZONS})
    lists = {}
    for r in manifest_table(spark, manifest).orderBy("horizon", "position").collect():
        lists.setdefault(r["horizon"], []).append(r["feature"])
    return stored, lists


def readings_feature_table(spark: SparkSession, root: str) -> tuple[DataFrame, dict[int, list[str]], str]:
    folder = job_folder(spark, "feature_table", root)
    grid = station_grid(latest_readings(read_table(spark, root, "readings")))
    table, lists = feature_table(grid, read_table(spark, root, "station_links"), folder)
    return table, lists, folder


def graph_nodes(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    """Node vectors of all gauges, scaled on the training period of the feature ``table``; written once.

    Gaps take earlier values only, so that no forecast sees what comes after it.
    """
    hours = read_committed(spark, f"{folder}/hours")
    return spark.read.parquet(write_committed(models.scaled_nodes(hours, models.span_cutoff(table)), f"{folder}/nodes"))


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: station, hour, split, level, labels and the
    features kept for the 1-hour horizon."""
    table, lists, _ = readings_feature_table(spark, root)
    labels = [c for c in table.columns if c.startswith("label_")]
    return table.select("station", "hour", "split", "pwl", *labels, *lists[1])


def feature_manifest(spark: SparkSession, root: str) -> DataFrame:
    _, _, folder = readings_feature_table(spark, root)
    return manifest_table(spark, f"{folder}/manifest")


# ---------------------------------------------------------------- forecasters

def _fit_family(table: DataFrame, lists: dict[int, list[str]], family: str) -> dict:
    make = models.gbt if family == "boosted_trees" else models.forest
    out = {}
    for h, feats in lists.items():
        out.update(models.fit_horizon_models(table, feats, make, horizons=(h,)))
    return out


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Validation forecasts of one boosted-tree model per horizon (seed 42)."""
    table, lists, _ = readings_feature_table(spark, root)
    return models.validation_forecasts(table, _fit_family(table, lists, "boosted_trees"), "boosted_trees")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Validation forecasts of one random forest per horizon (seed 42)."""
    table, lists, _ = readings_feature_table(spark, root)
    return models.validation_forecasts(table, _fit_family(table, lists, "random_forest"), "random_forest")


def tune_models(spark: SparkSession, root: str, trials: int = 3) -> DataFrame:
    """Search settings for both tree families at every horizon; one row per trial.

    Each horizon uses its own features. The best model is saved as
    ``tuned_<family>_h<horizon>`` in the model store beside the feature table. A
    ``stopped`` trial has the error of its first, short attempt.
    """
    table, lists, folder = readings_feature_table(spark, root)
    rows = []
    for family in ("gbt", "forest"):
        for h, features in lists.items():
            found, model = models.tune(table, features, family, h, trials)
            if model:
                save_model(spark, f"{folder}/model_store", f"tuned_{family}_h{h}", model, {"family": family, "horizon": h, "features": features})
                best = min((t for t in found if not t.stopped), key=lambda t: t.error)
                rows += [(family, h, i, json.dumps(t.settings, sort_keys=True), t.error, t.stopped, t is best) for i, t in enumerate(found)]
    return spark.createDataFrame(rows, "family string, horizon int, trial int, params string, validation_rmse double, stopped boolean, best boolean")


def fit_sequence_forecaster(spark: SparkSession, root: str, length: int = 24) -> DataFrame:
    table, _, _ = readings_feature_table(spark, root)
    return models.fit_sequence_forecaster(table, length)[1]


def fit_graph_forecaster(spark: SparkSession, root: str, hops: int = 2) -> DataFrame:
    table, _, folder = readings_feature_table(spark, root)
    edges = spatial.station_graph(read_table(spark, root, "station_links"))
    return models.fit_graph_forecaster(table, graph_nodes(spark, table, folder), edges, hops)


def score_sequence_batches(spark: SparkSession, root: str, length: int = 24) -> DataFrame:
    """Score validation windows with a user-style batch predictor (here the
    fitted sequence model's coefficients) in Arrow batches, and map the
    predicted change back to a level."""
    table, _, _ = readings_feature_table(spark, root)
    wins = models.sequence_table(table, length)
    fitted, _ = models.fit_windows(wins, length)
    parts = []
    for h, m in fitted.items():
        fn = models.linear_predict_fn(m.coefficients.toArray(), float(m.intercept))
        rows = models.training_rows(wins, h, "validation")
        scored = models.score_windows(rows, fn, length, len(models.VARIABLES))
        parts.append(scored.select("station", F.lit(h).alias("horizon"), F.col("hour").alias("ts"),
                                   F.col(f"label_{h}").alias("actual"),
                                   (F.col("pwl") + F.col("model_output")).alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def neighbor_attention(spark: SparkSession, root: str, hops: int = 3) -> DataFrame:
    """Scaled node vectors of every gauge mixed over ``hops`` of the graph."""
    table, _, folder = readings_feature_table(spark, root)
    edges = spatial.station_graph(read_table(spark, root, "station_links"))
    return spatial.neighbor_attention(graph_nodes(spark, table, folder), edges, hops)


# ---------------------------------------------------------------- saved models

def save_tree_models(spark: SparkSession, table: DataFrame, lists: dict[int, list[str]], store: str) -> None:
    for family in ("boosted_trees", "random_forest"):
        for h, feats in lists.items():
            name = f"{family}_h{h}"
            if has_model(spark, store, name):
                continue
            if models.training_rows(table, h, "train").limit(1).count() == 0:
                continue
            fitted = _fit_family(table, {h: feats}, family)[h]
            save_model(spark, store, name, fitted, {"family": family, "horizon": h, "features": feats})


def score_stored(spark: SparkSession, table: DataFrame, store: str, split: str,
                 horizons: Sequence[int] = models.HORIZONS) -> DataFrame | None:
    """Forecast rows of every stored tree model on ``split`` rows."""
    parts = []
    for family in ("boosted_trees", "random_forest"):
        for h in horizons:
            name = f"{family}_h{h}"
            if not has_model(spark, store, name):
                continue
            model, meta = load_model(spark, store, name)
            parts.append(models.forecast_rows(model, models.training_rows(table, h, split), h, family, split))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save per-horizon tree models, load them back, score the later
    period and append the forecasts to the forecast table."""
    table, lists, folder = readings_feature_table(spark, root)
    store = f"{folder}/model_store"
    save_tree_models(spark, table, lists, store)
    new = score_stored(spark, table, store, "validation")
    appended = new.withColumn("run_id", F.lit("scored"))
    path = write_committed(appended, f"{folder}/forecast_table/appended")
    return spark.read.parquet(path).select("station", "split", "horizon", "model", "ts", "actual", "prediction")


# ---------------------------------------------------------------- backtest

def _blend_rows(fc: DataFrame, fit_rows: DataFrame, eval_rows: DataFrame) -> DataFrame:
    """Mean, weighted and stacked blends fitted on ``fit_rows`` and applied
    to ``eval_rows`` (both in forecast-log shape)."""
    weights = ensemble.ensemble_weighted(fit_rows, LEARNED)
    stack = ensemble.ensemble_stacked(fit_rows, LEARNED)
    wide = forecasts.side_by_side(eval_rows, "validation", LEARNED).where(
        " AND ".join(f"{m} IS NOT NULL" for m in LEARNED))
    mean = sum((F.col(m) for m in LEARNED), F.lit(0.0)) / len(LEARNED)
    wsum = sum((F.col(f"w_{m}") * F.col(m) for m in LEARNED), F.lit(0.0))
    ssum = F.col("intercept") + sum((F.col(f"c_{m}") * F.col(m) for m in LEARNED), F.lit(0.0))
    j = wide.join(weights, ["station", "horizon"], "left").join(stack, ["station", "horizon"], "left")
    base = ["station", F.lit("validation").alias("split"), "horizon"]
    return (j.select(*base, F.lit("ensemble_mean").alias("model"), "ts", "actual", mean.alias("prediction"))
            .unionByName(j.select(*base, F.lit("ensemble_weighted").alias("model"), "ts", "actual",
                                  wsum.alias("prediction")))
            .unionByName(j.select(*base, F.lit("ensemble_stacked").alias("model"), "ts", "actual",
                                  ssum.alias("prediction"))))


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fit every forecaster per horizon, blend them, score on validation and
    mark the best model per gauge and horizon.

    Blends are fitted on the first half of the validation period and every
    model is scored on the second half, so no blend is scored on the rows
    it was fitted on.
    """
    table, lists, folder = readings_feature_table(spark, root)
    edges = spatial.station_graph(read_table(spark, root, "station_links"))
    members = [
        models.validation_forecasts(table, _fit_family(table, lists, "boosted_trees"), "boosted_trees"),
        models.validation_forecasts(table, _fit_family(table, lists, "random_forest"), "random_forest"),
        models.fit_sequence_forecaster(table, 24)[1],
        models.fit_graph_forecaster(table, graph_nodes(spark, table, folder), edges, 2),
        models.persistence_rows(table),
    ]
    fc = members[0]
    for m in members[1:]:
        fc = fc.unionByName(m)
    fc_path = write_committed(fc.withColumn("run_id", F.lit("backtest")), f"{folder}/backtest/forecasts")
    fc = spark.read.parquet(fc_path)
    val = fc.where(F.col("split") == "validation")
    mid = models.span_cutoff(val.withColumnRenamed("ts", "hour"), 0.5)
    fit_rows, eval_rows = val.where(F.col("ts") < mid), val.where(F.col("ts") >= mid)
    blends = _blend_rows(fc, fit_rows, eval_rows)
    scored_rows = eval_rows.select(*blends.columns).unionByName(blends).withColumn("run_id", F.lit("backtest"))
    metrics = scoring.score_forecasts(scored_rows)
    best = scoring.best_model(scored_rows).select("station", "split", "horizon",
                                                  F.col("model").alias("_best"))
    return metrics.join(best, ["station", "split", "horizon"], "left").select(
        *metrics.columns, (F.col("model") == F.col("_best")).alias("is_best"))


# ---------------------------------------------------------------- holdout

def holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild features from the wide exports, fit and save tree models on
    the earliest half, score the middle quarter (validation) and the last
    quarter (holdout), blend the tree models available per row, and set each
    model's holdout accuracy beside its validation accuracy."""
    folder = job_folder(spark, "holdout_report", root)
    long = exports.parse_wide_exports(read_table(spark, root, "export_cells"))
    clean = long.groupBy("station", "variable", "ts").agg(F.avg("value").alias("value")) \
                .withColumn("hour", F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.dayofmonth("ts"),
                                                         F.hour("ts"), F.lit(0), F.lit(0)))
    grid = station_grid(clean)
    hours = spark.read.parquet(write_committed(filled_hours(grid), f"{folder}/hours"))
    table, names = features_of(hours, read_table(spark, root, "station_links"), warmup=24)
    c1, c2 = (models.span_cutoff(usable_hours(hours, 24), share) for share in (0.5, 0.75))
    table = table.withColumn("split", F.when(F.col("hour") < c1, "train")
                             .when(F.col("hour") < c2, "validation").otherwise("holdout"))
    table = models.with_labels(table)
    stored = spark.read.parquet(write_committed(table, f"{folder}/feature_table"))
    feats = {h: horizon_features(names, h) for h in models.HORIZONS}
    store = f"{folder}/model_store"
    save_tree_models(spark, stored, feats, store)
    parts = [p for p in (score_stored(spark, stored, store, "validation"),
                         score_stored(spark, stored, store, "holdout")) if p is not None]
    parts += [models.persistence_rows(stored, split="validation"), models.persistence_rows(stored, split="holdout")]
    fc = parts[0]
    for p in parts[1:]:
        fc = fc.unionByName(p)
    fc = fc.withColumn("run_id", F.lit("holdout"))
    trees = fc.where(F.col("model").isin("boosted_trees", "random_forest"))
    blend = trees.groupBy("station", "split", "horizon", "ts").agg(
        F.max("actual").alias("actual"), F.avg("prediction").alias("prediction")) \
        .select("station", "split", "horizon", F.lit("ensemble").alias("model"), "ts", "actual", "prediction",
                F.lit("holdout").alias("run_id"))
    allfc = fc.unionByName(blend)
    return scoring.compare_splits(allfc)


def feature_groups(spark: SparkSession, root: str) -> DataFrame:
    """How many of the kept features each horizon has from every group.

    A group of which nothing was kept counts 0.
    """
    table, lists, _ = readings_feature_table(spark, root)
    groups = {f.name: f.metadata["group"] for f in table.schema if "group" in f.metadata}
    kept = {h: [groups[name] for name in names] for h, names in lists.items()}
    return spark.createDataFrame([(h, g, names.count(g)) for h, names in kept.items() for g in sorted(set(groups.values()))],
                                 "horizon int, group string, n_features long")
