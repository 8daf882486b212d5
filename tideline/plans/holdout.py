"""Saved forecasters, applied to a later period that arrives as wide exports.

Models are fitted on the readings once and kept with their own feature lists and scales.
The later period gets its features by the same code as the readings, and every scored
period adds its forecasts to one table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import add_hours, clock_hour, ntz
from tideline.operators import boosting, recurrent
from tideline.operators.cleaning import VARIABLES, feed_extent
from tideline.operators.features import HORIZONS, share_cutoff
from tideline.operators.hourly import station_grid
from tideline.operators.models import forest
from tideline.plans.learning import WINDOWS, learning_parts, learning_table, level_changes, readings_grid, scaled_hours, station_scales
from tideline.plans.modelling import horizon_features
from tideline.session import job_folder, state_folder
from tideline.sources.commit import committed_path, list_committed, write_committed
from tideline.sources.exports import parse_wide_exports
from tideline.sources.model_store import has_model, load_model, save_model
from tideline.sources.tables import read_table

MODELS = ("persistence", "boosted_trees", "random_forest", "sequence", "ensemble")
EPOCH = "1970-01-01 00:00:00"
#: A user's model: scaled windows (hour, sample, variable), level first, to scaled levels.
Sequence = Callable[[np.ndarray], np.ndarray]


class Boosted(NamedTuple):
    features: list[str]
    edges: np.ndarray
    model: boosting.Model


# ---------------------------------------------------------------- fit and save

def save_boosted(spark: SparkSession, table: DataFrame, names: list[str], store: str) -> None:
    """One boosted model per horizon, with its ordered features and their bins."""
    if committed_path(spark, f"{store}/boosted_trees"):
        return
    learning = table.where(" or ".join(f"learns_{h}" for h in HORIZONS))
    edges = boosting.bin_edges(learning, names)
    targets = [F.when(F.col(f"learns_{h}"), F.col(f"change_{h}")).alias(f"change_{h}") for h in HORIZONS]
    rows = boosting.binned(learning.select(*names, *targets), names, [f"change_{h}" for h in HORIZONS], edges)
    own = {h: [names.index(n) for n in horizon_features(names, h)] for h in HORIZONS}
    empty = [boosting.Model(i, tuple(own[h])) for i, h in enumerate(HORIZONS)]
    known = boosting.squared_errors(rows, empty)[:, 0]
    saved = []
    for h, n, model in zip(HORIZONS, known, boosting.fit(rows, empty, len(names), boosting.Settings(l1=0.01, gamma=1e-4))):
        place = {k: i for i, k in enumerate(own[h])}
        trees = [([place.get(k, 0) for k in t.feature.tolist()], t.bin.tolist(), t.leaves.tolist()) for t in model.trees]
        if n:
            saved.append((h, [names[k] for k in own[h]], edges[own[h]].tolist(), trees))
    write_committed(spark.createDataFrame(saved, "horizon int, features array<string>, edges array<array<double>>, "
                                                 "trees array<struct<feature: array<long>, bin: array<long>, leaves: array<double>>>"),
                    f"{store}/boosted_trees")


def load_boosted(spark: SparkSession, store: str) -> dict[int, Boosted]:
    found = {}
    for r in spark.read.parquet(committed_path(spark, f"{store}/boosted_trees")).collect():
        trees = tuple(boosting.Tree(*map(np.array, t)) for t in r.trees)
        found[r.horizon] = Boosted(r.features, np.array(r.edges), boosting.Model(0, (), trees))
    return found


def save_forests(spark: SparkSession, table: DataFrame, names: list[str], store: str) -> None:
    for h in HORIZONS:
        rows = table.where(f"learns_{h} and change_{h} is not null").withColumn("target", F.col(f"change_{h}"))
        if not has_model(spark, store, f"random_forest_h{h}") and not rows.isEmpty():
            own = horizon_features(names, h)
            steps = [VectorAssembler(inputCols=own, outputCol="features"), forest({"numTrees": 20, "maxDepth": 7})]
            save_model(spark, store, f"random_forest_h{h}", Pipeline(stages=steps).fit(rows), {"horizon": h, "features": own})


def load_forests(spark: SparkSession, store: str) -> dict[int, PipelineModel]:
    return {h: load_model(spark, store, f"random_forest_h{h}")[0] for h in HORIZONS if has_model(spark, store, f"random_forest_h{h}")}


TASKS = [recurrent.Task(h, i, WINDOWS[h]) for i, h in enumerate(HORIZONS)]


def with_history(grid: DataFrame, hours: int) -> DataFrame:
    """``grid`` with ``hours`` empty hours before each gauge's first, so that its first forecasts have full windows."""
    before = (grid.groupBy("station").agg(F.min("hour").alias("first"))
              .select("station", F.explode(F.sequence(F.lit(-hours), F.lit(-1))).alias("back"), "first")
              .select("station", add_hours(F.col("first"), F.col("back")).alias("hour")))
    return before.unionByName(grid.select("station", "hour", *VARIABLES), allowMissingColumns=True)


def sequence_rows(grid: DataFrame, scales: DataFrame, part: Column, path: str) -> DataFrame:
    """Stretches whose windows end with the hour of the forecast, written once."""
    longest = max(WINDOWS.values())
    hours = scaled_hours(with_history(grid, longest), scales, part, window_end=0)
    return grid.sparkSession.read.parquet(write_committed(recurrent.stretches(hours, longest), path))


def save_sequence(spark: SparkSession, rows: DataFrame, store: str, epochs: int = 30) -> None:
    if committed_path(spark, f"{store}/sequence"):
        return
    fitted = recurrent.train(rows, TASKS, len(VARIABLES), epochs=epochs, patience=5, rate=0.02)
    write_committed(spark.createDataFrame([(t.horizon, t.length, list(VARIABLES), w.tolist()) for t, (w, _) in fitted.items()],
                                          "horizon int, window int, inputs array<string>, weights array<double>"), f"{store}/sequence")


def load_sequence(spark: SparkSession, store: str) -> dict[recurrent.Task, np.ndarray]:
    saved = {r.horizon: np.array(r.weights) for r in spark.read.parquet(committed_path(spark, f"{store}/sequence")).collect()}
    return {t: saved[t.horizon] for t in TASKS if t.horizon in saved}


# ---------------------------------------------------------------- apply

def forecasts(table: DataFrame, boosted: dict[int, Boosted], forests: dict[int, PipelineModel], sequence: DataFrame, scales: DataFrame) -> DataFrame:
    """``station``, ``horizon``, ``ts``, ``actual`` and one column per model, null where it isn't available.

    ``table``: hours to forecast from, as ``level_changes`` gives them; ``sequence``: scaled
    forecasts of the sequence model.
    """
    levels = (sequence.join(scales, "station")
              .select("station", "horizon", add_hours(ntz(EPOCH), F.col("at")).alias("ts"),
                      (F.col("forecast") * F.col("pwl_scale") + F.col("pwl_mean")).alias("sequence")))
    found = None
    for h in HORIZONS:
        rows = table.where(f"measured and change_{h} is not null")
        rows = forests[h].transform(rows).withColumnRenamed("prediction", "forest") if h in forests else rows.withColumn("forest", F.lit(None).cast("double"))
        tree = boosting.forecast(boosted[h].model, boosted[h].features, boosted[h].edges) if h in boosted else F.lit(None).cast("double")
        rows = rows.select("station", F.lit(h).alias("horizon"), F.col("hour").alias("ts"), (F.col("pwl") + F.col(f"change_{h}")).alias("actual"),
                           F.col("pwl").alias("persistence"), (F.col("pwl") + tree).alias("boosted_trees"), (F.col("pwl") + F.col("forest")).alias("random_forest"))
        found = rows if found is None else found.unionByName(rows)
    trees = F.array_compact(F.array("boosted_trees", "random_forest"))
    mean = F.when(F.size(trees) > 0, F.aggregate(trees, F.lit(0.0), lambda a, b: a + b) / F.size(trees))
    return found.join(levels, ["station", "horizon", "ts"], "left").withColumn("ensemble", mean)


def accuracy(wide: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Metrics of each model per gauge and horizon, on the same rows for all; null for one that isn't available."""
    long = wide.select("station", "horizon", "actual", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in MODELS])))
    error = F.col("actual") - F.col("prediction")
    varies = (F.min("actual") < F.max("actual")) & (F.count("prediction") > 0)
    scored = long.groupBy("station", "horizon", "model").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(error**2)).alias("rmse"), F.when(varies, 1 - F.avg(error**2) / F.var_pop("actual")).alias("r2"),
        (100 * F.avg((F.abs(error) <= tolerance).cast("double"))).alias("within_15_pct"))
    base = F.max(F.when(F.col("model") == "persistence", F.col("rmse"))).over(Window.partitionBy("station", "horizon"))
    return scored.withColumn("skill_pct", F.when(base > 0, 100 * (1 - F.col("rmse") / base)))


def later_grid(cells: DataFrame) -> DataFrame:
    """The exports' hours by gauge, with the hourly mean of every variable."""
    rows = parse_wide_exports(cells).select("station", F.trim("variable").alias("variable"), clock_hour("ts").alias("hour"),
                                            F.nanvl("value", F.lit(None).cast("double")).alias("value"))
    return station_grid(rows)


def holdout_scorecard(spark: SparkSession, root: str, sequence: Sequence | None = None) -> DataFrame:
    """Accuracy of the saved models on the later exports, beside their accuracy on the readings' validation hours.

    ``sequence`` takes the place of the saved sequence model. The later period's forecasts
    are kept, by horizon, in the table of all such runs (see ``all_forecasts``); a
    repeated run adds nothing.
    """
    fitted_on = [f"{root}/readings.parquet", f"{root}/station_links.parquet"]
    folder = job_folder(spark, "saved_models", *fitted_on)
    store = f"{folder}/models"
    raw, links = read_table(spark, root, "readings"), read_table(spark, root, "station_links")
    table, names = learning_table(spark, root)
    grid, cutoff = readings_grid(spark, root), share_cutoff(feed_extent(raw))
    scales = spark.read.parquet(write_committed(station_scales(grid, cutoff), f"{store}/scales"))
    rows = sequence_rows(grid, scales, learning_parts(cutoff), f"{folder}/stretches")
    save_boosted(spark, table, names, store)
    save_forests(spark, table, names, store)
    save_sequence(spark, rows, store)

    boosted, forests = load_boosted(spark, store), load_forests(spark, store)
    network = {task: sequence for task in TASKS} if sequence else load_sequence(spark, store)
    validation = accuracy(forecasts(table.where("scores"), boosted, forests, recurrent.forecasts(rows, network), scales))

    run = job_folder(spark, "holdout", *fitted_on, f"{root}/later_cells.parquet")
    later = later_grid(read_table(spark, root, "later_cells"))
    own_scales = later.select("station").distinct().join(scales, "station", "left").na.fill({
        f"{v}_{part}": value for v in VARIABLES for part, value in (("mean", 0.0), ("scale", 1.0))})
    always = F.array(*[F.lit(1)] * len(HORIZONS))
    changes = spark.read.parquet(write_committed(level_changes(later, links)[0], f"{run}/table"))
    found = forecasts(changes, boosted, forests, recurrent.forecasts(sequence_rows(later, own_scales, always, f"{run}/stretches"), network), own_scales)
    kept = f"{forecast_folder(spark, root)}/{run.rsplit('/', 1)[1]}{'-own' if sequence else ''}"
    found = spark.read.parquet(write_committed(found, kept, ["horizon"]))
    return (accuracy(found).join(validation.select("station", "horizon", "model", F.col("rmse").alias("validation_rmse")),
                                 ["station", "horizon", "model"], "left")
            .select("station", "horizon", "model", "n", "rmse", "r2", "within_15_pct", "skill_pct", "validation_rmse"))


def forecast_folder(spark: SparkSession, root: str) -> str:
    return f"{state_folder(spark, 'holdout_forecasts', root)}/runs"


def all_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecasts of every later period that was scored, with the ``run`` they came from."""
    parts = [(name, committed_path(spark, f"{forecast_folder(spark, root)}/{name}")) for name in list_committed(spark, forecast_folder(spark, root))]
    found = None
    for name, path in parts:
        rows = spark.read.parquet(path).withColumn("run", F.lit(name))
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        raise FileNotFoundError(f"no later period of {root} was scored yet")
    return found
