"""Blends of forecasts refitted every day on what was known by then.

Sums of products per day of the target hour are enough to fit both blends; those of the
days before are added up, so no forecast is read more than once however long the
fitting period is.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import add_hours
from tideline.operators.ensemble import ridge_from_moments, simplex_least_squares
from tideline.operators.forecasts import LEARNED_MODELS, aligned_forecasts


def rolling_blends(clean: DataFrame, models: Sequence[str] = LEARNED_MODELS, days: int = 30, least: int = 24, alpha: float = 1.0) -> DataFrame:
    """Weighted and stacked blends of aligned validation forecasts, fitted on the ``days`` before each forecast's day.

    A forecast counts for fitting once its target hour has passed before that day. Rows
    with fewer than ``least`` to fit on are left out.
    """
    group = ["station", "horizon"]
    # A common level is taken off before multiplying; it changes no blend.
    aligned = aligned_forecasts(clean, models).withColumn("base", F.avg("actual").over(Window.partitionBy(*group)))
    names = [*models, "actual"]
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    off = [F.col(name) - F.col("base") for name in names]
    day = lambda ts: F.unix_date(F.to_date(ts))
    daily = (aligned.groupBy(*group, day(add_hours(F.col("ts"), F.col("horizon"))).alias("day"))
             .agg(F.count("*").alias("n"), *[F.sum(x).alias(f"s{i}") for i, x in enumerate(off)],
                  *[F.sum(off[i] * off[j]).alias(f"p{i}_{j}") for i, j in pairs]))
    sums = [c for c in daily.columns if c not in (*group, "day")]
    # Days to be forecast may have no target of their own, and the other way round.
    issued = aligned.select(*group, day("ts").alias("day")).distinct().withColumn("issued", F.lit(True))
    before = Window.partitionBy(*group).orderBy("day").rangeBetween(-days, -1)
    known = (daily.join(issued, [*group, "day"], "full").select(*group, "day", "issued", *[F.sum(c).over(before).alias(c) for c in sums])
             .where((F.col("issued")) & (F.col("n") >= least)))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(models)
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                products = np.zeros((k + 1, k + 1))
                for i, j in pairs:
                    products[i, j] = products[j, i] = getattr(r, f"p{i}_{j}") / r.n
                means = np.array([getattr(r, f"s{i}") for i in range(k + 1)]) / r.n
                errors = np.hstack((np.eye(k), -np.ones((k, 1))))
                weights, _ = simplex_least_squares(errors @ products @ errors.T)
                spread = products - np.outer(means, means)
                shift, slopes, _ = ridge_from_moments(float(r.n), spread[:k, :k], spread[:k, k], spread[k, k], means[:k], means[k], alpha)
                rows.append((r.station, r.horizon, r.day, int(r.n), weights, shift, slopes))
            yield pd.DataFrame(rows, columns=["station", "horizon", "day", "n_fit", "weights", "shift", "slopes"])
    fits = known.mapInPandas(solved, "station string, horizon int, day int, n_fit long, weights array<double>, shift double, slopes array<double>")
    blend = lambda factors: sum(F.get(factors, F.lit(i)) * x for i, x in enumerate(off[:-1])) + F.col("base")
    return (aligned.withColumn("day", day("ts")).join(fits, [*group, "day"])
            .select("station", "horizon", "ts", "actual", "n_fit", blend("weights").alias("weighted"), (blend("slopes") + F.col("shift")).alias("stacked")))
