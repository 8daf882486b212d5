"""Astronomical tide of each gauge, fitted to its measured levels.

The sum of a constant and of one wave per tidal period is linear in its
coefficients, so means and covariances of the waves and the level, gathered in one
grouping per gauge, determine the least-squares fit.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import hours_since

#: Hours of the main lunar, solar, elliptic lunar and daily constituents.
PERIODS = (12.4206, 12.0, 12.6583, 23.9345)
LEAST_LEVELS = 48


def _waves(hour: Column) -> dict[str, Column]:
    angles = [hours_since(hour) * (2 * math.pi / period) for period in PERIODS]
    return {f"{name}_{i}": wave(angle) for i, angle in enumerate(angles) for name, wave in (("sin", F.sin), ("cos", F.cos))}


def fit_tides(levels: DataFrame, least: int = LEAST_LEVELS) -> DataFrame:
    """``mean_level``, and of every wave its coefficient and mean, per station with at least ``least`` levels.

    Waves that a short record can't tell apart share their part in the fit, which
    leaves the tide at the measured hours the same.
    """
    waves = list(_waves(F.col("hour")))
    pairs = list(itertools.combinations_with_replacement(range(len(waves)), 2))
    sums = (levels.select("station", "level", *[wave.alias(name) for name, wave in _waves(F.col("hour")).items()])
            .groupBy("station").agg(F.count("level").alias("n"), F.avg("level").alias("mean_level"),
                                    F.array(*[F.avg(w) for w in waves]).alias("means"),
                                    F.array(*[F.covar_pop(w, "level") for w in waves]).alias("with_level"),
                                    F.array(*[F.covar_pop(waves[i], waves[j]) for i, j in pairs]).alias("with_waves"))
            .where(F.col("n") >= least))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for with_waves, with_level in zip(batch["with_waves"], batch["with_level"]):
                matrix = np.zeros((len(waves), len(waves)))
                for (i, j), value in zip(pairs, with_waves):
                    matrix[i, j] = matrix[j, i] = value
                found.append(np.linalg.pinv(matrix, rcond=1e-13, hermitian=True) @ with_level)
            yield batch[["station", "mean_level", "means"]].assign(coefficients=found)
    return sums.mapInPandas(solved, "station string, mean_level double, means array<double>, coefficients array<double>")


def tide_and_surge(levels: DataFrame, least: int = LEAST_LEVELS) -> DataFrame:
    """Each measured hourly ``level`` split into the tide and the rest, which the weather drives.

    ``levels``: one row per station and hour with a level. Stations with fewer than
    ``least`` are left out.
    """
    tide = F.col("mean_level") + sum(
        F.get("coefficients", F.lit(i)) * (wave - F.get("means", F.lit(i))) for i, wave in enumerate(_waves(F.col("hour")).values()))
    return (levels.join(fit_tides(levels, least), "station").select("station", "hour", "level", tide.alias("tide"))
            .withColumn("surge", F.col("level") - F.col("tide")))
