"""How far a later period's sensor values have moved from those that models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import checkpoint_root

SERIES = ("station", "variable")


def input_drift(training: DataFrame, later: DataFrame) -> DataFrame:
    """Per series: ``n_train`` and ``n_later`` values, the ``shift`` of the mean and the ``distance`` of the distributions.

    Both inputs have ``station``, ``variable`` and ``value``; nulls don't count. ``shift``
    is in standard deviations of the training values, null if these are all equal.
    ``distance`` is the largest difference between the shares of values up to any x
    (the Kolmogorov-Smirnov statistic). Both are null if a period has no value.

    Equal values are counted first. Each series is then cut into stretches of a tenth of
    a unit: the shares at a stretch's start come from the totals of those before it, so
    a series with most of the rows is worked on by many tasks.
    """
    checkpoint_root(training.sparkSession)
    side = lambda rows, train: rows.where("value is not null").select(*SERIES, "value", F.lit(train).alias("train"))
    keys = [*SERIES, "stretch"]
    counts = (side(training, 1).unionByName(side(later, 0)).groupBy(*SERIES, F.round("value", 1).alias("stretch"), "value")
              .agg(F.sum("train").alias("train"), F.sum(1 - F.col("train")).alias("later")).checkpoint())

    series = Window.partitionBy(*SERIES)
    before = series.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    periods = ("train", "later")
    stretches = counts.groupBy(*keys).agg(*[f for p in periods for f in (
        F.sum(p).alias(p), F.sum(F.when(F.col(p) > 0, F.col("value") * F.col(p))).alias(f"sum_{p}"))])
    stretches = stretches.select(*keys, *[f for p in periods for f in (
        F.coalesce(F.sum(p).over(before), F.lit(0)).alias(f"before_{p}"), F.sum(p).over(series).alias(f"n_{p}"),
        F.try_divide(F.sum(f"sum_{p}").over(series), F.sum(p).over(series)).alias(f"mean_{p}"))])

    upward = Window.partitionBy(*keys).orderBy("value")
    share = lambda p: F.try_divide(F.col(f"before_{p}") + F.sum(p).over(upward), F.col(f"n_{p}"))
    square = F.col("train") * (F.col("value") - F.col("mean_train")) ** 2
    learned = F.when(F.col("train") > 0, F.col("value"))
    found = (counts.join(stretches, keys)
             .select(*SERIES, *[f"{name}_{p}" for name in ("n", "mean") for p in periods], F.abs(share("train") - share("later")).alias("apart"),
                     F.when(F.col("train") > 0, square).alias("square"), learned.alias("learned"))
             .groupBy(*SERIES).agg(*[F.first(f"{name}_{p}").alias(f"{name}_{p}") for name in ("n", "mean") for p in periods],
                                   F.max("apart").alias("distance"), F.sum("square").alias("squares"),
                                   (F.min("learned") < F.max("learned")).alias("varies")))
    deviation = F.sqrt(F.try_divide("squares", "n_train"))
    return found.select(*SERIES, "n_train", "n_later",
                        F.when(F.col("varies"), F.try_divide(F.col("mean_later") - F.col("mean_train"), deviation)).alias("shift"), "distance")
