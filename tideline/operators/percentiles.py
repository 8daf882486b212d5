"""Exact percentiles of groups of any size, without holding a group's values together.

Values become integers in the same order. Each pass counts how many values have which
next 16 bits, which tells where a wanted rank lies; four passes fix all 64 bits. Tasks
count before they send anything, so a group with most of the rows costs no more than
others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tideline.session import checkpoint_root

DIGIT = 16


@F.arrow_udf(LongType())
def in_order(values: pa.Array) -> pa.Array:
    """Integers in the order of the (non-null) doubles."""
    bits = (values.to_numpy(zero_copy_only=False).astype(float) + 0.0).view(np.int64)
    return pa.array(np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits))


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """``keys``, ``n`` and ``percentiles``: the exact values at the given shares of each group's sorted values.

    A share p lies at position p (n - 1), counted from 0, and between two values on the
    line that joins them. Null values don't count; keys must not be null.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"), in_order(value).alias("place")).checkpoint()
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n")).checkpoint()
    positions = F.array(*[f(F.lit(p) * (F.col("n") - 1)) for p in shares for f in (F.floor, F.ceil)])
    wanted = sizes.select(*keys, F.explode(F.array_distinct(positions)).alias("rank"), F.lit(0).cast("long").alias("below"))
    bits, known = 64, []
    while bits:
        bits -= DIGIT
        found = rows
        if known:
            found = (rows.withColumn("prefix", F.shiftright("place", bits + DIGIT))
                     .join(wanted.select(*keys, "prefix").distinct(), [*keys, "prefix"], "left_semi"))
        counts = (found.groupBy(*keys, *known, F.shiftright("place", bits).alias("next"))
                  .agg(F.count("*").alias("count"), F.min("value").alias("value")))
        upward = Window.partitionBy(*keys, "rank").orderBy("next")
        wanted = (wanted.drop("value").join(counts, [*keys, *known]).withColumn("upto", F.col("below") + F.sum("count").over(upward))
                  .where("upto > rank and upto - count <= rank")
                  .select(*keys, "rank", (F.col("upto") - F.col("count")).alias("below"), F.col("next").alias("prefix"), "value").checkpoint())
        known = ["prefix"]
    values = wanted.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def percentile(share: float):
        position = F.lit(share) * (F.col("n") - 1)
        low, high = F.col("at")[F.floor(position)], F.col("at")[F.ceil(position)]
        return low + (high - low) * (position - F.floor(position))
    return sizes.join(values, list(keys)).select(*keys, "n", F.array(*map(percentile, shares)).alias("percentiles"))


def forecast_bands(clean: DataFrame, share: float = 0.95, slack: float = 1e-9) -> DataFrame:
    """The band that holds ``share`` of each model's validation errors, and how many holdout errors stay in it.

    ``clean``: forecasts as ``clean_forecasts`` gives them. Errors that differ from a
    bound by less than ``slack`` metres lie on it.
    """
    errors = clean.where("prediction is not null").select("horizon", "model", "split", (F.col("actual") - F.col("prediction")).alias("error"))
    bands = exact_percentiles(errors.where("split = 'validation'"), ["horizon", "model"], "error", [(1 - share) / 2, 0.5, (1 + share) / 2])
    low, middle, high = (F.get("percentiles", F.lit(i)).alias(name) for i, name in enumerate(("low", "middle", "high")))
    bands = bands.select("horizon", "model", "n", low, middle, high)
    holdout = (errors.where("split = 'holdout'").join(bands, ["horizon", "model"])
               .groupBy("horizon", "model").agg(F.count("*").alias("holdout_n"),
                                                F.count_if(F.col("error").between(F.col("low") - slack, F.col("high") + slack)).alias("inside")))
    return (bands.join(holdout, ["horizon", "model"], "left")
            .select("horizon", "model", "n", "low", "middle", "high", F.coalesce("holdout_n", F.lit(0).cast("long")).alias("holdout_n"),
                    (100.0 * F.col("inside") / F.col("holdout_n")).alias("covered_pct")))
