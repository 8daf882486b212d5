"""Per-station hourly features over the complete station grid.

Every function takes the output of :func:`tideline.operators.hourly.station_grid`
(one row per station and hour, variables as columns, no hour missing between a
station's first and last hour), so a lag of k rows is a lag of k hours. All
windows share the same ``partitionBy('station').orderBy('hour')`` spec, so
Catalyst plans the features of one ``select`` with a single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.tide import lunar_cycle as lunar_cols
from tideline.functions.tide import tidal_harmonics as tidal_cols
from tideline.functions.time import add_hours, calendar_parts, cyclical, hours_between, ntz
from tideline.functions.wind import wind_components as wind_cols
from tideline.functions.wind import wind_stress as stress_col
from tideline.operators.cleaning import VARIABLES



def grid_window() -> Window:
    """Station-ordered window over the complete station grid."""
    return Window.partitionBy("station").orderBy("hour")


TARGET_LAGS = (1, 2, 3, 6, 12, 24, 48)
ROLLING_SIZES = (6, 12, 24)
HORIZONS = (1, 6, 12)
DEFAULT_SPLIT_CUTOFF = "2024-01-01 00:00:00"


def lag_of(col: str, k: int) -> Column:
    return F.lag(col, k).over(grid_window())


def tidal_harmonics(grid: DataFrame) -> DataFrame:
    return grid.select("station", "hour", *[c.alias(n) for n, c in tidal_cols("hour").items()])


def lunar_cycle(grid: DataFrame) -> DataFrame:
    return grid.select("station", "hour", *[c.alias(n) for n, c in lunar_cols("hour").items()])


def wind_components(grid: DataFrame, convention: str = "math") -> DataFrame:
    cols = wind_cols(F.col("wsd"), F.col("wdr"), convention)
    return grid.select("station", "hour", *[c.alias(n) for n, c in cols.items()])


def wind_stress(grid: DataFrame, scale: float = 1.0) -> DataFrame:
    return grid.select("station", "hour", stress_col(F.col("wsd"), scale).alias("wind_stress"))


def lag_features(grid: DataFrame, col: str = "pwl", lags: Sequence[int] = TARGET_LAGS) -> DataFrame:
    return grid.select("station", "hour", col, *[lag_of(col, k).alias(f"lag_{k}") for k in lags])


def rate_of_change(grid: DataFrame) -> DataFrame:
    """``x - x[k hours earlier]``, not divided by k."""
    spec = [("bpr", 1), ("bpr", 3), ("bpr", 6), ("pwl", 1), ("pwl", 6)]
    return grid.select("station", "hour",
                       *[(F.col(c) - lag_of(c, k)).alias(f"{c}_change_{k}h") for c, k in spec])


def pressure_acceleration(grid: DataFrame) -> DataFrame:
    b1, b2 = lag_of("bpr", 1), lag_of("bpr", 2)
    return grid.select("station", "hour", ((F.col("bpr") - b1) - (b1 - b2)).alias("bpr_accel"))


def rolling_prior_stats(grid: DataFrame, col: str = "pwl", sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """Mean and sample deviation of the n hours before each hour; null
    unless all n lie in the grid and have values."""
    out = []
    for n in sizes:
        frame = grid_window().rowsBetween(-n, -1)
        full = F.count(col).over(frame) == n
        out += [F.when(full, F.avg(col).over(frame)).alias(f"mean_{n}"),
                F.when(full, _std_over(col, frame)).alias(f"std_{n}")]
    return grid.select("station", "hour", *out)


def rolling_trailing_stats(grid: DataFrame, col: str = "pwl", sizes: Sequence[int] = ROLLING_SIZES) -> DataFrame:
    """Mean and sample deviation over this hour and the n-1 before it,
    partial windows allowed; the deviation of one value is 0."""
    out = []
    for n in sizes:
        frame = grid_window().rowsBetween(-(n - 1), 0)
        cnt = F.count(col).over(frame)
        out += [F.avg(col).over(frame).alias(f"mean_{n}"),
                F.when(cnt == 1, F.lit(0.0)).when(cnt > 1, _std_over(col, frame)).alias(f"std_{n}")]
    return grid.select("station", "hour", *out)


def _std_over(col: str, frame: Window) -> Column:
    """Sample deviation over a frame, exactly 0 when all values are equal."""
    return F.when(F.min(col).over(frame) == F.max(col).over(frame), F.lit(0.0)) \
            .otherwise(F.stddev_samp(col).over(frame))


def drop_warmup(grid: DataFrame, rows: int = 48) -> DataFrame:
    """Drop each station's first ``rows`` grid hours."""
    return grid.select("station", "hour", "pwl", F.row_number().over(grid_window()).alias("_rn")) \
               .where(F.col("_rn") > rows).drop("_rn")


def share_cutoff(extent: DataFrame, share: float = 0.75) -> Column:
    """The hour before which ``share`` of the clock hours from the first to the last ``hour`` of ``extent`` lie."""
    hours = F.floor((hours_between(F.min("hour"), F.max("hour")) + 1) * share)
    return extent.agg(add_hours(F.min("hour"), hours).alias("cutoff")).scalar()


def split_of(cutoff: Column | str = DEFAULT_SPLIT_CUTOFF, col: str = "hour") -> Column:
    cutoff = ntz(cutoff) if isinstance(cutoff, str) else cutoff
    return F.when(F.col(col) < cutoff, F.lit("train")).otherwise(F.lit("validation"))


def time_split(grid: DataFrame, cutoff: Column | str) -> DataFrame:
    return grid.select("station", "hour", split_of(cutoff).alias("split"), "pwl")


def horizon_labels(grid: DataFrame, horizons: Sequence[int] = HORIZONS,
                   cutoff: str = DEFAULT_SPLIT_CUTOFF, col: str = "pwl") -> DataFrame:
    """Value h hours ahead, only when that hour is in the same split."""
    staged = grid.select("station", "hour", split_of(cutoff).alias("split"), F.col(col).alias("current"))
    w = grid_window()
    ahead = staged.select("*", *[F.when(F.lead("split", h).over(w) == F.col("split"),
                                        F.lead("current", h).over(w)).alias(f"_l{h}") for h in horizons])
    labels = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_l{h}").alias("label")) for h in horizons])
    return ahead.select("station", "hour", "split", "current", F.inline(labels)) \
                .where(F.col("label").isNotNull()) \
                .select("station", "hour", F.col("horizon").cast("int"), "split", "current", "label")


def persistence_forecast(grid: DataFrame, horizons: Sequence[int] = HORIZONS, col: str = "pwl") -> DataFrame:
    """Predict that the current level holds h hours ahead."""
    ahead = grid.select("station", F.col("hour").alias("ts"), F.col(col).alias("prediction"),
                        *[F.lead(col, h).over(grid_window()).alias(f"_a{h}") for h in horizons])
    pairs = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_a{h}").alias("actual")) for h in horizons])
    return ahead.select("station", "ts", "prediction", F.inline(pairs)) \
                .where(F.col("prediction").isNotNull() & F.col("actual").isNotNull()) \
                .select("station", "ts", F.col("horizon").cast("int"), "prediction", "actual")


def split_metadata(grid: DataFrame, cutoff: str = DEFAULT_SPLIT_CUTOFF) -> DataFrame:
    return grid.where(F.col("pwl").isNotNull()) \
               .groupBy("station", split_of(cutoff).alias("split")) \
               .agg(F.count(F.lit(1)).alias("n_hours"), F.min("hour").alias("first_hour"),
                    F.max("hour").alias("last_hour"))


def standardize_features(grid: DataFrame, cutoff: Column | str, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Per station and variable: mean and population deviation on training
    hours (scale 1 for a constant series)."""
    train = grid.where(split_of(cutoff) == "train")
    long = train.select("station", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables])))
    stats = long.where(F.col("value").isNotNull()).groupBy("station", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sd"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    scale = F.when((F.col("lo") == F.col("hi")) | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd"))
    return stats.select("station", "variable", "n", "mean", scale.alias("scale"))


def sequence_windows(grid: DataFrame, length: int = 24, features: Sequence[str] = VARIABLES,
                     label: str = "pwl") -> DataFrame:
    """The ``length`` hours before each hour (oldest first), each an array of
    the feature values with nulls kept, paired with this hour's label.

    Arrays of arrays are collected, since ``collect_list`` drops null
    elements. The output multiplies the data by ``length``; build it just
    before it is consumed.
    """
    frame = grid_window().rowsBetween(-length, -1)
    row = F.array(*[F.col(c).cast("double") for c in features])
    staged = grid.select("station", "hour", F.collect_list(row).over(frame).alias("window"),
                         F.col(label).alias("label"))
    return staged.where(F.size("window") == length)


def calendar_features(hours: DataFrame) -> DataFrame:
    """Calendar parts of every hour and their cyclical encodings."""
    parts = calendar_parts("hour")
    hs, hc = cyclical(parts["hour_of_day"], 24)
    ds, dc = cyclical(parts["day_of_year"], 365)
    ms, mc = cyclical(parts["month"], 12)
    return hours.select("hour", *[c.alias(n) for n, c in parts.items()],
                        hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("doy_sin"),
                        dc.alias("doy_cos"), ms.alias("month_sin"), mc.alias("month_cos"))
