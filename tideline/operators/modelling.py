"""The modelling table: filled station grid plus engineered features.

Steps, all inside one station-partitioned pipeline:

1. fill every sensor column. A forecast must not know what comes after it,
   so by default only the last value is carried on, up to 12 hours. With
   ``causal=False``: straight-line interpolation of the first 6 hours of a
   gap, then forward fill up to 12 hours, then backward fill up to 12 hours
   (each step reads the previous step's output);
2. derive tidal, lunar, wind, pressure, lag, rolling, rate and calendar
   features on the complete hourly grid, and neighbour gradients and the
   spatial anomaly from the neighbours' filled values;
3. fill derived features (forward, without ``causal`` also backward, then 0)
   and drop each station's warm-up hours, then the hours whose level stayed
   missing.

``observed_pwl`` keeps the level as it was measured, null where it was filled:
labels and scores come from it alone. Each feature's group is stated where the
feature is made and kept in its column's metadata (see ``feature_group``).

Level features are expressed relative to the current level (``pwl - lag``,
``pwl - rolling mean``) so that gauges on different datums share one model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.tide import lunar_cycle, tidal_harmonics
from tideline.functions.time import calendar_parts, cyclical, hour_index
from tideline.functions.wind import wind_components, wind_stress
from tideline.operators import spatial
from tideline.operators.cleaning import VARIABLES

LAGS = (1, 2, 3, 6, 12, 24, 48)
ROLLING = (6, 12, 24)
#: Groups whose features follow from the hour alone, so that they have no gaps.
HOUR_GROUPS = ("tide", "moon", "calendar")


def _w() -> Window:
    return Window.partitionBy("station").orderBy("hour")


def _wd() -> Window:
    return Window.partitionBy("station").orderBy(F.col("hour").desc())


def _hours(a: Column, b: Column) -> Column:
    return (F.datediff(F.to_date(b), F.to_date(a)).cast("long") * 24 + F.hour(b) - F.hour(a))


def _anchors(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    extra = []
    for c in cols:
        a = F.when(F.col(c).isNotNull(), F.struct(F.col("hour").alias("h"), F.col(c).alias("v")))
        extra += [F.last(a, True).over(_w().rowsBetween(Window.unboundedPreceding, 0)).alias(f"_p_{c}"),
                  F.last(a, True).over(_wd().rowsBetween(Window.unboundedPreceding, -1)).alias(f"_n_{c}")]
    return df.select("*", *extra)


def carried(c: str, at: str, limit: int) -> Column:
    """``c``, or its last earlier value if that is at most ``limit`` hours old; ``at`` counts the hours.

    A frame that starts with the record takes in each row once, one of ``limit`` hours
    would go through all of them again for every row.
    """
    so_far = _w().rowsBetween(Window.unboundedPreceding, 0)
    known = F.last(F.when(F.col(c).isNotNull(), F.col(at)), True).over(so_far)
    return F.when(F.col(at) - known <= limit, F.last(c, True).over(so_far))


def fill_chain(grid: DataFrame, cols: Sequence[str] = VARIABLES, interp_limit: int = 6,
               ffill_limit: int = 12, bfill_limit: int = 12, causal: bool = False) -> DataFrame:
    """Interpolate, then forward fill, then backward fill each column, as
    three successive projections over the station window. ``causal``: forward
    fill only, so that no hour sees a later one."""
    base = grid.columns
    if causal:
        placed = grid.withColumn("_at", hour_index(F.col("hour")))
        return placed.select(*[carried(c, "_at", ffill_limit).alias(c) if c in cols else F.col(c) for c in base])
    s = _anchors(grid, cols)
    out = []
    for c in cols:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        k = _hours(p.getField("h"), F.col("hour"))
        line = p.getField("v") + (n.getField("v") - p.getField("v")) * k / _hours(p.getField("h"), n.getField("h"))
        out.append(F.when(F.col(c).isNotNull(), F.col(c))
                    .when(p.isNull() | (k > interp_limit), F.lit(None))
                    .when(n.isNull(), p.getField("v")).otherwise(line).alias(c))
    s = s.select(*[x for x in base if x not in cols], *out)
    s = _anchors(s, cols)
    s = s.select(*[x for x in base if x not in cols], *[
        F.when(F.col(c).isNotNull(), F.col(c))
         .when(F.col(f"_p_{c}").isNotNull() & (_hours(F.col(f"_p_{c}.h"), F.col("hour")) <= ffill_limit),
               F.col(f"_p_{c}.v")).alias(c) for c in cols])
    s = _anchors(s, cols)
    return s.select(*[x for x in base if x not in cols], *[
        F.when(F.col(c).isNotNull(), F.col(c))
         .when(F.col(f"_n_{c}").isNotNull() & (_hours(F.col("hour"), F.col(f"_n_{c}.h")) <= bfill_limit),
               F.col(f"_n_{c}.v")).alias(c) for c in cols]).select(*base)


def feature_group(table: DataFrame, name: str) -> str:
    """The group that the code which made the feature put it in."""
    return table.schema[name].metadata["group"]


def filled_hours(grid: DataFrame, causal: bool = True) -> DataFrame:
    """The station grid with its gaps filled, the level as it was measured (``observed_pwl``), and each hour's number in its record."""
    filled = fill_chain(grid.withColumn("observed_pwl", F.col("pwl")), causal=causal)
    return filled.withColumn("_row", F.row_number().over(_w()))


def usable_hours(filled: DataFrame, warmup: int = 48) -> DataFrame:
    """The rows of ``filled_hours`` that the modelling table has."""
    return filled.where((F.col("_row") > warmup) & F.col("pwl").isNotNull())


def feature_columns() -> list[Column]:
    """All features of a filled, complete grid with the neighbours' values (see ``spatial.with_neighbors``)."""
    w = _w()
    features: list[Column] = []

    def add(group: str, **columns: Column) -> None:
        features.extend(c.alias(name, metadata={"group": group}) for name, c in columns.items())

    add("tide", **tidal_harmonics("hour"))
    add("moon", **lunar_cycle("hour"))
    add("wind", **wind_components(F.col("wsd"), F.col("wdr")), wind_stress=wind_stress(F.col("wsd")),
        gust_factor=F.col("wgt") - F.col("wsd"))
    add("pressure", **{f"bpr_change_{k}h": F.col("bpr") - F.lag("bpr", k).over(w) for k in (1, 3, 6)})
    b1, b2 = F.lag("bpr", 1).over(w), F.lag("bpr", 2).over(w)
    add("pressure", bpr_accel=(F.col("bpr") - b1) - (b1 - b2))
    add("temperature", water_air=F.col("wtp") - F.col("atp"))
    add("recent levels", **{f"dlag_{k}": F.col("pwl") - F.lag("pwl", k).over(w) for k in LAGS})
    for n in ROLLING:
        frame = w.rowsBetween(-n, -1)
        full = F.count("pwl").over(frame) == n
        add("level statistics", **{f"dmean_{n}": F.when(full, F.col("pwl") - F.avg("pwl").over(frame)),
                                   f"std_{n}": F.when(full, F.stddev_samp("pwl").over(frame))})
    parts = calendar_parts("hour")
    for name, period in (("hour_of_day", 24), ("day_of_year", 365), ("month", 12)):
        s, c = cyclical(parts[name], period)
        add("calendar", **{f"{name}_sin": s, f"{name}_cos": c})
    add("calendar", weekday=parts["weekday"].cast("double"))
    apart = spatial.gradients()
    add("neighbours", **{name: apart[name] for name in apart if name != "water_air"})
    add("neighbours", n_neighbors=F.col("n_present").cast("double"), neighbor_spread=F.col("neighbor_std"),
        level_anomaly=F.col("pwl") - F.col("neighbor_mean"))
    return features


def build_feature_table(grid: DataFrame, links: DataFrame, warmup: int = 48, causal: bool = True,
                        keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """The modelling table and its ordered candidate feature names.

    ``grid`` is the raw station grid (see ``station_grid``). Rows: one per
    station hour after the warm-up with a level value. Columns: station,
    hour, pwl, observed_pwl, then the features and the columns of ``grid`` to ``keep``.
    """
    return features_of(filled_hours(grid, causal), links, warmup, causal, keep)


def features_of(filled: DataFrame, links: DataFrame, warmup: int = 48, causal: bool = True,
                keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``build_feature_table`` from the output of ``filled_hours``."""
    raw = [F.col(v).alias(f"raw_{v}") for v in VARIABLES]
    own = ["station", "hour", "pwl", "observed_pwl", "_row", *keep]
    table = spatial.with_neighbors(filled, links).select(*own, *raw, *feature_columns())
    names = [c for c in table.columns if "group" in table.schema[c].metadata]
    w = _w()
    ahead = lambda c: [] if causal else [F.first(c, True).over(w.rowsBetween(0, 12))]

    def filled_in(c: str) -> Column:
        if feature_group(table, c) in HOUR_GROUPS:
            return F.col(c).cast("double")
        return F.coalesce(carried(c, "_row", 12), *ahead(c), F.lit(0.0)).cast("double")
    fill = [filled_in(c).alias(c, metadata=table.schema[c].metadata) for c in names]
    table = table.select(*own, *[f"raw_{v}" for v in VARIABLES], *fill)
    return usable_hours(table, warmup).drop("_row"), names
