"""Gap filling over complete hourly series.

Each series (``station, variable``) runs from its first to its last hour with
clean rows. All fills are projections over two anchors computed in one window
pass per series:

* ``prev``: the last non-null ``(hour, value)`` at or before the row;
* ``nxt``:  the first non-null ``(hour, value)`` strictly after it, read from
  a descending running frame, since a frame ending at ``unboundedFollowing``
  is recomputed for every row.

Hours are rows here, because the grid is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import hours_between
from tideline.operators.hourly import complete_hours

SERIES_KEYS = ("station", "variable")


def series_with_anchors(hourly: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                        with_mean: bool = False) -> DataFrame:
    """Complete hourly series with ``prev`` / ``nxt`` anchor structs.

    ``hourly`` has one row per present ``(keys, hour)`` and a ``value``.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    wd = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
    anchor = F.when(F.col("value").isNotNull(),
                    F.struct(F.col("hour").alias("h"), F.col("value").alias("v")))
    extra = [
        F.last(anchor, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("prev"),
        F.last(anchor, ignorenulls=True).over(
            wd.rowsBetween(Window.unboundedPreceding, -1)).alias("nxt"),
    ]
    if with_mean:
        extra.append(F.avg("value").over(Window.partitionBy(*keys)).alias("series_mean"))
    base = hourly.select(*keys, "hour", "value")
    return complete_hours(base, list(keys), ["value"], extra)


def _since_prev() -> Column:
    return hours_between(F.col("prev.h"), F.col("hour"))


def _until_next() -> Column:
    return hours_between(F.col("hour"), F.col("nxt.h"))


def interpolate_expr(limit: int = 6) -> Column:
    """Linear fill of the first ``limit`` hours of each gap.

    Inner gaps follow the straight line from the value before to the value
    after; a trailing gap repeats the last value; a leading gap stays null.
    """
    k = _since_prev()
    span = hours_between(F.col("prev.h"), F.col("nxt.h"))
    line = F.col("prev.v") + (F.col("nxt.v") - F.col("prev.v")) * k / span
    return (F.when(F.col("value").isNotNull(), F.col("value"))
             .when(F.col("prev").isNull() | (k > limit), F.lit(None))
             .when(F.col("nxt").isNull(), F.col("prev.v"))
             .otherwise(line))


def forward_fill_expr(limit: int | None = 12) -> Column:
    """Last earlier value when it lies at most ``limit`` hours back."""
    ok = F.col("prev").isNotNull()
    if limit is not None:
        ok = ok & (_since_prev() <= limit)
    return F.when(F.col("value").isNotNull(), F.col("value")).when(ok, F.col("prev.v"))


def backward_fill_expr(limit: int | None = 12) -> Column:
    """Next later value when it lies at most ``limit`` hours ahead."""
    ok = F.col("nxt").isNotNull()
    if limit is not None:
        ok = ok & (_until_next() <= limit)
    return F.when(F.col("value").isNotNull(), F.col("value")).when(ok, F.col("nxt.v"))


def hybrid_fill_expr() -> Column:
    """Forward fill, then backward fill, then 0, without distance limits."""
    return F.coalesce(F.col("value"), F.col("prev.v"), F.col("nxt.v"), F.lit(0.0))


def _fill(hourly: DataFrame, expr: Column, keys: Sequence[str]) -> DataFrame:
    s = series_with_anchors(hourly, keys)
    return s.select(*keys, "hour", expr.alias("filled_value"), F.col("value").isNull().alias("was_null")) \
            .select(*keys, "hour", F.col("filled_value").alias("value"),
                    (F.col("was_null") & F.col("filled_value").isNotNull()).alias("filled"))


def interpolate_gaps(hourly: DataFrame, limit: int = 6, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return _fill(hourly, interpolate_expr(limit), keys)


def forward_fill_gaps(hourly: DataFrame, limit: int | None = 12, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return _fill(hourly, forward_fill_expr(limit), keys)


def backward_fill_gaps(hourly: DataFrame, limit: int | None = 12, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return _fill(hourly, backward_fill_expr(limit), keys)


def hybrid_fill(hourly: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return _fill(hourly, hybrid_fill_expr(), keys)


def filled_series(hourly: DataFrame, line: int = 6, reach: int = 12, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series filled in three steps, with the ``origin`` of every value, and a ``causal_value`` that never looks ahead.

    A gap's first ``line`` hours take the straight line (see ``interpolate_expr``). The
    next ``reach`` hours repeat the line's last value; of the rest, those within
    ``reach`` hours of the value after the gap take that one. As each step starts where
    the one before ended, the two measured values around a gap settle all of them.
    """
    s = series_with_anchors(hourly, keys)
    k, span = _since_prev(), hours_between(F.col("prev.h"), F.col("nxt.h"))
    on_line = F.when(F.col("nxt").isNull(), F.col("prev.v")).otherwise(
        F.col("prev.v") + (F.col("nxt.v") - F.col("prev.v")) * F.least(k, F.lit(line)) / span)
    origin = (F.when(F.col("value").isNotNull(), "measured")
               .when(k <= line, "interpolated").when(k <= line + reach, "forward")
               .when(_until_next() <= reach, "backward"))
    staged = s.select(*keys, "hour", F.col("value").alias("measured"), origin.alias("origin"), on_line.alias("on_line"),
                      F.col("nxt.v").alias("next_value"), forward_fill_expr(reach).alias("causal_value"))
    value = (F.when(F.col("origin") == "measured", F.col("measured"))
              .when(F.col("origin") == "backward", F.col("next_value"))
              .when(F.col("origin").isNotNull(), F.col("on_line")))
    return staged.select(*keys, "hour", value.alias("value"), "origin", "causal_value")


def impute_mean(hourly: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Replace missing hourly values by the series' mean of non-null values."""
    s = series_with_anchors(hourly, keys, with_mean=True)
    # series_mean is copied only onto inserted hours that follow a present
    # row; every inserted hour follows one, so it is always set.
    out = F.coalesce(F.col("value"), F.col("series_mean"))
    return s.select(*keys, "hour", out.alias("out"), F.col("value").isNull().alias("was_null")) \
            .select(*keys, "hour", F.col("out").alias("value"),
                    (F.col("was_null") & F.col("out").isNotNull()).alias("imputed"))


def longest_missing_run(hourly: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: ``n_hours`` and the longest run of consecutive null hours.

    Computed from present rows only: inner gaps are the distances between
    consecutive non-null hours, plus the leading and trailing runs. The
    window and the aggregate share one exchange.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    anchor_hour = F.when(F.col("value").isNotNull(), F.col("hour"))
    prev_anchor = F.last(anchor_hour, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    staged = hourly.select(*keys, "hour", anchor_hour.alias("ah"), prev_anchor.alias("pa"))
    inner = F.when(F.col("ah").isNotNull() & F.col("pa").isNotNull(),
                   hours_between(F.col("pa"), F.col("ah")) - 1)
    agg = staged.groupBy(*keys).agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.min("ah").alias("first_anchor"), F.max("ah").alias("last_anchor"),
        F.max(inner).alias("max_inner"))
    n_hours = hours_between(F.col("first_hour"), F.col("last_hour")) + 1
    longest = F.when(F.col("first_anchor").isNull(), n_hours).otherwise(
        F.greatest(hours_between(F.col("first_hour"), F.col("first_anchor")),
                   hours_between(F.col("last_anchor"), F.col("last_hour")),
                   F.coalesce(F.col("max_inner"), F.lit(0))))
    return agg.select(*keys, n_hours.cast("long").alias("n_hours"),
                      longest.cast("long").alias("longest_gap_hours"))
