"""Hourly values, station panels and complete hourly grids.

The hourly value of a series is the mean of its non-null clean values in a
clock hour. Grids are completed inside each series' window partition: every
present hour emits itself plus the absent hours up to the next present hour
(``lead`` + ``sequence`` + ``posexplode``), so no calendar table and no join
are needed. A series spans a bounded period, so each window partition stays
bounded however many gauges the network has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import add_hours, hours_between
from tideline.operators.cleaning import VARIABLES



def hourly_series(clean: DataFrame) -> DataFrame:
    """One row per ``(station, variable, hour)`` with a clean row.

    Columns: station, variable, hour, value (mean of non-null values, null if
    none), n_rows, n_values, min_value, max_value.
    """
    return clean.groupBy("station", "variable", "hour").agg(
        F.avg("value").alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def hourly_panel(clean: DataFrame, variables: Sequence[str] = VARIABLES,
                 only_listed: bool = True) -> DataFrame:
    """One row per ``(station, hour)``, one column per variable.

    With ``only_listed`` the row exists only when the hour has a clean row of
    one of ``variables``; otherwise any variable's row creates it (the other
    variables are ignored for the values either way). A single aggregate
    with conditional means replaces a pivot, so no distinct-values pass runs.
    """
    src = clean.where(F.col("variable").isin(*variables)) if only_listed else clean
    return src.groupBy("station", "hour").agg(
        *[F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables])


def complete_hours(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                   extra: Sequence[Column] = (), hour_col: str = "hour") -> DataFrame:
    """Insert absent hours between each series' first and last present hour.

    Inserted rows carry null ``value_cols``; ``extra`` columns (computed over
    the present rows' window, e.g. anchors) are copied onto the inserted
    hours that follow each present row.
    """
    w = Window.partitionBy(*keys).orderBy(hour_col)
    nxt = F.lead(hour_col).over(w)
    stop = F.coalesce(add_hours(nxt, -1), F.col(hour_col))
    staged = df.select(*keys, hour_col, *value_cols, *extra,
                       F.sequence(F.col(hour_col), stop, F.expr("INTERVAL 1 HOUR")).alias("_hours"))
    extra_names = [c for c in staged.columns if c not in (*keys, hour_col, *value_cols, "_hours")]
    exploded = staged.select(*keys, F.posexplode("_hours").alias("_pos", "_h"),
                             *value_cols, *extra_names)
    return exploded.select(
        *keys, F.col("_h").alias(hour_col),
        *[F.when(F.col("_pos") == 0, F.col(c)).alias(c) for c in value_cols],
        *extra_names)


def station_grid(clean: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Per station, every hour from its first to its last hour with a clean
    row of any variable; each variable column holds the hourly value, null
    where none. Partitioned by station, ordered by hour within it."""
    panel = hourly_panel(clean, variables, only_listed=False)
    return complete_hours(panel, ["station"], list(variables))


def station_hours(rows: DataFrame) -> DataFrame:
    """Per station, every hour from its first to its last one in ``rows``.

    These are the hours of ``station_grid``. As no hour's last row goes when readings are
    cleaned, they follow from the normalised feed, of which only two hours per station are moved.
    The few rows of the stations are dealt to all tasks before they become many.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = rows.groupBy("station").agg(F.min("hour").alias("first"), F.max("hour").alias("last")).repartition(tasks)
    return ends.select("station", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))


def network_hour_bounds(clean: DataFrame) -> tuple[Column, Column]:
    """First and last clock hour of any clean reading, as scalar subqueries."""
    bounds = clean.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    return bounds.select("first_hour").scalar(), bounds.select("last_hour").scalar()


def network_hour_count(clean: DataFrame) -> Column:
    """G: the number of clock hours in the network-wide grid (scalar subquery)."""
    bounds = clean.agg((hours_between(F.min("hour"), F.max("hour")) + 1).alias("g"))
    return bounds.select("g").scalar()
