"""Readings cleaning: one valid row per observation.

A raw feed row is normalised (variable trimmed and lower-cased, NaN read as
null) and, per ``(station, variable, ts)``, only the row with the latest
``loaded_at`` -- then the larger ``reading_id`` -- is kept, which resolves
both exact re-deliveries and later corrections.

Partitioning: the feed is hash-partitioned once by ``(station, hour)``. That
single exchange satisfies the de-duplication (a window over station, hour,
variable, ts) and every hourly aggregate after it (grouped by station, hour
or station, variable, hour), and it spreads a hot gauge that holds a large
share of all rows over its hours instead of over one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import clock_hour

# The seven sensor variables in their canonical order.
VARIABLES = ("pwl", "atp", "wtp", "wsd", "wgt", "wdr", "bpr")
WEATHER_VARIABLES = VARIABLES[1:]


def normalize_readings(raw: DataFrame) -> DataFrame:
    """Trim and lower-case variable codes, read NaN as null, add the clock hour.

    Rows without a station id cannot belong to any series and are dropped;
    stating this once here also lets every plan that joins on the station
    share the same cleaned exchange.
    """
    return raw.where(F.col("station").isNotNull()).select(
        "station",
        F.lower(F.trim("variable")).alias("variable"),
        "ts",
        clock_hour("ts").alias("hour"),
        F.nanvl("value", F.lit(None).cast("double")).alias("value"),
        "loaded_at",
        "reading_id",
    )


def feed_extent(raw: DataFrame) -> DataFrame:
    """Clock hours of the feed's rows, without any shuffle.

    De-duplication never removes an observation key, so the first and last
    hour of the clean readings are those of the normalised feed; computing
    network-wide bounds from this frame costs one column scan instead of a
    second pass through the cleaning exchange.
    """
    return normalize_readings(raw).select("hour")


def latest_readings(raw: DataFrame, with_versions: bool = False,
                    with_first_loaded: bool = False) -> DataFrame:
    """Clean readings: one row per ``(station, variable, ts)``.

    Columns: station, variable, ts, hour, value, reading_id, loaded_at, plus
    ``versions`` (distinct reading ids of the key) and ``first_loaded_at``
    (earliest arrival of the key) when asked for. The winner of each key is
    the first row by ``loaded_at`` then ``reading_id``, both descending, in
    one sort of the already co-located rows (measured faster than a sort
    aggregate over a struct). The output stays hash-partitioned by
    ``(station, hour)``.
    """
    norm = normalize_readings(raw).repartition("station", "hour")
    key = ["station", "hour", "variable", "ts"]
    w = Window.partitionBy(*key).orderBy(F.col("loaded_at").desc(), F.col("reading_id").desc())
    extra = []
    if with_versions:
        extra.append(F.size(F.collect_set("reading_id").over(Window.partitionBy(*key))).alias("versions"))
    if with_first_loaded:
        extra.append(F.min("loaded_at").over(Window.partitionBy(*key)).alias("first_loaded_at"))
    ranked = norm.select("*", F.row_number().over(w).alias("_rn"), *extra)
    cols = ["station", "variable", "ts", "hour", "value", "reading_id", "loaded_at"]
    if with_versions:
        cols.append("versions")
    if with_first_loaded:
        cols.append("first_loaded_at")
    return ranked.where(F.col("_rn") == 1).select(*cols)

def filter_time_range(df: DataFrame, start: str, end: str | None = None, col: str = "ts") -> DataFrame:
    """Rows with ``start <= col`` (and ``col < end`` when given); a plain
    predicate, so it reaches the Parquet scan as a pushed filter."""
    cond = F.col(col) >= F.expr(f"TIMESTAMP_NTZ'{start}'")
    if end is not None:
        cond = cond & (F.col(col) < F.expr(f"TIMESTAMP_NTZ'{end}'"))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of ``cols`` is null."""
    return df.dropna(subset=cols)
