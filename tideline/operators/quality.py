"""Data-quality profiles of the gauge network.

Missing shares are measured against the network-wide hourly grid (every hour
from the first to the last hour of any clean reading). The grid is never
materialised: its hour count G is a scalar subquery and a series' missing
hours are ``G - valid hours``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.grading import quality_grade, station_recommendation
from tideline.functions.time import hours_between
from tideline.operators.cleaning import WEATHER_VARIABLES
from tideline.operators.hourly import network_hour_count
from tideline.operators.lookup import lookup_side
from tideline.session import checkpoint_root


def series_missing(clean: DataFrame, hourly: DataFrame, extent: DataFrame | None = None) -> DataFrame:
    """Per ``(station, variable)`` with any clean row: valid hours, G, missing
    hours and share, and the statistics of the non-null hourly values.

    ``extent`` (rows with an ``hour``) defines the network grid; by default
    the clean readings, cheaper when given as ``feed_extent(raw)``.
    """
    g = network_hour_count(clean if extent is None else extent)
    per = hourly.groupBy("station", "variable").agg(
        F.count("value").alias("valid_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std_raw"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return per.select(
        "station", "variable",
        (g - F.col("valid_count")).cast("long").alias("missing_count"),
        (F.lit(100.0) * (g - F.col("valid_count")) / g).alias("missing_pct"),
        F.col("valid_count").cast("long").alias("valid_count"),
        "mean",
        # A constant series has a sample deviation of exactly 0.
        F.when(F.col("min") == F.col("max"), F.when(F.col("std_raw").isNotNull(), F.lit(0.0)))
         .otherwise(F.col("std_raw")).alias("std"),
        "min", "max")


def sensor_profile(clean: DataFrame, hourly: DataFrame, sensor_vars: DataFrame,
                   extent: DataFrame | None = None) -> DataFrame:
    """Per-series profile with the variable's label and a quality grade.

    ``sensor_vars`` is the variable catalog, joined by broadcast once its
    size is checked.
    """
    prof = series_missing(clean, hourly, extent)
    labels = lookup_side(sensor_vars.select("variable", "label"))
    return prof.join(labels, "variable", "left").select(
        "station", "variable", "label", "missing_count", "missing_pct", "valid_count",
        "mean", "std", "min", "max", quality_grade(F.col("missing_pct")).alias("grade"))


def station_summary(clean: DataFrame, hourly: DataFrame, extent: DataFrame | None = None) -> DataFrame:
    """Per station: level present, weather series count, overall missing
    share and a usage recommendation."""
    prof = series_missing(clean, hourly, extent)
    g = network_hour_count(clean if extent is None else extent)
    per = prof.groupBy("station").agg(
        F.bool_or(F.col("variable") == "pwl").alias("has_level"),
        F.count_if(F.col("variable") != "pwl").cast("int").alias("met_variables"),
        F.count(F.lit(1)).cast("int").alias("total_columns"),
        F.sum("missing_count").alias("missing_total"))
    pct = F.lit(100.0) * F.col("missing_total") / (F.col("total_columns") * g)
    return per.select("station", "has_level", "met_variables", "total_columns",
                      pct.alias("overall_missing_pct"),
                      station_recommendation(pct).alias("recommendation"))


def recommendation_counts(summary: DataFrame) -> DataFrame:
    """Stations per recommendation and their share of all stations."""
    total = summary.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return summary.groupBy("recommendation").agg(F.count(F.lit(1)).alias("n_stations")) \
        .select("recommendation", "n_stations",
                (F.lit(100.0) * F.col("n_stations") / total).alias("pct"))


def availability_matrix(clean: DataFrame, hourly: DataFrame, extent: DataFrame | None = None,
                        variables: tuple[str, ...] = WEATHER_VARIABLES) -> DataFrame:
    """Station x weather-variable table of missing percentages (null where
    the station has no row of the variable)."""
    prof = series_missing(clean, hourly, extent)
    return prof.groupBy("station").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("missing_pct"))).alias(v) for v in variables])


def variable_availability(clean: DataFrame, hourly: DataFrame, extent: DataFrame | None = None,
                          good_below: float = 10.0) -> DataFrame:
    """Per variable: stations reporting it and those under ``good_below`` %."""
    prof = series_missing(clean, hourly, extent)
    return prof.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("missing_pct") < good_below).alias("n_good"))


def usable_sensors(clean: DataFrame, hourly: DataFrame, extent: DataFrame | None = None,
                   below: float = 15.0) -> DataFrame:
    """Series whose missing share is strictly below ``below`` percent."""
    prof = series_missing(clean, hourly, extent)
    return prof.where(F.col("missing_pct") < below).select("station", "variable", "missing_pct")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Distinct 1-based ranks in a total ``order``, computed without moving
    every row into one task.

    Rows are range-partitioned and sorted within partitions; a monotonically
    increasing id then encodes (partition, position). They are checkpointed
    with it, since another run could cut the partitions elsewhere. Each partition's
    offset is the running count of the partitions before it -- one row per
    partition, so that small table is broadcast back.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = ordered.join(F.broadcast(offsets), "_part") \
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("int"))
    return out.drop("_mid", "_part", "_pos", "_offset")


def rank_sensors(clean: DataFrame, hourly: DataFrame, extent: DataFrame | None = None) -> DataFrame:
    """All series ranked from most to least complete (ties by station, variable)."""
    prof = series_missing(clean, hourly, extent).select("station", "variable", "missing_pct")
    ranked = global_rank(prof, [F.col("missing_pct").asc(), F.col("station").asc(),
                                F.col("variable").asc()])
    return ranked.select("station", "variable", "missing_pct", "rank")


def temporal_coverage(clean: DataFrame) -> DataFrame:
    """Per series: distinct clock hours, time span, whole days, coverage
    against whole days (can exceed 100) and against exact hours."""
    per = clean.groupBy("station", "variable").agg(
        F.count_distinct("hour").alias("n_hours"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    days = _whole_days(F.col("first_ts"), F.col("last_ts"))
    exact = hours_between(F.col("first_hour"), F.col("last_hour")) + 1
    return per.select(
        "station", "variable", F.col("n_hours").cast("long").alias("n_hours"), "first_ts", "last_ts",
        days.alias("days"),
        F.when(days > 0, F.lit(100.0) * F.col("n_hours") / (24 * days)).alias("coverage_pct"),
        (F.lit(100.0) * F.col("n_hours") / exact).alias("exact_coverage_pct"))


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)
    return ((F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * 1_000_000
            + (seconds * 1_000_000).cast("long"))


def _whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (truncated), zone-free."""
    d = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return F.when(_micros_of_day(end) < _micros_of_day(start), d - 1).otherwise(d)


def monthly_counts(clean: DataFrame) -> DataFrame:
    """Distinct clock hours per station and calendar month, 0 for empty
    months between a station's first and last month."""
    hours = clean.select("station", "hour").distinct()
    counts = hours.groupBy("station", F.last_day("hour").alias("month_end")) \
        .agg(F.count(F.lit(1)).alias("n_hours"))
    bounds = hours.groupBy("station").agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    months = bounds.select(
        "station",
        F.explode(F.sequence(F.trunc(F.to_date("a"), "month"), F.trunc(F.to_date("b"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    cal = months.select("station", F.last_day("month_start").alias("month_end"))
    return cal.join(counts, ["station", "month_end"], "left") \
        .select("station", "month_end", F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"))


def time_gaps(clean: DataFrame) -> DataFrame:
    """Per station, steps between consecutive distinct observation times.

    Skew-safe: steps are taken within (station, day) buckets, and the steps
    that cross bucket edges come from a second, much smaller window over the
    buckets' first and last times. A gauge that samples every few minutes
    therefore spreads over its days instead of forming one long task.
    """
    times = clean.select("station", "ts", F.to_date("ts").alias("day")).distinct()
    step_s = _seconds_between
    w_in = Window.partitionBy("station", "day").orderBy("ts")
    inner = times.select("station", "day",
                         step_s(F.lag("ts").over(w_in), F.col("ts")).alias("step"))
    inner_agg = inner.groupBy("station", "day").agg(
        F.count("step").alias("n"), F.count_if(F.col("step") > 3600).alias("gaps"),
        F.count_if(F.col("step") > 86400).alias("over"), F.max("step").alias("mx"))
    edges = times.groupBy("station", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    w_day = Window.partitionBy("station").orderBy("day")
    cross = edges.select("station", "day",
                         step_s(F.lag("last").over(w_day), F.col("first")).alias("step"))
    steps = inner_agg.join(cross, ["station", "day"])
    agg = steps.groupBy("station").agg(
        (F.sum("n") + F.count("step")).alias("n_steps"),
        (F.sum("gaps") + F.count_if(F.col("step") > 3600)).alias("n_gaps"),
        (F.sum("over") + F.count_if(F.col("step") > 86400)).alias("n_over_24h"),
        F.greatest(F.max("mx"), F.max("step")).alias("max_step"))
    return agg.select("station", F.col("n_steps").cast("long"), F.col("n_gaps").cast("long"),
                      (F.col("max_step") / 3600.0).alias("max_step_hours"),
                      F.col("n_over_24h").cast("long"))


def _seconds_between(start: Column, end: Column) -> Column:
    """Seconds (fractional) from ``start`` to ``end``, zone-free."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("double")
    return days * 86400.0 + (_micros_of_day(end) - _micros_of_day(start)).cast("double") / 1e6


def list_stations(clean: DataFrame) -> DataFrame:
    """Distinct stations with their variable count and clean row count."""
    per = clean.groupBy("station", "variable").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("station").agg(F.count(F.lit(1)).alias("n_variables"),
                                      F.sum("n").alias("n_rows"))


def dataset_overview(clean: DataFrame) -> DataFrame:
    """One row: clean rows, time span, stations, level and weather series."""
    per = clean.groupBy("station", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("a"), F.max("ts").alias("b"))
    return per.agg(
        F.sum("n").cast("long").alias("n_rows"), F.min("a").alias("first_ts"), F.max("b").alias("last_ts"),
        F.count_distinct("station").alias("n_stations"),
        F.count_if(F.col("variable") == "pwl").alias("n_level_series"),
        F.count_if(F.col("variable") != "pwl").alias("n_weather_series"))


def nonfinite_audit(raw: DataFrame) -> DataFrame:
    """Null, NaN and infinite counts per series over the feed as stored."""
    v = F.col("value")
    inf = v.isin(float("inf"), float("-inf"))
    return raw.groupBy("station", F.lower(F.trim("variable")).alias("variable")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(inf).alias("n_inf"),
        F.count_if(v.isNotNull() & ~F.isnan(v) & ~inf).alias("n_finite"))


def range_violations(clean: DataFrame, sensor_vars: DataFrame) -> DataFrame:
    """Clean readings outside their variable's plausible range."""
    limits = lookup_side(sensor_vars.select("variable", "lower_limit", "upper_limit"))
    return clean.join(limits, "variable").where(
        F.col("value").isNotNull()
        & ((F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit")))
    ).select("station", "variable", "ts", "value", "lower_limit", "upper_limit", "reading_id")


def period_presence(clean: DataFrame, cutoff: Column) -> DataFrame:
    """Per (station, variable): present before ``cutoff`` and from it on."""
    return clean.groupBy("station", "variable").agg(
        F.bool_or(F.col("ts") < cutoff).alias("in_train"),
        F.bool_or(F.col("ts") >= cutoff).alias("in_new"))


def missing_sensors(clean: DataFrame, cutoff: Column) -> DataFrame:
    """Series present in training data but absent from new data."""
    p = period_presence(clean, cutoff)
    return p.where(F.col("in_train") & ~F.col("in_new")).select("station", "variable")


def variable_mismatch(clean: DataFrame, cutoff: Column) -> DataFrame:
    """Per variable: stations carrying it in each period, and those lost or
    gained. The station lists are bounded by the network size per variable."""
    p = period_presence(clean, cutoff)
    empty = F.array().cast("array<string>")
    return p.groupBy("variable").agg(
        F.count_if("in_train").alias("n_train"),
        F.count_if("in_new").alias("n_new"),
        F.coalesce(F.sort_array(F.collect_list(F.when(F.col("in_train") & ~F.col("in_new"), F.col("station")))), empty).alias("lost"),
        F.coalesce(F.sort_array(F.collect_list(F.when(~F.col("in_train") & F.col("in_new"), F.col("station")))), empty).alias("gained"))



def select_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Rows of the chosen ``(station, variable)`` pairs (a semi join; a short
    sensor list is broadcast by Spark's size check)."""
    return readings.join(sensors.select("station", "variable").distinct(), ["station", "variable"], "left_semi")
