"""What a live service knew: each reading counts from its arrival until it is corrected.

A row of the feed is valid from the later of its observation time and its arrival
until the next correction of the same observation arrives. The newest valid level at
every hour is an interval search, split so that no gauge's history has to be held
together: rows that were never corrected need only the first hour they are known at,
and a running maximum over hours; corrected ones are laid out over the whole days
they were valid and the single hours at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import add_hours, clock_hour, hour_index, hours_since, ntz
from tideline.operators.cleaning import latest_readings, normalize_readings
from tideline.operators.features import HORIZONS

EPOCH = "1970-01-01 00:00:00"


def _next_full_hour(ts: Column) -> Column:
    """Index of the first full hour at or after ``ts``."""
    return hour_index(ts) + F.when(clock_hour(ts) < ts, 1).otherwise(0)


def _span(first: Column, stop: Column) -> Column:
    """The whole numbers from ``first`` up to ``stop``, which is left out."""
    return F.when(first < stop, F.sequence(first, stop - 1)).otherwise(F.array().cast("array<long>"))


def valid_intervals(levels: DataFrame) -> DataFrame:
    """Level rows with a value and the full hours, by index, at which they are valid.

    ``known`` holds the observation time, the value and the final value of that
    observation; ``stop`` is null if the row was never corrected.
    """
    versions = Window.partitionBy("station", "hour", "ts").orderBy("loaded_at", "reading_id")
    final = F.last("value").over(versions.rowsBetween(0, Window.unboundedFollowing))
    return (levels.select("station", "value", F.struct("ts", "value", final.alias("final")).alias("known"),
                          _next_full_hour(F.greatest("ts", "loaded_at")).alias("first"),
                          F.greatest("ts", F.lead("loaded_at").over(versions)).alias("next"),
                          F.lead("loaded_at").over(versions).isNotNull().alias("corrected"))
            .select("station", "value", "known", "first", F.when(F.col("corrected"), _next_full_hour(F.col("next"))).alias("stop"))
            .where("value is not null and (stop is null or first < stop)").drop("value"))


def levels_known_live(raw: DataFrame) -> DataFrame:
    """The newest level known at each full hour of a gauge's record, and what it was corrected to.

    ``raw``: the feed as it was delivered. Rows that arrive after an hour change
    nothing in that hour's row but ``final_level``.
    """
    levels = normalize_readings(raw).where(F.col("variable") == "pwl").repartition("station", "hour")
    valid = valid_intervals(levels)
    first_day, last_day = F.ceil(F.col("first") / 24), F.floor(F.col("stop") / 24)
    whole = first_day < last_day
    hours = F.concat(_span(F.col("first"), F.when(whole, first_day * 24).otherwise(F.col("stop"))),
                     _span(last_day * 24, F.when(whole, F.col("stop"))))
    closed = valid.where("stop is not null")
    places = [valid.where("stop is null").select("station", F.col("first").alias("at"), F.lit("since").alias("kind"), "known"),
              closed.select("station", F.explode(hours).alias("at"), F.lit("hour").alias("kind"), "known"),
              closed.select("station", F.explode(_span(first_day, last_day)).alias("day"), "known")
                    .select("station", (F.col("day") * 24).alias("at"), F.lit("day").alias("kind"), "known")]
    extent = levels.groupBy("station").agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    rows = extent.select("station", F.explode(F.sequence(hour_index(F.col("a")), hour_index(F.col("b")))).alias("at"),
                         F.lit("issue").alias("kind"), F.lit(None).cast(valid.schema["known"].dataType).alias("known"))
    for part in places:
        rows = rows.unionByName(part)
    newest = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("known")))
    hourly = rows.groupBy("station", "at").agg(F.bool_or(F.col("kind") == "issue").alias("issue"),
                                               *[newest(kind).alias(kind) for kind in ("since", "hour", "day")])
    so_far = Window.partitionBy("station").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    same_day = Window.partitionBy("station", F.floor(F.col("at") / 24))
    best = F.greatest(F.max("since").over(so_far), F.max("day").over(same_day), F.col("hour"))
    return (hourly.select("station", "at", "issue", best.alias("known")).where("issue")
            .select("station", add_hours(ntz(EPOCH), F.col("at")).alias("issue_hour"), F.col("known.ts").alias("known_ts"),
                    F.col("known.value").alias("known_level"),
                    (F.col("at") - hours_since("known.ts", EPOCH)).alias("age_hours"), F.col("known.final").alias("final_level")))


def live_accuracy(raw: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """How well the newest known level forecasts, beside the level of the hour as it was known later.

    Both are compared with the final hourly mean ``horizon`` hours ahead, on the
    hours that have all three.
    """
    final = (latest_readings(raw).where(F.col("variable") == "pwl").groupBy("station", "hour").agg(F.avg("value").alias("level"))
             .select("station", F.col("hour").alias("issue_hour"), "level"))
    ordered = Window.partitionBy("station").orderBy("issue_hour")
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("level", h).over(ordered).alias("later")) for h in horizons])
    rows = (levels_known_live(raw).join(final, ["station", "issue_hour"], "left").withColumn("ahead", later)
            .select("station", "known_level", "age_hours", "level", F.inline("ahead"))
            .where("known_level is not null and level is not null and later is not null"))
    rmse = lambda forecast: F.sqrt(F.avg((F.col(forecast) - F.col("later"))**2))
    return rows.groupBy("station", "horizon").agg(
        F.count("*").alias("n"), rmse("known_level").alias("live_rmse"), rmse("level").alias("hindsight_rmse"),
        F.avg("age_hours").alias("mean_age_hours"))
