"""Cross-station features over the neighbour links.

Neighbour values are fetched with one join of the hourly panel against the
link table (keyed by the neighbour), then folded back onto each station's
grid with a single aggregate per ``(station, hour)``. The data is clustered
by station first so that the fold and the station-ordered windows after it
share one exchange. Link tables are small dimensions (a few rows per gauge);
Spark's size-checked automatic broadcast and adaptive execution decide how
they are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import add_hours
from tideline.operators.cleaning import VARIABLES
from tideline.operators.hourly import network_hour_bounds
from tideline.operators.lookup import lookup_side
from tideline.session import checkpoint_root

ROLES = ("north", "bay", "gulf")


def role_links(links: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """One neighbour per (station, role): the smallest id when several."""
    return links.where(F.col("role").isin(*roles)).groupBy("station", "role") \
                .agg(F.min("neighbor").alias("neighbor"))


def neighbor_sets(links: DataFrame) -> DataFrame:
    """Distinct neighbours of each station under any role, itself excluded."""
    return links.where(F.col("station") != F.col("neighbor")) \
                .select("station", "neighbor").distinct()


def _with_neighbor_values(grid: DataFrame, panel: DataFrame, pairs: DataFrame,
                          cols: Sequence[str], tag: str | None) -> DataFrame:
    """Union of the station's own grid rows (``_src = 'self'``) and its
    neighbours' hourly values, relabelled to the station, clustered by
    station."""
    own = grid.select("station", "hour", F.lit("self").alias("_src"), *cols)
    nb_vals = panel.select(F.col("station").alias("neighbor"), "hour", *cols)
    src = F.col(tag) if tag else F.lit("neighbor")
    nb = pairs.join(nb_vals, "neighbor").select("station", "hour", src.alias("_src"), *cols)
    return own.unionByName(nb).repartition("station")


def neighbor_gradients(grid: DataFrame, panel: DataFrame, links: DataFrame) -> DataFrame:
    """Pressure, temperature and level differences to the north, bay and
    gulf neighbours; ``level_north_gulf_change`` is its one-hour change."""
    cols = ["pwl", "atp", "wtp", "bpr"]
    rows = _with_neighbor_values(grid, panel, role_links(links), cols, "role")

    def pick(role: str, c: str):
        return F.max(F.when(F.col("_src") == role, F.col(c)))

    folded = rows.groupBy("station", "hour").agg(
        F.max(F.when(F.col("_src") == "self", F.lit(1))).alias("_own"),
        *[pick("self", c).alias(f"s_{c}") for c in cols],
        *[pick(r, c).alias(f"{r}_{c}") for r in ROLES for c in cols]
    ).where(F.col("_own").isNotNull())
    return folded.select("station", "hour", *[c.alias(name) for name, c in gradients("s_").items()])


def gradients(own: str = "") -> dict[str, Column]:
    """Differences between a station's values, named ``own`` and the variable, and its neighbours', named ``north_pwl`` and so on."""
    w = Window.partitionBy("station").orderBy("hour")
    ng = F.col("north_pwl") - F.col("gulf_pwl")
    return {
        "pressure_north": F.col("north_bpr") - F.col(f"{own}bpr"),
        "pressure_bay": F.col("bay_bpr") - F.col(f"{own}bpr"),
        "water_air": F.col(f"{own}wtp") - F.col(f"{own}atp"),
        "wtp_north": F.col(f"{own}wtp") - F.col("north_wtp"),
        "wtp_bay": F.col(f"{own}wtp") - F.col("bay_wtp"),
        "level_north_gulf": ng,
        "level_bay_gulf": F.col("bay_pwl") - F.col("gulf_pwl"),
        "level_north_gulf_change": ng - F.lag(ng).over(w),
    }


def spatial_anomaly(grid: DataFrame, panel: DataFrame, links: DataFrame) -> DataFrame:
    """Neighbours' level mean and sample deviation at each hour, and the
    station's departure from that mean."""
    rows = _with_neighbor_values(grid, panel, neighbor_sets(links), ["pwl"], None)
    nb = F.when(F.col("_src") == "neighbor", F.col("pwl"))
    folded = rows.groupBy("station", "hour").agg(
        F.max(F.when(F.col("_src") == "self", F.lit(1))).alias("_own"),
        F.max(F.when(F.col("_src") == "self", F.col("pwl"))).alias("own_pwl"),
        *_spread(nb)
    ).where(F.col("_own").isNotNull())
    return folded.select("station", "hour", F.col("n_present").cast("int"), "neighbor_mean", "neighbor_std",
                         (F.col("own_pwl") - F.col("neighbor_mean")).alias("anomaly"))


def _spread(level: Column) -> list[Column]:
    """Number, mean and sample deviation (0 if all are equal) of the neighbours' levels, as aggregates."""
    std = F.when(F.count(level) < 2, F.lit(None)).when(F.min(level) == F.max(level), F.lit(0.0)).otherwise(F.stddev_samp(level))
    return [F.count(level).alias("n_present"), F.avg(level).alias("neighbor_mean"), std.alias("neighbor_std")]


def with_neighbors(hours: DataFrame, links: DataFrame) -> DataFrame:
    """``hours`` with what each station's neighbours measured at the hour.

    Adds ``north_pwl``, ``north_wtp``, ``north_bpr`` and so on for every role, and number, mean
    and deviation of all neighbours' levels (see ``spatial_anomaly``). ``hours`` is read
    once: each row goes to its own station and to those that it is a neighbour of, in one
    exchange by station, which also serves the station windows that follow.
    """
    told_cols, bits = ("pwl", "wtp", "bpr"), {"own": 1, "any": 2, **{role: 4 << i for i, role in enumerate(ROLES)}}
    as_bit = F.coalesce(*[F.when(F.col("role") == name, F.lit(bit)) for name, bit in bits.items()])
    pairs = role_links(links).select("station", "neighbor", "role").union(neighbor_sets(links).select("station", "neighbor", F.lit("any")))
    told = (pairs.groupBy("neighbor", "station").agg(F.bit_or(as_bit).alias("as"))
            .groupBy("neighbor").agg(F.collect_list(F.struct("station", "as")).alias("told")))
    own = F.array(F.struct("station", F.lit(bits["own"]).alias("as")))
    to = F.explode(F.when(F.col("told").isNull(), own).otherwise(F.concat(own, "told"))).alias("to")
    is_own, rest = F.col("to.as") == bits["own"], [c for c in hours.columns if c not in ("station", "hour", *told_cols)]
    sent = (hours.join(lookup_side(told), F.col("station") == F.col("neighbor"), "left").select(to, *hours.columns[1:])
            .select(F.col("to.station").alias("station"), "hour", F.col("to.as").alias("as"), *told_cols, *[F.when(is_own, F.col(c)).alias(c) for c in rest]))
    seen = lambda name, c: F.when(F.col("as").bitwiseAND(bits[name]) > 0, F.col(c))
    return (sent.repartition("station").groupBy("station", "hour")
            .agg(F.max(seen("own", "as")).alias("_own"), *[F.max(seen("own", c)).alias(c) for c in told_cols], *[F.max(c).alias(c) for c in rest],
                 *[F.max(seen(role, c)).alias(f"{role}_{c}") for role in ROLES for c in told_cols], *_spread(seen("any", "pwl")))
            .where("_own is not null").drop("_own"))


def neighbor_level_lags(hours: DataFrame, levels: DataFrame, links: DataFrame, lags: Sequence[int] = (1, 6)) -> DataFrame:
    """The levels of each station's north, bay and gulf neighbours some hours earlier.

    ``hours`` has the stations' hours, ``levels`` the hourly ``pwl`` of all gauges. A level
    is sent to the hours at which it is a lag, so the neighbour's record may start
    earlier or end later than the station's own.
    """
    shifts = F.explode(F.array(*map(F.lit, lags))).alias("lag")
    found = (role_links(links).join(levels.where("pwl is not null").withColumnRenamed("station", "neighbor"), "neighbor")
             .select("station", "hour", "role", "pwl", shifts)
             .select("station", add_hours(F.col("hour"), F.col("lag")).alias("hour"), "role", "lag", "pwl"))
    own = hours.select("station", "hour", F.lit(True).alias("own"))
    # Hardly any rows share an hour before they are moved, so they are not grouped in memory until then.
    return (own.unionByName(found, allowMissingColumns=True).repartition("station", "hour").groupBy("station", "hour")
            .agg(F.max("own").alias("own"), *[F.max(F.when((F.col("role") == role) & (F.col("lag") == k), F.col("pwl"))).alias(f"{role}_lag_{k}")
                                              for role in ROLES for k in lags])
            .where("own").drop("own"))


def station_graph(links: DataFrame) -> DataFrame:
    """Undirected, unweighted edges from the links, as directed pairs both ways."""
    e = links.where(F.col("station") != F.col("neighbor"))
    fwd = e.select(F.col("station").alias("src"), F.col("neighbor").alias("dst"))
    back = e.select(F.col("neighbor").alias("src"), F.col("station").alias("dst"))
    return fwd.unionByName(back).distinct()


def node_features(extent: DataFrame, panel: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Every station with a clean row at every network hour: a vector of its
    variables, the station's mean where the hour has none, 0 where the
    station has no value of that variable at all.

    ``extent`` holds the rows (with an ``hour``) whose first and last hour
    bound the network grid. Each station expands that range from the
    bounds (scalar subqueries), and the panel is joined back on
    (station, hour).
    """
    first, last = network_hour_bounds(extent)
    means = panel.groupBy("station").agg(*[F.avg(v).alias(f"m_{v}") for v in variables])
    hours = means.select("station", *[f"m_{v}" for v in variables],
                         F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    joined = hours.join(panel.select("station", "hour", *variables), ["station", "hour"], "left")
    x = F.array(*[F.coalesce(F.col(v), F.col(f"m_{v}"), F.lit(0.0)) for v in variables])
    return joined.select("station", "hour", x.alias("x"))


def neighbor_attention(nodes: DataFrame, edges: DataFrame, hops: int = 3,
                       temperature: float | None = None) -> DataFrame:
    """Mix each node's feature vector with its neighbours' over ``hops``.

    Per hop, every node attends over itself and its in-neighbours at the
    same hour with scaled dot-product scores ``x_i . x_j / sqrt(d)``, a
    softmax over ``(hour, dst)`` and a weighted sum of the vectors. Scores
    are fixed (not learned). Per hop, each node's vector is moved once, to the
    task of its hour, where the gauges it is linked to are looked up; the
    group size is the node's degree + 1. Each hop starts from the checkpointed
    vectors of the one before, so the plan doesn't grow with the hops.
    """
    checkpoint_root(nodes.sparkSession)
    scale = 1.0 if temperature is None else temperature
    cur = nodes.select("station", "hour", "x")
    told = lookup_side(edges.where("src != dst").groupBy(F.col("src").alias("station")).agg(F.collect_set("dst").alias("told")))
    add = lambda total, v: total + v
    for hop in range(hops):
        cur = cur.checkpoint() if hop else cur
        to = F.explode(F.concat(F.array("station"), F.coalesce("told", F.array().cast("array<string>"))))
        sent = cur.repartition("hour").join(told, "station", "left").select("station", "hour", "x", to.alias("dst"))
        groups = (sent.groupBy("dst", "hour").agg(F.max(F.when(F.col("station") == F.col("dst"), F.col("x"))).alias("own"), F.collect_list("x").alias("parts"))
                  .where("own is not null"))
        dot = lambda v: F.aggregate(F.zip_with("own", v, lambda a, b: a * b), F.lit(0.0), add)
        scored = groups.select("dst", "hour", "parts", F.transform("parts", lambda v: dot(v) / F.sqrt(F.size(v).cast("double")) / scale).alias("s"))
        weighted = scored.select("dst", "hour", "parts", "s", F.array_max("s").alias("top")).select(
            "dst", "hour", "parts", F.transform("s", lambda s: F.exp(s - F.col("top"))).alias("e"))
        weighted = weighted.select("dst", "hour", "parts", "e", F.aggregate("e", F.lit(0.0), add).alias("total"))
        mixed = F.zip_with("parts", "e", lambda v, e: F.transform(v, lambda one: one * (e / F.col("total"))))
        cur = weighted.select(F.col("dst").alias("station"), "hour", F.aggregate(
            mixed, F.array_repeat(F.lit(0.0), F.size(F.element_at("parts", 1))), lambda acc, v: F.zip_with(acc, v, add)).alias("x"))
    return cur
