"""Correlation between gauges and between a gauge's own variables."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.stats import pearson_from_parts, pearson_parts
from tideline.functions.time import hour_index
from tideline.operators.cleaning import VARIABLES


# Gauges per block in the all-pairs correlation, and hours per slice. A task
# holds two blocks' hourly series over one slice as dense matrices
# (block_size x slice), however long the record is, and every hourly value is
# shipped to about (gauges / block_size) block pairs.
BLOCK_SIZE = 128
SLICE_HOURS = 2048

PAIR_SCHEMA = ("station_a string, station_b string, n bigint, r double, mean_a double, mean_b double, "
               "cxx double, cyy double, cxy double, low_a double, high_a double, low_b double, high_b double")


def station_correlation(hourly: DataFrame, variable: str = "pwl", pairs: DataFrame | None = None,
                        block_size: int = BLOCK_SIZE, n_stations: int | None = None) -> DataFrame:
    """Pearson r of one variable between gauges on hours both measured.

    Without ``pairs`` every pair of gauges is scored (the output is
    quadratic in the gauges by definition). The hourly rows are never joined
    on the hour, which would emit one row per pair and hour: gauges are
    hashed into blocks of about ``block_size``, each hourly value goes to the
    block pairs its gauge belongs to, and one task per block pair and slice of
    hours computes the pair statistics of its two blocks as matrix products
    (:func:`block_pair_correlation`), which are then added up. With ``pairs`` (``station_a,
    station_b``, e.g. the station graph's edges) the join touches only those
    pairs. Each unordered pair is computed once and mirrored in the same pass
    (one row exploded into both orders), so (a, b) and (b, a) agree exactly.

    ``n_stations`` (e.g. the row count of the gauge table) only sizes the
    blocks; without it the gauges in ``hourly`` are counted first.
    """
    v = hourly.where((F.col("variable") == variable) & F.col("value").isNotNull()) \
              .select("station", "hour", "value")
    if pairs is None:
        half = _all_pairs(v, block_size, n_stations)
    else:
        a = v.select(F.col("station").alias("station_a"), "hour", F.col("value").alias("x"))
        b = v.select(F.col("station").alias("station_b"), "hour", F.col("value").alias("y"))
        p = pairs.select(F.least("station_a", "station_b").alias("station_a"),
                         F.greatest("station_a", "station_b").alias("station_b")) \
                 .where(F.col("station_a") != F.col("station_b")).distinct()
        joined = p.join(a, "station_a").join(b, ["station_b", "hour"])
        stats = joined.groupBy("station_a", "station_b").agg(*pearson_parts(F.col("x"), F.col("y"), "p"))
        half = stats.select("station_a", "station_b", F.col("p_n").cast("long").alias("n"),
                            pearson_from_parts("p").alias("r"))
    def ordered(x: str, y: str):
        return F.struct(F.col(x).alias("station_a"), F.col(y).alias("station_b"), "n", "r")

    both = F.explode(F.array(ordered("station_a", "station_b"), ordered("station_b", "station_a")))
    return half.select(both.alias("_p")).select("_p.*")


def _all_pairs(v: DataFrame, block_size: int, n_stations: int | None) -> DataFrame:
    """Every unordered pair (station_a < station_b) of gauges in ``v``."""
    if n_stations is None:
        n_stations = v.select("station").distinct().count()
    n_blocks = max(1, -(-n_stations // block_size))
    block = F.pmod(F.xxhash64("station"), F.lit(n_blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_other")
    part = F.floor(hour_index(F.col("hour")) / SLICE_HOURS).alias("part")
    routed = v.select("station", "hour", "value", block.alias("block"), other, part)
    routed = routed.select("station", "hour", "value", "block", "part",
                           F.least("block", "_other").alias("lo"), F.greatest("block", "_other").alias("hi"))
    parts = routed.groupBy("lo", "hi", "part").applyInPandas(
        lambda key, pdf: block_pair_correlation(key[:2], pdf), PAIR_SCHEMA).where("n > 0")
    # Gauges that never measured in the same slice are a pair as well.
    known = v.select("station").distinct()
    pairs = known.select(F.col("station").alias("station_a")).join(known.select(F.col("station").alias("station_b")), F.expr("station_a < station_b"))
    return pairs.join(_added(parts), ["station_a", "station_b"], "left").select(
        "station_a", "station_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")


def _added(parts: DataFrame) -> DataFrame:
    """``n`` and ``r`` of each pair from its statistics by slice: within the slices, and between their means."""
    pair = Window.partitionBy("station_a", "station_b")
    mean = lambda side: F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair) / F.sum("n").over(pair)
    apart = parts.select("*", (F.col("mean_a") - mean("a")).alias("da"), (F.col("mean_b") - mean("b")).alias("db"))
    total = lambda within, a, b: F.sum(F.col(within) + F.col("n") * F.col(a) * F.col(b))
    varies = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    r = total("cxy", "da", "db") / F.sqrt(total("cxx", "da", "da") * total("cyy", "db", "db"))
    return apart.groupBy("station_a", "station_b").agg(
        F.sum("n").alias("n"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def _integer_codes(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per column, 1.. for each distinct value (equal values share a code), 0 where missing; and the value of each code."""
    q, values = np.zeros(w.shape), np.full((w.shape[1], len(w) + 1), np.nan)
    for j in range(w.shape[1]):
        codes, found = pd.factorize(w[:, j], use_na_sentinel=True)
        q[:, j] = codes + 1
        values[j, 1:len(found) + 1] = found
    return q, values


def _bounds(constant: np.ndarray, codes: np.ndarray, n: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The only value of a side that is constant on the shared hours, as lowest and highest; else no bounds."""
    only = values[np.arange(len(values))[:, None], np.where(constant, codes // np.maximum(n, 1), 0)]
    return np.where(constant, only, -np.inf), np.where(constant, only, np.inf)


def block_pair_correlation(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Pair statistics between the gauges of block ``lo`` and block ``hi``.

    The two blocks' hourly series are laid out as hours x gauges matrices;
    counts and sums over the hours both gauges measured are then matrix
    products. Values are shifted by their gauge's mean before the sums
    (Pearson r does not change) so that the centred sums keep their
    precision. Whether a side is constant on the shared hours is decided
    exactly: each gauge's values get integer codes (equal values, equal
    code), and a side is constant when ``n * sum(q^2) - sum(q)^2`` is 0;
    every partial sum there is an integer below 2^53, so the float products
    are exact.

    Besides ``n`` and ``r`` the result has what pairs need to be added up over
    several calls: both sides' means, centred sums, and lowest and highest value
    (infinite unless the side is constant).
    """
    lo, hi = (int(k) for k in key)
    first = sorted(pdf.loc[pdf["block"] == lo, "station"].unique())
    second = first if lo == hi else sorted(pdf.loc[pdf["block"] == hi, "station"].unique())
    if not first or not second:
        kinds = {"string": object, "bigint": "int64", "double": float}
        return pd.DataFrame({name: pd.Series([], dtype=kinds[kind]) for name, kind in map(str.split, PAIR_SCHEMA.split(","))})
    # Hours x gauges, NaN where a gauge has no value; each (station, hour) occurs once.
    hour_idx, hours = pd.factorize(pdf["hour"])
    column = {s: j for j, s in enumerate(first + ([] if lo == hi else second))}
    wide = np.full((len(hours), len(column)), np.nan)
    wide[hour_idx, pdf["station"].map(column).to_numpy()] = pdf["value"].to_numpy(dtype=float)
    xa = wide[:, :len(first)]
    xb = xa if lo == hi else wide[:, len(first):]
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    fa, fb = ma.astype(float), mb.astype(float)
    mean_a, mean_b = np.nanmean(xa, axis=0), np.nanmean(xb, axis=0)
    za, zb = np.where(ma, xa - mean_a, 0.0), np.where(mb, xb - mean_b, 0.0)
    n = fa.T @ fb
    sx, sy = za.T @ fb, fa.T @ zb
    with np.errstate(divide="ignore", invalid="ignore"):
        cxx = (za * za).T @ fb - sx * sx / n
        cyy = fa.T @ (zb * zb) - sy * sy / n
        cxy = za.T @ zb - sx * sy / n
        r = np.clip(cxy / np.sqrt(cxx * cyy), -1.0, 1.0)
        mean_a, mean_b = mean_a[:, None] + sx / n, mean_b + sy / n
    (qa, values_a), (qb, values_b) = _integer_codes(xa), _integer_codes(xb)
    ni = n.astype(np.int64)
    qx, qy = (qa.T @ fb).astype(np.int64), (fa.T @ qb).astype(np.int64)
    qxx, qyy = ((qa * qa).T @ fb).astype(np.int64), (fa.T @ (qb * qb)).astype(np.int64)
    flat_a, flat_b = ni * qxx == qx * qx, ni * qyy == qy * qy
    r = np.where((ni >= 2) & ~flat_a & ~flat_b, r, np.nan)
    low_a, high_a = _bounds(flat_a, qx, ni, values_a)
    low_b, high_b = (side.T for side in _bounds(flat_b.T, qy.T, ni.T, values_b))
    cxx, cyy, cxy = np.where(flat_a, 0.0, cxx), np.where(flat_b, 0.0, cyy), np.where(flat_a | flat_b, 0.0, cxy)
    ia, ib = np.meshgrid(np.arange(len(first)), np.arange(len(second)), indexing="ij")
    sa, sb = np.asarray(first, dtype=object)[ia], np.asarray(second, dtype=object)[ib]
    keep = (sa < sb) if lo == hi else np.ones(sa.shape, dtype=bool)
    turned = (sa > sb)[keep]
    sides = {"mean": (mean_a, mean_b), "low": (low_a, low_b), "high": (high_a, high_b), "c": (cxx, cyy)}
    ordered = {name: (np.where(turned, b[keep], a[keep]), np.where(turned, a[keep], b[keep])) for name, (a, b) in sides.items()}
    # NaN r (no shared hours, too few or a constant side) arrives in Spark as null.
    return pd.DataFrame({"station_a": np.where(sa < sb, sa, sb)[keep], "station_b": np.where(sa < sb, sb, sa)[keep],
                         "n": ni[keep], "r": r[keep], "mean_a": ordered["mean"][0], "mean_b": ordered["mean"][1],
                         "cxx": ordered["c"][0], "cyy": ordered["c"][1], "cxy": cxy[keep],
                         "low_a": ordered["low"][0], "high_a": ordered["high"][0], "low_b": ordered["low"][1], "high_b": ordered["high"][1]})


def correlated_pairs(corr: DataFrame, above: float = 0.8) -> DataFrame:
    """Upper-triangle pairs with signed ``r > above``."""
    return corr.where((F.col("station_a") < F.col("station_b")) & (F.col("r") > above)) \
               .select("station_a", "station_b", "r")


def prune_correlated(clean: DataFrame, variables: Sequence[str] = VARIABLES, above: float = 0.95) -> DataFrame:
    """Per station, drop a variable when any earlier one (dropped or not)
    has signed r strictly above ``above`` with it.

    A station's variables are those it has clean rows of. r is taken on its
    hours where all of them have values (listwise complete); a constant side
    gives null r, which drops nothing. One aggregate per station computes
    all k(k-1)/2 pairs; only hours with rows can be complete, so the
    station grid's inserted empty hours never need to be built.
    """
    panel = clean.groupBy("station", "hour").agg(
        *[F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables],
        *[F.bool_or(F.col("variable") == v).alias(f"_row_{v}") for v in variables])
    carries = panel.groupBy("station").agg(
        *[F.bool_or(f"_row_{v}").alias(f"_carries_{v}") for v in variables])
    complete = F.lit(True)
    for v in variables:
        complete = complete & (F.col(v).isNotNull() | ~F.col(f"_carries_{v}"))
    rows = panel.join(carries, "station").where(complete)
    pairs = list(itertools.combinations(variables, 2))
    stats = rows.groupBy("station").agg(*[part for i, j in pairs
                                          for part in pearson_parts(F.col(i), F.col(j), f"{i}_{j}")])
    long = stats.select("station", F.inline(F.array(*[
        F.struct(F.lit(i).alias("earlier"), F.lit(j).alias("variable"),
                 pearson_from_parts(f"{i}_{j}").alias("r"))
        for i, j in pairs])))
    per_var = long.groupBy("station", "variable").agg(
        F.max("r").alias("max_r"), F.bool_or(F.col("r") > above).alias("drop"))
    listed = carries.select("station", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"_carries_{v}").alias("carried")) for v in variables])))
    return listed.where("carried").join(per_var, ["station", "variable"], "left").select(
        "station", "variable", (~F.coalesce(F.col("drop"), F.lit(False))).alias("kept"), "max_r")
