"""Numerically guarded statistics.

Partial aggregates merged across tasks can leave a sum of squares of about
1e-30 for a constant column, which turns into a spurious correlation or skew.
Every ratio below is therefore guarded by an exact ``min < max`` test on its
inputs and computed with ``try_divide`` so that ANSI mode never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_parts(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates needed by :func:`pearson_from_parts` for one pair.

    Rows where either side is null are ignored (pairwise complete).
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return [
        F.count(xs).alias(f"{prefix}_n"),
        F.regr_sxy(ys, xs).alias(f"{prefix}_sxy"),
        F.regr_sxx(ys, xs).alias(f"{prefix}_sxx"),
        F.regr_syy(ys, xs).alias(f"{prefix}_syy"),
        (F.min(xs) < F.max(xs)).alias(f"{prefix}_xvar"),
        (F.min(ys) < F.max(ys)).alias(f"{prefix}_yvar"),
    ]


def pearson_from_parts(prefix: str) -> Column:
    """Pearson r from :func:`pearson_parts`; null for n < 2 or a constant side."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}_{name}")

    ok = (c("n") >= 2) & c("xvar") & c("yvar")
    r = F.try_divide(c("sxy"), F.sqrt(c("sxx") * c("syy")))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def adjusted_skewness(x: Column) -> Column:
    """Sample skewness with the ``sqrt(n(n-1))/(n-2)`` adjustment.

    Null below three values or when every value is equal.
    """
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    adj = F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((F.count(x) >= 3) & (F.min(x) < F.max(x)), g1 * adj)


def var_pop_guarded(x: Column) -> Column:
    """Population variance, exactly 0 when all values are equal."""
    return F.when(F.min(x) < F.max(x), F.var_pop(x)).otherwise(F.lit(0.0))
