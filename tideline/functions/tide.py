"""Astronomical tide terms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.time import hours_since

# Periods in hours of the four main tidal constituents: principal lunar
# semidiurnal (M2), principal solar semidiurnal (S2), larger lunar elliptic
# semidiurnal (N2) and lunisolar diurnal (K1).
TIDAL_PERIODS_HOURS = {"m2": 12.4206, "s2": 12.0, "n2": 12.6583, "k1": 23.9345}

# Synodic month in days, used for the spring-neap indicator.
LUNAR_MONTH_DAYS = 29.53


def tidal_harmonics(ts: Column | str, periods: dict[str, float] = TIDAL_PERIODS_HOURS) -> dict[str, Column]:
    """``<name>_sin`` and ``<name>_cos`` of ``2 pi t / period`` per constituent,
    with t the fractional hours since 2000-01-01."""
    t = hours_since(ts)
    out = {}
    for name, period in periods.items():
        angle = t * F.lit(2.0 * math.pi / period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def lunar_cycle(ts: Column | str, period_days: float = LUNAR_MONTH_DAYS) -> dict[str, Column]:
    """Lunar phase in [0, 1) and ``spring_neap = cos(2 pi phase)``.

    ``pmod`` keeps the phase non-negative for times before 2000.
    """
    period = period_days * 24.0
    phase = F.pmod(hours_since(ts), F.lit(period)) / F.lit(period)
    return {"lunar_phase": phase, "spring_neap": F.cos(phase * F.lit(2.0 * math.pi))}
