"""Wind terms from speed and direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wind_components(speed: Column, direction_deg: Column, convention: str = "math") -> dict[str, Column]:
    """East-west and north-south wind components.

    ``math`` (the training convention) gives ``u = s cos(theta)``,
    ``v = s sin(theta)``; ``meteo`` gives ``u = -s sin(theta)``,
    ``v = -s cos(theta)`` (direction the wind blows from). The along-channel
    component is a copy of ``v``.
    """
    theta = F.radians(direction_deg)
    if convention == "math":
        u, v = speed * F.cos(theta), speed * F.sin(theta)
    elif convention == "meteo":
        u, v = -speed * F.sin(theta), -speed * F.cos(theta)
    else:
        raise ValueError(f"unknown convention {convention!r}")
    return {"wind_u": u, "wind_v": v, "along_channel": v}


def wind_stress(speed: Column, scale: float = 1.0) -> Column:
    """Wind stress proxy ``s^2 * scale``."""
    return speed * speed * F.lit(scale)
