"""Quality grades and usage recommendations from missing shares (percent)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quality_grade(missing_pct: Column) -> Column:
    """below 5 Excellent, below 10 Good, below 20 Acceptable, below 50 Poor, else Unusable."""
    return (F.when(missing_pct < 5, "Excellent")
             .when(missing_pct < 10, "Good")
             .when(missing_pct < 20, "Acceptable")
             .when(missing_pct < 50, "Poor")
             .otherwise("Unusable"))


def station_recommendation(missing_pct: Column) -> Column:
    """Station-level advice: below 10 recommended, below 20 use with caution."""
    return (F.when(missing_pct < 10, "recommended")
             .when(missing_pct < 20, "use with caution")
             .otherwise("not recommended"))


def sensor_status(missing_pct: Column) -> Column:
    """Sensor-level advice: below 10 recommended, below 30 caution."""
    return (F.when(missing_pct < 10, "recommended")
             .when(missing_pct < 30, "caution")
             .otherwise("not recommended"))
