"""tideline: PySpark operators for networks of coastal sensor time series.

Tide gauges report water level and weather variables as a raw feed. The
library turns that feed into curated readings, profiles data quality, fills
gaps, derives tidal, wind, pressure and cross-station features, fits and
blends multi-horizon forecasts with Spark MLlib, and scores forecasts against
a persistence baseline.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column ->
Column``) function keyed by station, so the work scales with the number of
gauges rather than with the length of any single series.

Sub-packages:

* ``sources``   -- table readers/writers with fixed schemas, export parsing,
                   feature manifests and model persistence.
* ``functions`` -- column expressions (calendar, tides, wind, grades, stats).
* ``operators`` -- cleaning, hourly panels, gap filling, quality profiles,
                   features, spatial features, forecast scoring, ensembles
                   and MLlib models.
* ``plans``     -- end-to-end jobs that read a folder of tables.
* ``streaming`` -- Structured Streaming maintenance of hourly statistics.
"""

__version__ = "0.1.0"
