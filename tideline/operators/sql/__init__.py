"""Reference SQL for the operators, written for DuckDB.

Each ``<query>.sql`` states what the query of that name returns, over views
named after the tables (``readings``, ``sensor_vars``, ``station_links``,
``export_cells``, ``forecast_log``). The tests run the Spark job and the SQL
on the same small tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
