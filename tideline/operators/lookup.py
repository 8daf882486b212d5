"""Joins against small lookup tables such as the variable catalog.

A broadcast join ships the lookup side to every executor and spares the
large side a shuffle, but only pays while that side is small. The hint is
therefore given only after a row count has shown the table to be within
``max_rows``; a larger table is joined by the ordinary shuffle join (and
adaptive execution may still turn that into a broadcast once it has
measured the actual size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast: a catalog of this many rows
# with a few columns stays far below executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The count runs on the projected lookup table (a metadata read for a
    parquet catalog), never on the large side of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
