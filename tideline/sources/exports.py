"""Wide sensor exports (one row per data cell) into long readings.

Exported sheets have a time column and one column per ``<station>-<variable>``.
They arrive here already split into cells (file, line, time text, column
header, cell text), so parsing is a projection and a filter: no row of one
file depends on another, and the work spreads over all cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Time layouts accepted in the first column of an export line:
# 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM' and 'YYYY-MM-DD HH:MM'.
TIME_PATTERN = r"^(\d{4})-(\d\d)-(\d\d)(?: |T(?=.{5}$))(\d\d):(\d\d)(?::([0-5]\d))?$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Cell texts that mean "no value", compared case-insensitively after trimming.
MISSING_MARKERS = ("", "nan", "--", "n/a")


def parse_export_time(text: Column) -> Column:
    """The naive timestamp of the trimmed text in one of the accepted
    layouts, else null. Parts are read by pattern and assembled directly,
    so the session time zone never shifts a wall-clock time."""
    t = F.trim(text)
    parts = [F.regexp_extract(t, TIME_PATTERN, i) for i in range(1, 7)]
    seconds = F.when(parts[5] == "", F.lit("0")).otherwise(parts[5])
    return F.when(t.rlike(TIME_PATTERN), F.try_make_timestamp_ntz(
        *[p.try_cast("int") for p in parts[:5]], seconds.try_cast("decimal(8,6)")))


def parse_cell(text: Column) -> Column:
    """A decimal number, or null for a missing marker or unreadable text."""
    t = F.trim(text)
    return F.when(~F.lower(t).isin(*MISSING_MARKERS) & t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_wide_exports(cells: DataFrame) -> DataFrame:
    """Long readings from export cells: station and variable from the column
    header (split at its first ``-``), parsed time and value. Lines whose
    time does not parse -- footers, blanks -- are dropped."""
    ts = parse_export_time(F.col("time_text"))
    header = F.col("column_name")
    dash = F.instr(header, "-")
    return cells.select(
        F.substring(header, F.lit(1), dash - 1).alias("station"),
        F.lower(F.substring(header, dash + 1, F.length(header))).alias("variable"),
        ts.alias("ts"), parse_cell(F.col("cell_text")).alias("value"), "file_name",
    ).where(F.col("ts").isNotNull() & (dash > 0))
