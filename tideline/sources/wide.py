"""Wide sensor sheets (a time column, then one column per
``<station>-<variable>``) read from CSV or Parquet files.

Every column is read as text so that station ids keep their leading zeros
and a stray footer line cannot change a column's type. The sheet is melted
into cells with ``DataFrame.unpivot`` (nulls kept) and parsed by the same
rules as exported cells, so levels and weather from any number of files end
up as one long readings table; merging level and weather sheets is then a
union, not a join on time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.exports import parse_wide_exports


def time_column(columns: Sequence[str]) -> str:
    """The first column whose lower-cased name contains 'date' or 'time'."""
    for c in columns:
        if "date" in c.lower() or "time" in c.lower():
            return c
    raise ValueError(f"no date or time column among {list(columns)}")


def sheet_cells(wide: DataFrame, time_col: str | None = None) -> DataFrame:
    """Cells of a wide sheet: file_name, line_no, time_text, column_name, cell_text."""
    tcol = time_col or time_column(wide.columns)
    values = [c for c in wide.columns if c != tcol and not c.startswith("_")]
    text = wide.select(F.col(tcol).cast("string").alias("time_text"),
                       *[F.col(f"`{c}`").cast("string").alias(c) for c in values],
                       F.input_file_name().alias("file_name"))
    long = text.unpivot(["file_name", "time_text"], values, "column_name", "cell_text")
    return long.select("file_name", F.lit(None).cast("int").alias("line_no"), "time_text", "column_name",
                       F.coalesce("cell_text", F.lit("")).alias("cell_text"))


def read_sensor_export(spark: SparkSession, paths: str | Sequence[str], fmt: str = "csv") -> DataFrame:
    """Long readings (station, variable, ts, value, file_name) from wide
    level or weather sheets; lines whose time does not parse are dropped."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "csv":
        wide = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    elif fmt == "parquet":
        wide = spark.read.parquet(*paths)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return parse_wide_exports(sheet_cells(wide))
