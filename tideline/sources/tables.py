"""Fixed-schema readers and writers for the gauge network's tables.

Schemas are always passed explicitly: inference would turn station ``000412``
into the number 412 on CSV input, and would let a drifting feed change column
types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

SENSOR_VARS_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lower_limit", T.DoubleType()),
    T.StructField("upper_limit", T.DoubleType()),
])

GAUGES_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("datum_offset_m", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("commissioned", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])

EXPORT_CELLS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("cell_text", T.StringType()),
])

STATION_LINKS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("neighbor", T.StringType()),
])

FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("run_id", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS_SCHEMA,
    "sensor_vars": SENSOR_VARS_SCHEMA,
    "gauges": GAUGES_SCHEMA,
    "export_cells": EXPORT_CELLS_SCHEMA,
    "later_cells": EXPORT_CELLS_SCHEMA,
    "station_links": STATION_LINKS_SCHEMA,
    "forecast_log": FORECAST_LOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema.

    ``fmt`` may be ``parquet`` (``<root>/<name>.parquet``) or ``csv``
    (``<root>/<name>.csv``, headed). Column pruning and filters applied later
    are pushed into the scan by Catalyst.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(root, name))
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True)
                .option("mode", "PERMISSIVE")
                .csv(f"{root.rstrip('/')}/{name}.csv"))
    raise ValueError(f"unsupported format {fmt!r}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a whole table (headed CSV or Parquet)."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rows are clustered by the partition columns first so that each task
    writes few files per partition; a large partition is split over several
    tasks, each of about the session's advisory partition size.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
