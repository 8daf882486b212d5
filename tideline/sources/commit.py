"""Write-once table folders with an explicit commit marker.

A job that may be stopped at any point writes each attempt into a fresh
``attempt-<id>`` folder below the table folder and, only after Spark's job
commit succeeded, records the attempt in a ``_COMMITTED`` marker (written to
a temporary name and renamed into place). Readers follow the marker. Nothing
is ever deleted: a rerun that finds a marker reuses the committed data, and
an attempt left behind by a stopped run is simply never referenced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_path(spark: SparkSession, path: str) -> str | None:
    """The committed data folder of table ``path``, or None."""
    fs, p, jvm = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(p, MARKER)
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        attempt = reader.readLine()
    finally:
        stream.close()
    return f"{path.rstrip('/')}/{attempt.strip()}"


def write_committed(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> str:
    """Write ``df`` once as table ``path`` and return its data folder.

    If the table is already committed, nothing is written and the committed
    folder is returned, so reruns and resumed jobs see the same data.
    """
    spark = df.sparkSession
    done = committed_path(spark, path)
    if done is not None:
        return done
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    target = f"{path.rstrip('/')}/{attempt}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target if commit(spark, path, attempt) else committed_path(spark, path) or target


def commit(spark: SparkSession, path: str, attempt: str) -> bool:
    """Make the written folder ``attempt`` the data of table ``path``; false if another writer was first.

    An attempt without rows may have left no folder, which is then made.
    """
    fs, p, jvm = _fs(spark, path)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(p, attempt))
    tmp = jvm.org.apache.hadoop.fs.Path(p, f".{MARKER}.{attempt}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()
    # If another writer committed first, its data wins and ours is unused.
    return fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(p, MARKER))


def read_committed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    data = committed_path(spark, path)
    if data is None:
        raise FileNotFoundError(f"table {path} has no committed data")
    return spark.read.format(fmt).load(data)


def list_committed(spark: SparkSession, parent: str) -> list[str]:
    """Names of the sub-tables of ``parent`` that carry a commit marker."""
    fs, p, jvm = _fs(spark, parent)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, MARKER)):
                names.append(child.getName())
    return sorted(names)
