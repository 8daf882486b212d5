"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import functools
import hashlib
import os
import pathlib

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime; skew-join splitting protects
# the joins that carry a hot gauge.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "tideline", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, progress logs and streaming checkpoints
    below it, so on a cluster it must be a folder every executor sees
    (HDFS, an object store): a job that loses executors then resumes from
    the tables already written there. Only a local-mode session without the
    setting (as in unit tests) falls back to a folder under the system
    temporary directory, recorded in the session so that every later call
    agrees; a cluster session without it is an error rather than a silent
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a folder shared by all "
                             "executors (e.g. on HDFS or an object store)")
        path = os.path.join(os.environ.get("TMPDIR", "/tmp"), "tideline-checkpoints")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Digest of the library's own source, so that output written by one
    version of the code is never picked up by another."""
    root = pathlib.Path(__file__).parent
    h = hashlib.sha1()
    for f in sorted(list(root.rglob("*.py")) + list(root.rglob("*.sql"))):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, total size, file count and latest modification time of ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return path
    files = fs.listFiles(p, True)
    size = count = newest = 0
    while files.hasNext():
        st = files.next()
        size += st.getLen()
        count += 1
        newest = max(newest, st.getModificationTime())
    return f"{path}:{size}:{count}:{newest}"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over the given input paths.

    The same inputs (and the same library code) always map to the same
    folder, so a stopped job resumes where it left off and a rerun finds its
    own earlier output; changed inputs or code map to a new folder.
    """
    key = [code_fingerprint()] + [input_fingerprint(spark, i) for i in inputs]
    digest = hashlib.sha1("\x00".join(key).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tideline/{job}/{digest}"


def state_folder(spark: SparkSession, job: str, path: str) -> str:
    """The lasting folder of a job that keeps state about the table at ``path``.

    Unlike ``job_folder`` it stays the same when the table grows, so a later run
    goes on from what earlier ones did. The job itself has to notice changes.
    """
    return f"{checkpoint_root(spark)}/tideline/{job}/{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:16]}"
