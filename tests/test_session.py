"""Checkpoint-folder resolution and size-checked lookup joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tideline.operators.lookup import lookup_side
from tideline.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """Stands in for a session: only the settings and the master matter here."""

    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_cluster_session_without_checkpoint_dir_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn", {}))


def test_cluster_session_uses_the_named_shared_folder():
    session = _Session("spark://head:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert checkpoint_root(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.checkpoint_dir == "hdfs://nn/shared/ckpt/"


def test_local_session_without_setting_gets_a_recorded_folder():
    session = _Session("local[2]", {})
    path = checkpoint_root(session)
    assert session.conf.get("spark.checkpoint.dir") == path
    assert checkpoint_root(session) == path


def _broadcast_hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_lookup_side_hints_broadcast_only_within_the_bound(spark):
    catalog = spark.range(10).select(F.col("id").cast("string").alias("variable"))
    assert _broadcast_hinted(lookup_side(catalog, max_rows=10))
    assert not _broadcast_hinted(lookup_side(catalog, max_rows=9))
    facts = spark.range(100).select((F.col("id") % 20).cast("string").alias("variable"))
    joined = facts.join(lookup_side(catalog, max_rows=9), "variable", "left_semi")
    assert joined.count() == 50
