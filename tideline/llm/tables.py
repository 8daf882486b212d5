"""Intermediate tables in the shared folder, and fixed-size key filters."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import checkpoint_root


def written(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written rows, so a lost executor costs no more
    than the step at hand, and rows read twice are the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tideline/llm/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class KeyFilter:
    """A bitmap of fixed size over 64-bit keys: no key is missed, some others pass.

    Its size doesn't depend on the number of keys, so it can always be sent to
    every task; with very many keys it only lets more rows through.
    """

    def __init__(self, keys: DataFrame, bits: int = 26):
        """``keys``: one column of 64-bit integers that are hashes already."""
        key = F.col(keys.columns[0])
        place = key.bitwiseAND(F.lit((1 << bits) - 1))
        words = (keys.where(key.isNotNull())
                 .groupBy(F.shiftright(place, 6).alias("word"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({keys.columns[0]} & 63 as int))")).alias("set"))
                 .toArrow())
        self.mask = np.uint64((1 << bits) - 1)
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)

    def __contains__(self, key: int) -> bool:
        return bool(self.passes(np.array([key % 2**64], np.uint64))[0])

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = keys & self.mask
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0
