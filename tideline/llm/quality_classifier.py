"""Document quality learned from labels: boosted trees over statistics of the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import boosting
from tideline.llm.text import WHITE_SPACE, SpanHasher, Texts, byte_table, mix, text_blocks, texts_of

#: At most so many labelled documents are learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HELD_OUT = "(coalesce(crc32(cast(doc_id as string)), 0) % 3 = 1)"
_CLASSES = np.zeros(256, np.int64)
for _number, _table in enumerate((
        byte_table((97, 122)), byte_table((65, 90)), byte_table((48, 57)), byte_table((32, 32)), byte_table((10, 10)),
        byte_table((44, 44), (46, 46), (58, 59), (63, 63)), byte_table((33, 33)), byte_table((124, 124)),
        byte_table((35, 38), (42, 43), (60, 62), (64, 64), (92, 92), (94, 96), (126, 126)), byte_table((128, 255))), 1):
    _CLASSES[_table] = _number
_N_CLASSES = 11


def statistics(texts: Texts) -> np.ndarray:
    """One row of numbers per text: sizes, shares of kinds of bytes, repetition of words and lines."""
    n, size = len(texts.offsets) - 1, np.maximum(np.diff(texts.offsets), 1)
    row = np.repeat(np.arange(n), np.diff(texts.offsets))
    kinds = np.bincount(row * _N_CLASSES + _CLASSES[texts.data], minlength=n * _N_CLASSES).reshape(n, _N_CLASSES)
    words = texts.words(WHITE_SPACE)
    counts = np.diff(words.first)
    owner, length = np.repeat(np.arange(n), counts), words.stop - words.start
    hashes = mix(SpanHasher(texts.data)(words.start, words.stop))
    per_word = lambda chosen: np.bincount(owner[chosen], minlength=n) / np.maximum(counts, 1)

    def distinct_share(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
        keys = np.sort(owners.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(np.bincount(owners, minlength=n), 1)
    pairs = mix(hashes[1:] + hashes[:-1] * np.uint64(3))
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))[:len(hashes)]
    last = texts.data[words.stop - 1]
    return np.column_stack([
        np.log1p(size), np.log1p(counts), kinds / size[:, None], np.bincount(owner, length, n) / np.maximum(counts, 1),
        per_word(length > 20), per_word(again), per_word(_CLASSES[last] >= 7), per_word(_CLASSES[last] == 6),
        distinct_share(hashes, owner), distinct_share(pairs, owner[1:])]).astype(np.float32)


def _statistics_rows(batches):
    for rows, texts in text_blocks(batches):
        yield pa.record_batch({"doc_id": rows["doc_id"], "numbers": pa.array(list(statistics(texts)), pa.list_(pa.float32()))})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Fit on labelled documents whose crc32(doc_id as text) mod 3 is not 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are left
    out, several labels of a document count as the lower one. The statistics
    leave Spark, not the texts.
    """
    labels = (labels.where("doc_id is not null and quality is not null and not " + HELD_OUT)
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    chosen = (docs.where("not " + HELD_OUT).select("doc_id", "text")
              .mapInArrow(_statistics_rows, "doc_id long, numbers array<float>").join(labels, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "numbers").limit(rows).toArrow())
    width = statistics(texts_of(pa.array([""]))).shape[1]
    values = np.array(chosen["numbers"].to_pylist(), np.float32).reshape(-1, width)
    return boosting.fit(values, chosen["quality"].to_numpy().astype(float))


def quality_of(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Column:
    """The probability that a document of ``docs`` is a good one, by its ``text`` alone.

    Whole texts are scored; a null counts as an empty one. Without any label all
    scores are 0.5.
    """
    model = train(docs, labels, rows)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text})
        found = [model.probability(statistics(texts)) for _, texts in text_blocks(iter([batch]))]
        return pa.array(np.concatenate(found) if found else [], pa.float64())
    return score("text")


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``quality_of`` as column ``quality_score``, in place of one that has this name already."""
    return docs.withColumn("quality_score", quality_of(docs, labels, rows))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, as they are."""
    return docs.where(quality_of(docs, labels) >= least)
