"""Finding benchmark items inside training documents by winnowing.

Of every ``WINDOW`` consecutive words, the run of ``GRAM_WORDS`` words with the
smallest hash is a fingerprint. A window that a document shares with an item has
the same fingerprint in both, so joining fingerprints misses no shared window.
Each carries the hashes of the words around it, enough to extend a match to the
whole windows that hold it and to refuse those that go no further. Items shorter
than a window are matched as they are, by one hash for all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import KeyFilter, written
from tideline.llm.text import (NOT_ALPHANUMERIC, SpanHasher, least_in_windows, mix, sequence_hashes,
                               text_blocks)

WINDOW = 10
GRAM_WORDS = 5
_AROUND = WINDOW - GRAM_WORDS


def _word_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.lower()
    words = texts.words(NOT_ALPHANUMERIC)
    return mix(SpanHasher(texts.data)(words.start, words.stop)), words.first


def _runs(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """First words of all runs of ``length`` words that don't cross texts."""
    start = np.arange(max(len(hashes) - length + 1, 0))
    row = np.searchsorted(first, start, side="right") - 1
    return start[start + length <= first[row + 1]]


def _fingerprints(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the chosen grams."""
    grams = sequence_hashes(hashes, GRAM_WORDS)
    chosen = np.zeros(len(grams), bool)
    chosen[least_in_windows(grams, WINDOW - GRAM_WORDS + 1)[_runs(hashes, first, WINDOW)]] = True
    return np.flatnonzero(chosen), grams[chosen]


def _surroundings(hashes: np.ndarray, first: np.ndarray, place: np.ndarray, outside: int) -> pa.Array:
    """Hashes of the words from ``_AROUND`` before a gram to as many after it."""
    row = np.searchsorted(first, place, side="right") - 1
    at = place[:, None] + np.arange(-_AROUND, WINDOW)
    inside = (at >= first[row][:, None]) & (at < first[row + 1][:, None])
    words = np.where(inside, hashes[np.clip(at, 0, max(len(hashes) - 1, 0))], np.uint64(outside))
    return pa.array([w.tobytes() for w in words], pa.binary())


def _item_fingerprints(batches):
    for rows, texts in text_blocks(batches):
        hashes, first = _word_hashes(texts)
        place, grams = _fingerprints(hashes, first)
        counts = np.diff(first)
        short = np.flatnonzero((counts > 0) & (counts < WINDOW))
        whole = np.array([sequence_hashes(hashes[first[i]:first[i + 1]], counts[i])[0] for i in short], np.uint64)
        row = np.concatenate((np.searchsorted(first, place, side="right") - 1, short))
        around = _surroundings(hashes, first, place, 1)
        yield pa.record_batch({"gram": np.concatenate((grams, whole)).view(np.int64),
                               "item_id": rows["item_id"].cast(pa.int64()).take(pa.array(row)),
                               "words": np.concatenate((np.full(len(place), WINDOW), counts[short])).astype(np.int32),
                               "around": pa.concat_arrays([around, pa.nulls(len(short), pa.binary())])})


def _document_fingerprints(known: KeyFilter, short_lengths: list[int]):
    """Each document's number of words, and its fingerprints that an item may have."""
    def run(batches):
        for rows, texts in text_blocks(batches):
            hashes, first = _word_hashes(texts)
            found = [(WINDOW, *_fingerprints(hashes, first))]
            for length in short_lengths:
                start = _runs(hashes, first, length)
                found.append((length, start, sequence_hashes(hashes, length)[start]))
            found = [(n, place[some], grams[some]) for n, place, grams in found for some in [known.passes(grams)]]
            place = np.concatenate([p for _, p, _ in found])
            around = [_surroundings(hashes, first, found[0][1], 0)]
            around.append(pa.nulls(len(place) - len(around[0]), pa.binary()))
            order = np.argsort(place, kind="stable")
            marks = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([g for *_, g in found]).view(np.int64)),
                 pa.array(place - first[np.searchsorted(first, place, side="right") - 1]),
                 pa.array(np.repeat([n for n, *_ in found], [len(p) for _, p, _ in found]).astype(np.int32)),
                 pa.concat_arrays(around)], ["gram", "place", "words", "around"]).take(pa.array(order))
            yield pa.record_batch({"doc_id": rows["doc_id"].cast(pa.int64()), "text_key": rows["text_key"],
                                   "n_words": np.diff(first),
                                   "marks": pa.ListArray.from_arrays(np.searchsorted(place[order], first).astype(np.int32),
                                                                     marks)})
    return run, ("doc_id long, text_key long, n_words long, "
                 "marks array<struct<gram: long, place: long, words: int, around: binary>>")


def _extended(batches):
    """Spans of words that a document and an item share around a common gram."""
    for batch in batches:
        place = batch["place"].to_numpy()
        start, stop = place.copy(), place + batch["words"].to_numpy()
        long = np.flatnonzero(batch["mine"].is_valid().to_numpy(zero_copy_only=False))
        mine, theirs = (np.frombuffer(b"".join(batch[n].take(pa.array(long)).to_pylist()), np.uint64)
                        .reshape(len(long), -1) for n in ("mine", "theirs"))
        same = mine == theirs
        before = np.logical_and.accumulate(same[:, :_AROUND][:, ::-1], axis=1).sum(axis=1)
        after = np.logical_and.accumulate(same[:, _AROUND:], axis=1).sum(axis=1)
        start[long], stop[long] = place[long] - before, place[long] + after
        shared = np.ones(len(place), bool)
        shared[long] = (after >= GRAM_WORDS) & (before + after >= WINDOW)
        yield pa.record_batch({"row": batch["row"], "item_id": batch["item_id"], "start": start,
                               "stop": stop}).filter(pa.array(shared))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z
    in lower case. An item's windows are its runs of ``WINDOW`` words; an item with
    fewer words is one window, one without words none. ``docs`` needs ``doc_id``
    and ``text``, ``benchmark`` ``item_id`` and ``text``; null texts have no words,
    items without an id count but are not listed. Returns one row per input row:
    ``doc_id``, ``text_key`` (``xxhash64`` of the text), ``n_words``, ``n_hit`` words
    inside an occurrence of a window, and ``items``, the sorted ids found.
    """
    items = written(benchmark.select("item_id", "text").mapInArrow(
        _item_fingerprints, "gram long, item_id long, words int, around binary"))
    short = [r.words for r in items.where(F.col("words") < WINDOW).select("words").distinct().collect()]
    marked = written(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
                     .mapInArrow(*_document_fingerprints(KeyFilter(items.select("gram")), sorted(short)))
                     .withColumn("row", F.monotonically_increasing_id()))
    spans = (marked.where(F.size("marks") > 0).select("row", F.inline("marks"))
             .withColumnRenamed("around", "mine")
             .join(items.withColumnRenamed("around", "theirs"), ["gram", "words"])
             .select("row", "item_id", "place", "words", "mine", "theirs")
             .mapInArrow(_extended, "row long, item_id long, start long, stop long"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda done, s: F.struct((done.hit + F.greatest(s.stop - F.greatest(s.start, done.end), F.lit(0))).alias("hit"),
                                 F.greatest(done.end, s.stop).alias("end")), lambda done: done.hit)
    found = (spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"),
                                      F.array_sort(F.collect_set("item_id")).alias("items"))
             .select("row", covered.alias("n_hit"), "items"))
    return (marked.drop("marks").join(found, "row", "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<long>")).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select(F.col("text_key").alias("_text_key")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["_text_key"], "left_anti")
