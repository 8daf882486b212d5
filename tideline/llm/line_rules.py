"""Quality rules for documents, with boilerplate lines found across a host.

Headers, menus and licence notes stand on many of a host's pages. Each line is
hashed in a normal form, the distinct texts of a host that have it are counted,
and lines above the limit are removed, however large the host is. A document that
loses most of its words that way is rejected, as is one that fails the rules on
its own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tideline.llm.tables import written
from tideline.llm.text import (WHITE_SPACE, SpanHasher, Texts, byte_table, mix, sequence_hashes, text_blocks,
                               texts_of)

#: A line is boilerplate if more than so many distinct texts of the host have it.
MOST_TEXTS = 20
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3
LEAST_WORDS = 10
MOST_REPEATED = 0.2
WINDOW = 5
_NEW_LINE = byte_table((10, 10))
_SYMBOLS = byte_table(*((ord(c), ord(c)) for c in "#*$%&|<>"))


def _again(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key stands earlier in its row, and whether it stands anywhere else in it."""
    keys = mix(keys + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = other[order[:-1][same]] = True
    return earlier, other


def _lines(texts: Texts):
    """Lines with a word: their text, normal form, first word, number of words and row."""
    words, lines = texts.words(WHITE_SPACE), texts.words(_NEW_LINE)
    first, last = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.stop)
    full = last > first
    lower = texts.lower()
    hashes = mix(SpanHasher(lower.data)(words.start, words.stop))
    row = np.searchsorted(lines.first, np.arange(len(lines.start)), side="right") - 1
    normal = mix(SpanHasher(hashes)(first[full], last[full]))
    return words, lines.start[full], lines.stop[full], normal, (last - first)[full], row[full]


def _measured(batches):
    """The rules' numbers for each text, and its lines in normal form."""
    for rows, texts in text_blocks(batches):
        n = rows.num_rows
        owner = np.repeat(np.arange(n), np.diff(texts.offsets))
        in_words = ~WHITE_SPACE[texts.data] & (texts.data & 0xC0 != 0x80)
        words, start, stop, normal, size, row = _lines(texts)
        earlier, _ = _again(mix(SpanHasher(texts.data)(start, stop)), row)
        word_row = np.repeat(np.arange(n), np.diff(words.first))
        exact = mix(SpanHasher(texts.data)(words.start, words.stop))
        at = np.arange(max(len(exact) - WINDOW + 1, 0))
        at = at[word_row[at] == word_row[at + WINDOW - 1]]
        _, other = _again(sequence_hashes(exact, WINDOW)[at], word_row[at])
        edges = np.bincount(at[other], minlength=len(exact) + WINDOW) - np.bincount(at[other] + WINDOW, minlength=len(exact) + WINDOW)
        repeated = np.cumsum(edges)[:len(exact)] > 0
        count = lambda owners: np.bincount(owners, minlength=n)
        cuts = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
        lines = pa.StructArray.from_arrays([pa.array(normal.view(np.int64)), pa.array(size)], ["line", "words"])
        yield pa.record_batch({
            "doc_id": rows["doc_id"], "host": rows["host"], "text_key": rows["text_key"], "n_words": np.diff(words.first),
            "word_chars": count(owner[in_words]), "n_symbols": count(owner[_SYMBOLS[texts.data]]),
            "n_dup_lines": count(row[earlier]), "n_repeat_words": count(word_row[repeated]),
            "lines": pa.ListArray.from_arrays(cuts, lines)})


def text_key() -> F.Column:
    return F.xxhash64("source", "text")


def judged(docs: DataFrame) -> DataFrame:
    """Apply the rules to each document.

    ``docs`` needs ``doc_id``, ``source`` (the host; null is a host of its own)
    and ``text`` (null: no words). One row per input row: ``doc_id``,
    ``text_key``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (equal to an earlier line), ``n_repeat_words`` (in windows of five
    words that the text has twice), ``base_failed``, ``removed_lines`` (normal forms
    of boilerplate lines), ``n_left`` words without them, and ``kept``.
    """
    measured = written(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text", text_key().alias("text_key"))
        .mapInArrow(_measured, "doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, "
                               "n_dup_lines long, n_repeat_words long, lines array<struct<line: long, words: long>>"))
    # Copies of a text count once, or every copied document would look like boilerplate.
    texts = measured.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    frequent = (texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
                .groupBy("host", "line").count().where(F.col("count") > MOST_TEXTS).select("host", "line"))
    removed = (texts.select("host", "text_key", F.inline("lines")).join(frequent, ["host", "line"])
               .groupBy("text_key").agg(F.collect_set("line").alias("removed_lines"), F.sum("words").alias("lost")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED)
    left = F.col("n_left")
    return (measured.drop("lines", "host").join(removed, "text_key", "left").withColumn("base_failed", failed)
            .withColumn("n_left", F.col("n_words") - F.coalesce("lost", F.lit(0))).drop("lost")
            .withColumn("kept", ~failed & (left >= LEAST_WORDS) & (left >= F.col("n_words") * LEAST_LEFT)))


@F.arrow_udf(StringType())
def _without_lines(text: pa.Array, removed: pa.Array) -> pa.Array:
    found = []
    for value, lines in zip(text, removed):
        if lines.is_valid:
            texts = texts_of(pa.array([value.as_py()], pa.string()))
            _, start, stop, normal, *_ = _lines(texts)
            keep = np.ones(len(texts.data), bool)
            for i in np.flatnonzero(np.isin(normal.view(np.int64), lines.values.to_numpy())):
                keep[start[i]:stop[i] + 1] = False
            found.append(texts.data[keep].tobytes().decode())
        else:
            found.append(value.as_py())
    return pa.array(found, pa.string())


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents with all their columns, their texts without boilerplate lines."""
    verdicts = (judged(docs).where("kept").select(F.col("text_key").alias("_text_key"), F.col("removed_lines").alias("_removed"))
                .dropDuplicates(["_text_key"]))
    return (docs.withColumn("_text_key", text_key()).join(verdicts, "_text_key")
            .withColumn("text", _without_lines("text", "_removed")).select(docs.columns))
