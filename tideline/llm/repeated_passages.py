"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus fits no machine, so suffixes are sorted in
buckets. Each window of ``length`` bytes chooses an anchor, the k-gram with
the smallest hash inside it: equal windows choose equal anchors at the same
place, so only suffixes with equal anchors need to be sorted together.

Neighbouring windows mostly share their anchor. Such a run of windows is one
segment of text, and segments that occur twice as a whole are settled by their
hashes alone. What is left are segments that agree with others in part, at the
edges of repeated passages. Their texts are sent to the bucket of their anchor
and their windows sorted as suffixes (:mod:`tideline.llm.suffix_sort`).

At the edge of a passage that very many texts share, every text has another
segment with the same anchor. Such a crowd is taken apart into windows: each
task settles what its own segments have twice, and sends one of each window that
others have too to a bucket of that window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.suffix_sort import SuffixSorter
from tideline.llm.tables import KeyFilter, written
from tideline.llm.text import SpanHasher, Texts, distinct, least_in_windows, mix, text_blocks, texts_of

LENGTH = 200
ANCHOR_BYTES = 24
#: An anchor with more different segments is a crowd. Sorting the windows of so many takes some 100 MB.
CROWD = 4000


class Segments(NamedTuple):
    """Runs of windows with one anchor; places count from the start of the block."""

    anchor: np.ndarray   # hash of the anchor
    content: np.ndarray  # hash of the text that the run covers, and of the anchor's place in it
    row: np.ndarray
    start: np.ndarray    # first window
    count: np.ndarray    # number of windows
    shift: np.ndarray    # from the first window to the anchor


def segments_of(texts: Texts, length: int) -> Segments:
    """All windows of the texts, by anchor. Windows never cross texts."""
    size = len(texts.data)
    if size < length:
        return Segments(*(np.zeros(0, t) for t in (np.uint64, np.uint64, *[np.int64] * 4)))
    k = min(ANCHOR_BYTES, length)
    span = SpanHasher(texts.data)
    at = np.arange(size - k + 1)
    grams = mix(span(at, at + k))
    anchors = least_in_windows(grams, length - k + 1)
    row = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[:len(anchors)]
    window = np.flatnonzero(np.arange(len(anchors)) + length <= texts.offsets[row + 1])
    anchors, row = anchors[window], row[window]
    first = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]))))[:len(window)]
    start, count, anchor = window[first], np.diff(np.append(first, len(window))), anchors[first]
    shift = anchor - start
    content = mix(span(start, start + count + length - 1) + mix((shift * 65536 + count).astype(np.uint64)))
    return Segments(grams[anchor], content, row[first], start, count, shift)


def _packed(parts: int, length: int):
    """Segments of each block, packed by part of the anchors.

    Segments that occur twice within the block are sent once to their anchor,
    marked as repeated, and all their places to a part for settled ones.
    """
    def run(batches):
        for rows, texts in text_blocks(batches):
            found = segments_of(texts, length)
            if not len(found.anchor):
                continue
            keys = rows["key"].to_numpy()[found.row]
            start = found.start - texts.offsets[found.row]
            part = (found.anchor % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((found.content, found.anchor, part))
            a, c = found.anchor[order], found.content[order]
            again = np.concatenate(([False], (a[1:] == a[:-1]) & (c[1:] == c[:-1])))
            repeated = again | np.append(again[1:], False)
            for settled, chosen in ((False, ~again), (True, repeated)):
                at = order[chosen]
                cuts = np.searchsorted(part[at], np.arange(parts + 1))
                marks = np.where(repeated[chosen], 1, 0).astype(np.int32)
                columns = {"anchors": found.anchor[at], "contents": found.content[at], "keys": keys[at],
                           "starts": start[at].astype(np.int64), "counts": found.count[at].astype(np.int32),
                           "marks": marks}
                ranges = [(0, len(at))] if settled else list(zip(cuts[:-1], cuts[1:]))
                numbers = [-1 - int(keys[0] % parts)] if settled else range(parts)
                yield pa.record_batch({"part": pa.array(numbers, pa.int32()),
                                       **{n: pa.array([x[i:j].tobytes() for i, j in ranges], pa.binary())
                                          for n, x in columns.items()}})
    return run, ("part int, anchors binary, contents binary, keys binary, starts binary, counts binary, marks binary")


_KINDS = {"anchors": np.uint64, "contents": np.uint64, "keys": np.int64, "starts": np.int64,
          "counts": np.int32, "marks": np.int32}


def _settle(length: int, crowd: int):
    """From one part: spans of segments that repeat as a whole, and anchors with others, crowds marked."""
    def run(part: pa.Table) -> pa.Table:
        x = {n: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in part[n]]) for n, kind in _KINDS.items()}
        spans, undecided, crowded = np.ones(len(x["keys"]), bool), np.zeros(0, np.uint64), np.zeros(0, bool)
        if part["part"][0].as_py() >= 0 and len(spans):
            order = np.lexsort((x["contents"], x["anchors"]))
            x = {n: v[order] for n, v in x.items()}
            new_anchor = np.concatenate(([True], x["anchors"][1:] != x["anchors"][:-1]))
            new = new_anchor | np.concatenate(([True], x["contents"][1:] != x["contents"][:-1]))
            first = np.flatnonzero(new)
            copies = np.diff(np.append(first, len(new)))
            twice = (copies > 1) | (np.maximum.reduceat(x["marks"], first) > 0)
            # Marked ones are in the settled part of their block with all their places.
            spans = np.repeat(twice, copies) & (x["marks"] == 0)
            group = np.flatnonzero(new_anchor[first])
            size = np.diff(np.append(group, len(first)))
            some = (size > 1) & ~np.logical_and.reduceat(twice, group)
            undecided, crowded = x["anchors"][first[group[some]]], size[some] > crowd
        n, m = int(spans.sum()), len(undecided)
        fill = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(m, kind)])
        start = x["starts"][spans]
        return pa.table({"key": fill(x["keys"][spans], pa.int64()), "start": fill(start, pa.int64()),
                         "stop": fill(start + x["counts"][spans] + length - 1, pa.int64()),
                         "anchor": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(undecided.view(np.int64))]),
                         "crowded": pa.concat_arrays([pa.nulls(n, pa.bool_()), pa.array(crowded)])})
    return run, "key long, start long, stop long, anchor long, crowded boolean"


_SEGMENT = "anchor long, content long, key long, start long, shift long, text binary"


def _segment_texts(wanted: KeyFilter, crowds: KeyFilter, crowded: bool, length: int):
    """The segments of the wanted anchors, crowds or others, with their texts, equal ones of a block once."""
    def run(batches):
        for rows, texts in text_blocks(batches):
            found = segments_of(texts, length)
            some = np.flatnonzero(wanted.passes(found.anchor) & (crowds.passes(found.anchor) == crowded))
            some = some[np.argsort(found.content[some])]
            some = some[np.diff(found.content[some], prepend=np.uint64(0)) != 0]
            start = found.start[some]
            pieces = [texts.data[i:i + n + length - 1].tobytes() for i, n in zip(start, found.count[some])]
            yield pa.record_batch({"anchor": found.anchor[some].view(np.int64), "content": found.content[some].view(np.int64),
                                   "key": rows["key"].to_numpy()[found.row[some]],
                                   "start": start - texts.offsets[found.row[some]], "shift": found.shift[some],
                                   "text": pa.array(pieces, pa.binary())})
    return run, _SEGMENT


def _windows_of(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's segment and its place in it."""
    counts = np.diff(texts.offsets) - length + 1
    segment = np.repeat(np.arange(len(counts)), counts)
    return segment, np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)


def _sorted_windows(length: int):
    """From the segments of some anchors: spans of windows that another segment has too."""
    def run(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        texts = texts_of_binary(part["text"])
        segment, window = _windows_of(texts, length)
        anchor = np.unique(part["anchor"].to_numpy(), return_inverse=True)[1]
        suffixes, starts = SuffixSorter(texts.data, length), texts.offsets[segment] + window
        # Equal windows also have the anchor at the same place and the same first half.
        groups = mix((anchor[segment] * (length + 1) + part["shift"].to_numpy()[segment] - window).astype(np.uint64))
        groups ^= suffixes.span(starts, starts + length // 2)
        order = np.argsort(groups)
        same = groups[order[1:]] == groups[order[:-1]]
        some = order[np.append(same, False) | np.append(False, same)[:len(order)]] if len(order) else order
        repeated = np.zeros(len(starts), bool)
        repeated[some] = suffixes.repeated(starts[some], groups[some])
        edge = np.concatenate(([True], segment[1:] != segment[:-1])) if len(segment) else np.zeros(0, bool)
        first = np.flatnonzero(repeated & (edge | ~np.concatenate(([False], repeated))[:len(repeated)]))
        last = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False))[:len(repeated)])
        at, start = segment[first], part["start"].to_numpy()
        return pa.table({"key": part["key"].to_numpy()[at], "start": start[at] + window[first],
                         "stop": start[at] + window[last] + length})
    return run, "key long, start long, stop long"


def _hashed_windows(batches, length: int, size: int):
    """``size`` segments at a time, with each window's segment, place and hash."""
    for batch in batches:
        for i in range(0, batch.num_rows, size):
            rows = batch.slice(i, size)
            texts = texts_of_binary(rows["text"])
            segment, window = _windows_of(texts, length)
            starts = texts.offsets[segment] + window
            place = (rows["shift"].to_numpy()[segment] - window).astype(np.uint64)
            anchor = rows["anchor"].to_numpy().view(np.uint64)[segment]
            yield rows, texts, segment, window, mix(SpanHasher(texts.data)(starts, starts + length) + mix(anchor + place))


def _window_hashes(parts: int, length: int, size: int):
    """Hashes of the windows by part, those that the rows at hand have several times twice."""
    def run(batches):
        for *_, hashes in _hashed_windows(batches, length, size):
            hashes = np.sort(hashes)
            hashes = hashes[np.append([True, True], hashes[2:] != hashes[:-2])[:len(hashes)]]
            part = (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            yield pa.record_batch({"part": pa.array(range(parts), pa.int32()), "windows": pa.array(
                [hashes[order[i:j]].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})
    return run, "part int, windows binary"


def _found_twice(part: pa.Table) -> pa.Table:
    windows = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in part["windows"]]))
    return pa.table({"window": distinct(windows[1:][windows[1:] == windows[:-1]]).view(np.int64)})


def _taken_apart(again: KeyFilter, length: int, size: int):
    """From segments of crowds: spans of windows that the rows at hand have twice, without
    a text, and one of each window that other rows may have, as a segment of its own."""
    sort, _ = _sorted_windows(length)

    def run(batches):
        for rows, texts, segment, window, hashes in _hashed_windows(batches, length, size):
            spans = sort(pa.Table.from_batches([rows])).combine_chunks()
            none = pa.nulls(spans.num_rows, pa.int64())
            yield from pa.table({"anchor": none, "content": none, "key": spans["key"], "start": spans["start"], "shift": none,
                                 "text": pa.nulls(spans.num_rows, pa.binary()), "stop": spans["stop"]}).to_batches()
            some = np.flatnonzero(again.passes(hashes))
            some = some[np.unique(hashes[some], return_index=True)[1]]
            at, place = segment[some], window[some]
            start = texts.offsets[at] + place
            column = lambda name: rows[name].to_numpy()[at]
            yield pa.record_batch({
                "anchor": column("anchor"), "content": hashes[some].view(np.int64), "key": column("key"),
                "start": column("start") + place, "shift": column("shift") - place,
                "text": pa.array([texts.data[i:i + length].tobytes() for i in start], pa.binary()),
                "stop": column("start") + place + length})
    return run, f"{_SEGMENT}, stop long"


def texts_of_binary(column: pa.Array | pa.ChunkedArray) -> Texts:
    values = [v.as_buffer() for v in column]
    offsets = np.concatenate(([0], np.cumsum([v.size for v in values]))).astype(np.int64)
    return Texts(np.frombuffer(b"".join(values), np.uint8), offsets)


def dealt_segments(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Segments whose windows are still to be sorted, by ``part``; and the spans found before."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = written(texts.mapInArrow(*_packed(parts, length)).groupBy("part").applyInArrow(*_settle(length, CROWD)))
    spans = settled.where("key is not null").select("key", "start", "stop")
    undecided = KeyFilter(settled.where("anchor is not null").select("anchor"))
    crowds = KeyFilter(settled.where("crowded").select("anchor"))
    chosen = lambda crowded: (texts.mapInArrow(*_segment_texts(undecided, crowds, crowded, length))
                              .dropDuplicates(["anchor", "content"]))
    part = lambda key: F.pmod(key, F.lit(parts * 4)).alias("part")
    segments = chosen(False).select("*", part("anchor"))
    if crowds.words.any():
        crowded = written(chosen(True))
        again = KeyFilter(crowded.mapInArrow(*_window_hashes(parts, length, CROWD)).groupBy("part")
                          .applyInArrow(_found_twice, "window long"))
        apart = written(crowded.mapInArrow(*_taken_apart(again, length, CROWD)))
        spans = spans.union(apart.where("text is null").select("key", "start", "stop"))
        segments = segments.union(apart.where("text is not null").drop("stop").select("*", part("content")))
    return segments, spans


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans of texts made of strings of ``length`` bytes that occur again.

    ``texts`` has ``key``, an integer that tells different rows apart, and
    ``text``. Returns ``key``, ``start`` and ``stop``; spans may overlap.
    """
    segments, spans = dealt_segments(texts, length)
    return spans.union(segments.groupBy("part").applyInArrow(*_sorted_windows(length)))


def _cut(length: int, whole_characters: bool):
    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        texts, found = texts_of(text), []
        for row, marks in enumerate(spans):
            data = texts.data[texts.offsets[row]:texts.offsets[row + 1]]
            if not marks.is_valid:
                found.append((data.tobytes(), 0, 0))
                continue
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, marks.values.field("start").to_numpy(), 1)
            np.add.at(edges, marks.values.field("stop").to_numpy(), -1)
            removed = np.cumsum(edges[:-1]) > 0
            if whole_characters:  # a character stays if any of its bytes does
                begins = np.flatnonzero(data & 0xC0 != 0x80)
                removed = np.repeat(np.logical_and.reduceat(removed, begins), np.diff(np.append(begins, len(data))))
            runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            found.append((data[~removed].tobytes(), int(removed.sum()), runs))
        kept, n_removed, n_spans = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()),
                                           pa.array(n_spans, pa.int64())], ["kept", "n_removed", "n_spans"])
    return cut


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False, result: str = "cut") -> DataFrame:
    """Cut what is covered by strings of ``length`` bytes that start twice or more.

    Texts count as UTF-8 bytes, a null as an empty one. Both occurrences go,
    within one document or in different ones, and all copies of repeated rows.
    Strings are judged on the input, not on what is left, and never cross
    documents. Returns ``docs`` with one more column ``result``: the ``kept``
    bytes, ``n_removed`` bytes and ``n_spans`` maximal removed runs. With
    ``whole_characters``, characters that are removed in part stay, so that
    the kept bytes are text again.
    """
    key, spans = "_text_key", "_repeated_spans"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = (repeated_spans(keyed.select(F.col(key).alias("key"), "text"), length).groupBy("key")
             .agg(F.collect_list(F.struct("start", "stop")).alias(spans)).withColumnRenamed("key", key))
    return (keyed.join(found, key, "left").withColumn(result, _cut(length, whole_characters)("text", spans))
            .select(*docs.columns, result))
