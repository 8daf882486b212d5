"""Packing of tokenized documents into sequences of a fixed length, by best fit.

Documents are sorted by length, longest first, over range partitions. One
superstep a length then matches its documents with the gaps that sequences
still have: each takes the smallest gap that holds it, and the rank among
equals decides who gets which. Documents of one length are interchangeable, and
so are gaps of one size, so the sweep works on runs of them. There are no more
lengths than tokens in a sequence, which bounds it whatever the number of
documents. Each document then finds its run, and in it its place, by its rank.
"""

from __future__ import annotations

import functools
import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm.tables import written

CAPACITY = 2048
END = 0
#: The split pattern of the byte-level vocabularies that this module reads.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Runs of white space from this length on are slow for the fast encoder; a million characters overflow its stack.
LONG_SPACE = 1000


@functools.lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, special tokens read as ordinary text.

    Its vocabulary is ranked by merge, so it serves as the rank table of a
    faster encoder that gives the same ids.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["id"] for t in content["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
             if rank not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to the ids that the ``tokenizers`` file at ``path`` gives it.

    Special tokens are read as ordinary text. The file's own encoder takes the
    texts that the faster one can't, those with a very long run of white space.
    """
    fast, exact = byte_level_encoding(path), Tokenizer.from_file(path)
    exact.encode_special_tokens = True
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and long_space.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)
    return encode


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]):
        encode = text_encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some, found = batch.slice(first, 500), []
                for doc, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                    ids = np.array([*encode(text or ""), END], "<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    found += [(doc, piece, i, j - i, ids[i:j].tobytes())
                              for piece, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids"])
    return run, "doc_id long, piece int, start long, length long, ids binary"


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents go, by their rank in falling order of length.

    ``counts`` has the number of documents of each length. Rows of the result
    are runs: first rank, first sequence, offset in these sequences; further
    ranks of a run go to further sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def add(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, number))

    runs, rank, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                add(capacity, opened, number)
                opened += number
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            taken = min(number, left)
            add(size, first + taken, number - taken)
            add(size - length, first, taken)
            runs.append((rank, first, capacity - size))
            rank, left = rank + taken, left - taken
    return np.array(runs, np.int64).reshape(-1, 3)


def _placed(runs: np.ndarray, before: np.ndarray):
    def run(batches):
        for batch in batches:
            place = batch["place"].to_numpy()
            rank = before[place >> 33] + (place & (1 << 33) - 1)
            at = np.searchsorted(runs[:, 0], rank, side="right") - 1
            yield pa.record_batch({"row": batch["row"], "sequence_id": runs[at, 1] + rank - runs[at, 0],
                                   "offset": runs[at, 2]})
    return run, "row long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty. Each document
    ends with the id ``END``. Longer ones than a sequence are cut into full
    pieces after a first piece that may be shorter. ``tokenizer``: path of a
    byte-level BPE file, the same on every machine. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` in the document's ids, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    Sequences have no gaps from 0 on. Repeated rows are packed once each.
    """
    pieces = written(docs.select("doc_id", "text").mapInArrow(*_pieces(tokenizer, capacity))
                     .withColumn("row", F.monotonically_increasing_id()), compression="zstd")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = written(pieces.select("row", "length").repartitionByRange(F.desc("length"), "row")
                     .sortWithinPartitions(F.desc("length"), "row").select("row")
                     .withColumn("place", F.monotonically_increasing_id()))
    sizes = {r["part"]: r["count"] for r in
             ranked.groupBy(F.shiftright("place", 33).alias("part")).count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    places = ranked.select("row", "place").mapInArrow(*_placed(best_fit_runs(counts, capacity), before))
    return pieces.join(places, "row").drop("row")
