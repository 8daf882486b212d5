"""Numbers of word pieces by greedy longest match, in linear time.

The vocabulary is a trie. When no edge goes on, its failure link leads to where
matching stands after the longest pieces have been taken off the front, and a
number beside the link says how many they were. Adding these numbers counts the
pieces of a word without building them or going back in it.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.text import WHITE_SPACE, SpanHasher, text_blocks

END_OF_WORD = 256
_SYMBOLS = 257


class Automaton(NamedTuple):
    """Edges as sorted keys (node * 257 + symbol) with their ends; failure links and popped pieces by node."""

    keys: np.ndarray
    ends: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    def step(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Where the edge leads, -1 without one."""
        key = node * _SYMBOLS + symbol
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ends[at], -1)

    def counts(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Pieces of the words at the given spans, all words one symbol at a time."""
        total, node = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        order = np.argsort(start - stop, kind="stable")  # long words first: those still at work are a prefix
        start, length = start[order], (stop - start)[order]
        for i in range(int(length[0]) + 1 if len(length) else 0):
            some = np.arange(np.searchsorted(-length, -i, side="right"))
            symbol = data[np.minimum(start[some] + i, len(data) - 1)].astype(np.int64)
            symbol[length[some] == i] = END_OF_WORD
            while len(some):
                ahead = self.step(node[some], symbol)
                node[some[ahead >= 0]] = ahead[ahead >= 0]
                some, symbol = some[ahead < 0], symbol[ahead < 0]
                total[some] += self.popped[node[some]]
                node[some] = self.failure[node[some]]
        while (node > 0).any():
            total += np.where(node > 0, self.popped[node], 0)
            node = np.where(node > 0, self.failure[node], 0)
        result = np.empty_like(total)
        result[order] = total
        return result


def automaton(pieces: list[tuple[int, ...]]) -> Automaton:
    """Build the automaton of a vocabulary of symbol sequences.

    Every single symbol is a piece of its own, so that any word can be matched.
    """
    pieces = {*pieces, *((s,) for s in range(_SYMBOLS))}
    children: list[dict[int, int]] = [{}]
    whole = {}
    for piece in pieces:
        node = 0
        for symbol in piece:
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
            node = children[node][symbol]
        whole[node] = True
    failure, popped, queue = [0] * len(children), [0] * len(children), [0]
    for node in queue:
        for symbol, child in children[node].items():
            queue.append(child)
            if child in whole:
                popped[child] = 1
                continue
            behind, number = failure[node], popped[node]
            while symbol not in children[behind]:
                number += popped[behind]
                behind = failure[behind]
            failure[child], popped[child] = children[behind][symbol], number
    edges = sorted((node * _SYMBOLS + symbol, end) for node, out in enumerate(children) for symbol, end in out.items())
    keys, ends = np.array(edges, np.int64).T
    return Automaton(np.ascontiguousarray(keys), np.ascontiguousarray(ends), np.array(failure), np.array(popped))


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a ``tokenizers`` file whose words end with ``</w>``, as bytes and ``END_OF_WORD``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", ())}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    pieces = []
    for token in content["model"]["vocab"]:
        if token not in special:
            bare = token.removesuffix("</w>")
            pieces.append((*(byte_of[c] for c in bare), *[END_OF_WORD] * (bare != token)))
    return pieces


def with_piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with a column ``n_pieces``: the word pieces of each whole text.

    Words are runs of anything but white space, with A-Z in lower case; each ends
    with an end mark. A null or blank text has none.
    """
    machine = automaton(read_pieces(vocabulary))

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.int64)]
        for _, texts in text_blocks(iter([pa.record_batch({"text": text})])):
            texts = texts.lower()
            words = texts.words(WHITE_SPACE)
            # Each distinct word is matched once.
            hashes = SpanHasher(texts.data)(words.start, words.stop)
            order = np.argsort(hashes)
            new = np.append(True, np.diff(hashes[order]) != 0)[:len(order)]
            pieces = np.zeros(len(order), np.int64)
            once = order[new]
            pieces[order] = machine.counts(texts.data, words.start[once], words.stop[once])[np.cumsum(new) - 1]
            sums = np.concatenate(([0], np.cumsum(pieces)))
            found.append(sums[words.first[1:]] - sums[words.first[:-1]])
        return pa.array(np.concatenate(found))
    return docs.withColumn("n_pieces", count("text"))
