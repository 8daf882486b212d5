"""Piece counts against greedy matching that builds the pieces."""

from __future__ import annotations

import os
import random

import numpy as np

from tideline.llm.word_pieces import END_OF_WORD, automaton, read_pieces, with_piece_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def greedy(word, pieces):
    symbols, count = (*word, END_OF_WORD), 0
    while symbols:
        size = next(n for n in range(min(len(symbols), 40), 0, -1) if n == 1 or symbols[:n] in pieces)
        symbols, count = symbols[size:], count + 1
    return count


def test_small_vocabularies():
    rng = random.Random(6)
    for _ in range(20):
        pieces = {tuple(rng.choice(b"ab") for _ in range(rng.randrange(2, 6))) + (END_OF_WORD,) * rng.randrange(2)
                  for _ in range(12)}
        words = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 20))) for _ in range(50)]
        ends = np.cumsum([len(w) for w in words])
        got = automaton(list(pieces)).counts(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
        assert got.tolist() == [greedy(w, pieces) for w in words]


def test_real_vocabulary_on_documents(spark):
    pieces = set(read_pieces(PATH))
    texts = [None, "", "  ", "The tide's höchster Stand: 漢字 " * 3, "x" * 300, "Unbelievably slow\nharbour"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, words int")
    for row in with_piece_counts(docs, PATH).collect():
        lower = "".join(c.lower() if c < "\x80" else c for c in row.text or "")
        assert row.n_pieces == sum(greedy(w.encode(), pieces) for w in lower.split())
    assert with_piece_counts(docs.limit(0), PATH).count() == 0
