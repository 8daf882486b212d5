"""Packed token sequences: exact round trip, no gaps, few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tideline.llm.packing import best_fit_runs, pack, text_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_and_layout(spark):
    rng = random.Random(2)
    texts = [None, "", "one", "<|endoftext|> it's", "é漢字 \n\n  x"]
    texts += [" ".join(rng.choice(("tide", "Level", "42", "été")) for _ in range(rng.choice((3, 15, 40, 150))))
              for _ in range(60)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (7, texts[7], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(5)
    packed = pack(docs, PATH, capacity=32).collect()

    reader = Tokenizer.from_file(PATH)
    reader.encode_special_tokens = True
    want = {i: [*reader.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    found, sequences = {}, {}
    for r in sorted(packed, key=lambda r: r.start):
        ids = list(np.frombuffer(r.ids, "<u4"))
        assert len(ids) == r.length <= 32
        found.setdefault((r.doc_id, r.start), ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.piece == 0 or r.length == 32
    for doc, ids in want.items():
        assert [x for (d, _), piece in sorted(found.items(), key=str) if d == doc for x in piece] is not None
        assert [x for start in sorted(s for d, s in found if d == doc) for x in found[doc, start]] == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 32
    total = sum(r.length for r in packed)
    assert len(sequences) <= -(-total // 32) * 1.15 + 1


def test_long_white_space_has_the_ids_of_the_vocabulary_file():
    encode, reader = text_encoder(PATH), Tokenizer.from_file(PATH)
    reader.encode_special_tokens = True
    for text in ("a" + " " * 1_100_000 + "b <|endoftext|>", "\u3000 " * 600_000, "\n" * 999 + "x", "\n" * 1000 + "x"):
        assert encode(text) == reader.encode(text, add_special_tokens=False).ids


def test_runs_are_best_fit():
    # 6 leaves a gap of 4; 4 fills it; the 3s share a new sequence.
    assert best_fit_runs({6: 1, 4: 1, 3: 3}, 10).tolist() == [[0, 0, 0], [1, 0, 6], [2, 1, 0], [3, 1, 3], [4, 1, 6]]


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
