"""Language-model scores against a model kept in dictionaries."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tideline.llm import katz

SCHEMA = "doc_id long, text string, block string"
END = "\n"


def tokens(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "").split() + [END]


def held_out(doc):
    return doc is not None and zlib.crc32(str(doc).encode()) % 5 == 1


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            self.words.update(text)
            self.pairs.update(zip([END, *text], text))
        self.n = sum(self.words.values())
        self.by_word, self.by_pair = (katz.discounts(np.array([0] + [sum(v == r for v in c.values()) for r in range(1, 7)]))
                                      for c in (self.words, self.pairs))
        self.total = self.n
        self.unknown = 1 - sum(self.discounted(c, self.by_word) for c in self.words.values()) / self.n
        if self.unknown < 1e-12:
            self.total, self.unknown = self.n + 1, 1 / (self.n + 1)

    @staticmethod
    def discounted(count, by):
        return count * (by[count] if count <= katz.DISCOUNTED else 1)

    def one(self, word):
        count = self.words[word]
        return self.discounted(count, self.by_word) / self.total if count else self.unknown

    def after(self, before, word):
        times = self.words[before]
        if not times:
            return self.one(word)
        seen = {w: c for (b, w), c in self.pairs.items() if b == before}
        left = times - sum(self.discounted(c, self.by_pair) for c in seen.values())
        if left < 1e-9:
            times, left = times + 1, 1
        if word in seen:
            return self.discounted(seen[word], self.by_pair) / times
        return left / times / (1 - sum(map(self.one, seen))) * self.one(word)


@pytest.fixture
def rows():
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.8))}" for _ in range(400)] + ["É", "The"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(150)]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, None), (None, "w1 w2", "x"), (5, texts[5], "x")]


def test_scores_match_the_plain_model(spark, rows):
    model = PlainModel([tokens(t) for d, t, _ in rows if not held_out(d)])
    got = katz.scored(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    texts = {d: tokens(t) for d, t, _ in rows}
    for r in got:
        text = texts[r.doc_id]
        base = sum(math.log10((model.words[w] + 0.5) / (model.n + 0.5 * (len(model.words) + 1))) for w in text)
        score = sum(math.log10(model.after(b, w)) for b, w in zip([END, *text], text))
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(r.doc_id), len(text), model.n)
        assert r.n_known == sum(model.words[w] > 0 for w in text)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_followers_of_a_frequent_word_are_dealt_to_many_parts(monkeypatch):
    monkeypatch.setattr(katz.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = pa.array([" ".join(f"the w{i}" for i in range(3000))])
    rows = pa.record_batch({"doc_id": pa.array([1]), "held_out": pa.array([False]), "text": texts})
    block = next(katz._blocks([rows])).to_pylist()[0]
    words = katz._unpacked_sorted(block["words"])
    known = np.bincount(katz._unpacked(block["tokens"], np.int32), minlength=len(words))
    block["word_totals"] = [{"part": 0, "totals": katz._packed(known)}]
    run, _ = katz._pair_counts(10, 600)
    sent = next(run([pa.RecordBatch.from_pylist([block])])).to_pylist()
    sizes = np.bincount([r["part"] for r in sent], [len(r["followers"]) // 5 for r in sent])
    assert sizes.sum() == 6001 and sizes.max() < 1800


def test_probabilities_add_up_to_one(rows):
    model = PlainModel([tokens(t) for _, t, _ in rows])
    for before in ["w1", "w2", END, "never seen"]:
        assert sum(model.after(before, w) for w in [*model.words, "unknown"]) == pytest.approx(1)


def test_empty_table(spark):
    assert katz.scored(spark.createDataFrame([], SCHEMA)).count() == 0
