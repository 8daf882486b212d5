"""Suffix sorting and passage removal against brute force on bytes."""

from __future__ import annotations

import random

import numpy as np

from tideline.llm import repeated_passages
from tideline.llm.repeated_passages import without_repeats
from tideline.llm.suffix_sort import SuffixSorter


def brute_force(texts, length):
    counts = {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - length + 1):
            counts[d[i:i + length]] = counts.get(d[i:i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs))
    return out


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(1)
    data = rng.choice(np.frombuffer(b"ab", np.uint8), 400)
    starts, groups = np.arange(400), rng.integers(0, 5, 400)
    order, first = SuffixSorter(data, 12).sort(starts, groups)
    text = data.tobytes()
    want = sorted(range(400), key=lambda i: (groups[i], text[i:i + 12], i))
    assert [(groups[i], text[i:i + 12]) for i in order] == [(groups[i], text[i:i + 12]) for i in want]
    assert list(first) == [int(np.flatnonzero(groups[order] == g)[0]) for g in range(5)]


def made_up_texts(seed):
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [some(n) for n in (45, 60, 200)]
    texts = [None, "", "short", "ab" * 100, "x" * 70, some(50)]
    for _ in range(25):
        parts = [some(rng.randrange(80)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            parts.insert(rng.randrange(3), p[rng.randrange(10):len(p) - rng.randrange(10)])
        texts.append("".join(parts))
    return texts + texts[-2:]


def test_removal_matches_brute_force(spark, monkeypatch):
    for seed, parts, crowd in ((0, 1, 4000), (1, 4, 4000), (2, 7, 4000), (0, 1, 1), (1, 4, 2), (2, 7, 3)):
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        texts = made_up_texts(seed)
        rows = [(i, t, "k") for i, t in enumerate(texts)] + [(0, None, None), (None, "y" * 41, "k")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(parts)
        got = sorted(without_repeats(docs, 40).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
        want = brute_force([r.text for r in got], 40)
        assert [(bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in got] == want


def test_a_passage_of_many_texts_is_dealt_to_many_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 50)
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = some(120)
    texts = spark.createDataFrame([(i, some(60) + passage + some(60)) for i in range(1000)], "key long, text string")
    segments, _ = repeated_passages.dealt_segments(texts.repartition(4), 40)
    assert max(r["count"] for r in segments.groupBy("part").count().collect()) < 300


def test_whole_characters_leave_valid_text(spark):
    docs = spark.createDataFrame([(1, "aé" * 40), (2, "é" * 50 + "z")], "doc_id long, text string")
    for row in without_repeats(docs, 41, whole_characters=True).collect():
        row.cut.kept.decode()


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "".join(map(chr, range(40, 120))))] * 2
    assert [r.cut.kept for r in without_repeats(spark.createDataFrame(rows, schema), 50).collect()] == [b"", b""]
    assert without_repeats(spark.createDataFrame([], schema), 50).count() == 0
