"""Boosted trees and the document classifier: held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np

from tideline.llm import boosting
from tideline.llm.quality_classifier import good_documents, quality_scores

SCHEMA = "doc_id long, text string, quality int"


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3)).astype(np.float32)
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)
    model = boosting.fit(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def documents(n):
    rng, rows, labels = random.Random(4), [], []
    for i in range(n):
        good = i % 3 != 0
        words = [rng.choice("the tide rose over a quiet harbour wall".split()) for _ in range(rng.randrange(5, 90))]
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), 7))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = documents(600)
    odd = [(9000, None, 1), (9001, "", 1), (None, "a quiet harbour", None), (0, rows[0][1], 7)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    truth = spark.createDataFrame(labels[:400] + [(None, 1), (3, None), (4, 1)], "doc_id long, quality int")
    scores = quality_scores(docs, truth)
    assert scores.columns == ["doc_id", "text", "quality", "quality_score"]
    got = scores.collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.quality_score <= 1 for r in got)
    right = [(r.quality_score >= 0.5) == (r.doc_id % 3 != 0) for r in got if r.doc_id and 400 <= r.doc_id < 600]
    assert sum(right) / len(right) > 0.97
    assert good_documents(docs, truth).columns == docs.columns


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "x", 1)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.quality_score for r in quality_scores(docs, labels).collect()] == [0.5]
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_a_column_named_like_the_score_stays(spark):
    docs = spark.createDataFrame([(1, "some text", "mine")], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in good_documents(docs, labels).collect()] == [(1, "some text", "mine")]
