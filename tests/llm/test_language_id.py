"""The recurrent language identifier: gradients, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np

from tideline.llm.language_id import initial_weights, loss_and_gradient, with_languages

SCHEMA = "doc_id long, text string, lang string, language int"


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(np.float64) for k, w in initial_weights(3, hidden=4).items()}
    inputs, labels = rng.integers(97, 101, (7, 5)), np.array([0, 1, 2, 1, 0])
    _, gradient = loss_and_gradient(weights, inputs, labels)
    for name, w in weights.items():
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in w.shape)
            at = (at[0], int(inputs[0, 0]), at[2]) if name.startswith("table") else at
            step, kept = 1e-2, w[at]
            w[at] = kept + step
            above, _ = loss_and_gradient(weights, inputs, labels)
            w[at] = kept - step
            below, _ = loss_and_gradient(weights, inputs, labels)
            w[at] = kept
            assert abs((above - below) / (2 * step) - gradient[name][at]) < 2e-3


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    words = {"en": "the tide is high with the wind from north and storm", "de": "das wasser ist hoch und der wind kommt von norden",
             "fr": "la mer est haute avec le vent qui vient du nord"}
    rows = []
    for i in range(900):
        lang = ("en", "de", "fr")[i % 3]
        text = " ".join(rng.choice(words[lang].split()) for _ in range(rng.randrange(15, 120)))
        rows.append((i, text, lang if i < 700 else None, 1))
    odd = [(9001, None, "en", 1), (9002, " 12 !", "de", 1), (9003, "", None, 1), (None, rows[1][1], None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = {r.doc_id: r.language for r in with_languages(docs).collect()}
    right = [got[i].name == ("en", "de", "fr")[i % 3] for i in range(700, 900)]
    assert sum(right) / len(right) > 0.95
    assert [tuple(got[i]) for i in (9001, 9002, 9003)] == [("und", 0.0)] * 3 and got[None].name == "de"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text here", None, 1)], SCHEMA)
    assert with_languages(docs).first().language.name == "und"
    assert with_languages(docs.limit(0)).count() == 0
