"""Benchmark windows found in documents, against brute force."""

from __future__ import annotations

import random
import re

from tideline.llm.decontamination import contamination, without_contaminated


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    for doc_id, text, *_ in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(have) - n + 1):
                if tuple(have[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item_id)
        yield str(doc_id), len(have), len(hit), sorted(i for i in found if i is not None)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    some = lambda n: [rng.choice("the of And é1 x2 tide level Gauge storm surge".split()) + rng.choice(("", "", "s"))
                      for _ in range(n)]
    items = [(i, rng.choice((" ", ", ", "-")).join(some(n))) for i, n in enumerate((10, 11, 25, 60, 9, 4, 30, 12, 0))]
    items += [(3, items[2][1]), (None, " ".join(some(14))), (20, None), (21, "...")]
    docs = [(0, None, None), (1, "", 1), (2, "!? ", 1), (3, items[2][1].upper(), 1), (3, items[2][1].upper(), 1)]
    for i in range(4, 60):
        text = some(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            item = words(rng.choice(items)[1])
            at = rng.randrange(len(item) + 1)
            text += item[at:at + rng.randrange(8, 40)] + some(rng.randrange(6))
        docs.append((i, " ".join(text), i))
    frame = spark.createDataFrame(docs, "doc_id long, text string, items long").repartition(6)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in contamination(frame, bench).collect()]
    want = list(brute_force(docs, items))
    assert sorted(got) == sorted(want)
    clean = sorted(str(r.doc_id) for r in without_contaminated(frame, bench).collect())
    assert clean == sorted(w[0] for w in want if not w[2])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in contamination(docs, bench).collect()] == [(3, 0, [])]
    assert contamination(docs.limit(0), bench).count() == 0
