"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np

from tideline.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, sketch

SCHEMA = "doc_id long, text string, set_id long, shared string"  # clashing names must not matter


def brute_force(rows, percent=75):
    sets = {}
    for i, (doc, text, *_) in enumerate(rows):
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        n = min(5, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if n else set()
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, row in enumerate(rows):
        ids = [x for x in (row[0], least.get(root(i))) if x is not None]
        least[root(i)] = min(ids, default=None)
    return sorted(((row[0], len(sets[i]), least[root(i)]) for i, row in enumerate(rows)), key=str)


def made_up_documents(seed):
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(300)
    passage = [word() for _ in range(40)]
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((3, 6, 20, 80, 200)))]
        for _ in range(rng.choice((1, 1, 3, 12))):
            copy = [word() if rng.random() < rng.choice((0, .005, .02, .05)) else w for w in base]
            rows.append(" ".join(copy))
        rows.append(" ".join(passage + [word() for _ in range(rng.choice((0, 4, 9, 200)))]))
    rng.shuffle(rows)
    return [(i, text, 1, "x") for i, text in enumerate(rows)]


def test_groups_match_brute_force(spark):
    for seed in range(3):
        rows = made_up_documents(seed)
        odd = [(900, None, 1, None), (901, "", 1, None), (902, " \n ", 1, None), (None, "one two", 1, None),
               (903, "One  TWO", None, None), (903, "One  TWO", None, None), (904, "É a b c d e f", 1, None)]
        got = near_duplicate_groups(spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
        assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows + odd)


def test_frequent_shingles_are_indexed_in_pairs(spark, monkeypatch):
    monkeypatch.setattr("tideline.llm.near_duplicates.FREQUENT", 3)
    rows = made_up_documents(7)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_a_large_group_that_is_half_alike(spark, monkeypatch):
    monkeypatch.setattr("tideline.llm.near_duplicates.FREQUENT", 8)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join("x%d" % rng.randrange(10**6) if rng.random() < rng.choice((.01, .03, .04)) else w for w in base), 1, "x") for i in range(150)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4))
    want = brute_force(rows)
    assert 10 < len({component for _, _, component in want}) < 140
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 400, 5000):
        both, a, b = (rng.integers(0, 2**48, n, dtype=np.uint64) for n in (size, size // 3, 7))
        a, b = np.union1d(both, a), np.union1d(both, b)
        assert np.bitwise_count((sketch(a) ^ sketch(b)).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    same = "a b c d e f g h"
    rows = [(5, same, 1, "p"), (3, same.upper(), 2, "q"), (3, same.upper(), 2, "q"), (9, "else", 1, None),
            (None, same, 1, None), (8, None, 1, None)]
    got = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "set_id", "shared"]
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 3, 8, 9]


def test_no_text_is_lost_when_an_id_is_used_twice(spark):
    rows = [(1, "the first text that has this id"), (1, "quite another one of its own kind"), (1, "the first text that has this id")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})
