"""The manifest's roots and proofs, against a plain tree over a list."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tideline.llm.manifest import BLOCK, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, node string"


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return joined("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def plain_tree(nodes):
    """The top of a tree, and each node's siblings on the way there."""
    beside, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for first in range(0, len(nodes), 8):
            run = nodes[first:first + 8]
            for k in range(len(run)):
                for i in groups[first + k]:
                    beside[i] += run[:k] + run[k + 1:]
            above.append(joined(run))
            members.append([i for group in groups[first:first + 8] for i in group])
        nodes, groups = above, members
    return nodes[0], beside


def plain_manifest(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(*row[:5])))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {name: plain_tree([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, outer = plain_tree([tops[name][0] for name in names])
    for name, more in zip(names, outer):
        top, beside = tops[name]
        for (known, doc_id, leaf), siblings in zip(sorted(trees[name]), beside):
            yield doc_id if known else None, leaf, top, root, "".join(siblings + more)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8}, {"en": BLOCK + 1, "é": 3, "": 70, None: 1},
                                   {str(i): 1 + i % 3 for i in range(11)} | {"de": BLOCK * 8 + 5}])
def test_equals_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = [(i, rng.choice((None, "", "Tide é 1", f"Text {i}")), lang, rng.choice((None, "web")), rng.choice((None, i)), 1, "x")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    if len(rows) > 5:
        rows += [rows[3], rows[3], (None, "no id", "en", None, None, 1, "x"), (rows[4][0], "same id", *rows[4][2:])]
    rng.shuffle(rows)
    altered = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": altered}).collect()
    plain = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof.replace("*", "").replace(",", "")) for r in got]
    assert sorted(plain, key=str) == sorted(plain_manifest(rows), key=str)
    changed = {leaf_of(*r[:5]) for r in rows if r[0] is not None and r[0] % 2 == 0 and r[1] and r[1] != r[1].lower()}
    assert {r.leaf for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
