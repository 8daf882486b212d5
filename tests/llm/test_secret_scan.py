"""Secrets found in texts. All keys, passwords and addresses here are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from math import log2

from tideline.llm.secret_scan import LEAST_BITS, guess_bits, secret_spans, secrets_in, word_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_patterns(text):
    """The fixed patterns as they are stated, without shortcuts."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) > 5]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_fixed_patterns(spark):
    rng = random.Random(8)
    parts = ["token", "PassWord", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "A7" * 8, "0a" * 12, "é", "short", "\u212aey",
             "abcdef", "0f" * 13, ".", "-"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(40))), "x") for i in range(400)]
    rows += [(401, None, "x"), (402, "", "x"), (0, rows[0][1], "x"), (None, "token=abcdefgh", "x")]
    got = secret_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5), PATH).collect()
    fixed = [(str(r.doc_id), [tuple(s) for s in r.spans if s.kind != "guess"]) for r in got]
    assert sorted(fixed) == sorted((str(i), plain_patterns(text or "")) for i, text, _ in rows)


def test_least_cost_of_all_cuts():
    ranks = {"tide": 3, "level": 9, "vele": 2}
    single = log2(26)

    def cost(part):
        return min([single if len(part) == 1 else 99.0, log2(ranks[part] + 1) if part in ranks else 99.0])
    for value in ("tidelevelx", "xtidevelevel", "levelevele", "qxbpn"):
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(value)), k) for k in range(len(value)))
        best = min(sum(cost(value[i:j]) for i, j in zip((0, *cut), (*cut, len(value)))) for cut in cuts)
        assert abs(guess_bits(value, ranks) - best) < 1e-9


def test_easy_and_hard_values():
    ranks = word_ranks(PATH)
    easy = ["password", "Password2024", "qwertyuiop", "aaaaaaaaaaaaaaaa", "20240131", "abcabcabcabc", "required", "sunshine1"]
    hard = ["vK9#qL2!xTz8", "x8Jr-77qPz-kW0v", "correct horse battery staple"]
    assert all(guess_bits(v, ranks) < LEAST_BITS for v in easy)
    assert all(guess_bits(v, ranks) >= LEAST_BITS for v in hard)


def test_values_in_context():
    ranks = word_ranks(PATH)
    found = lambda text: [text[a:b] for kind, a, b in secrets_in(text, ranks) if kind == "guess"]
    assert found("pwd: vK9#qL2!xTz8.") == ["vK9#qL2!xTz8"]
    assert found("postgres://me:vK9#qL2!xTz8@db.example.org/x") == ["vK9#qL2!xTz8"]
    assert found("The passphrase is 'correct horse battery staple', she said") == ["correct horse battery staple"]
    assert found("The password is required. Secret: tomorrow. vK9#qL2!xTz8") == []
    assert found("token=vK9qL2xTz8aa") == []  # the pattern has it already


def test_empty_table(spark):
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
