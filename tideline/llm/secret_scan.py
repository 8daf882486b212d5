"""Secrets in texts: fixed patterns, and values in credential contexts that would be hard to guess.

A pattern finds keys of a known form. Whether the value after ``password:`` is a
secret or just a word depends on how many guesses it would take: the value is cut
into dictionary words, dates, repeats, keyboard walks and single characters so that
the product of their guesses is least, which dynamic programming finds in one pass.
"""

from __future__ import annotations

import functools
import json
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import inf, log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
#: Where a credential may follow: after its name, in a header, or in the user part of an address.
CONTEXTS = [re.compile(p, re.I | re.A) for p in (
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private)[_\x20-]?key|credentials?)["']?"""
    r"""\x20*(?::=|=>|[:=]|is\x20)\x20*(?:"(?P<a>[^"\n]+)"|'(?P<b>[^'\n]+)'|(?P<c>[^\s"']+))""",
    r"authorization:\x20*(?:bearer|basic)\x20+(?P<a>[^\s\"']+)",
    r"://[^\s:/@]+:(?P<a>[^\s/@]+)@")]
#: Texts without any of these hold no secret.
HINT = "(?i:passw|passp|passc|pwd|secret|token|key|credential|authorization:)|://|AKIA|[0-9a-f]{24}"
#: Values are secrets from so many characters and bits of guesses on.
LEAST_LENGTH = 8
LEAST_BITS = 40.0

KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (2 * x + y, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
DATE = re.compile(r"(?=((?:19|20)\d\d([-./]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-./]?)(?:0[1-9]|1[0-2])\3(?:19|20)\d\d|(?:19|20)\d\d))", re.A)
REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
LONGEST_WORD = 20


@functools.lru_cache(maxsize=2)
def word_ranks(path: str) -> dict[str, int]:
    """Words of four letters or more in a vocabulary file, by rank; frequent ones come first."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = (token.removesuffix("</w>") for token in sorted(vocabulary, key=vocabulary.get) if token.endswith("</w>"))
    return {word: rank for rank, word in enumerate((w for w in words if len(w) >= 4 and w.isalpha()), 1)}


def _alphabet(value: str) -> int:
    """How many characters a guesser has to try in each place."""
    return sum(n for pattern, n in (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9a-zA-Z]", 33))
               if re.search(pattern, value))


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The move from one key to a neighbouring one, or to the next character in order."""
    if a in KEYS and b in KEYS:
        x, y = KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1]
        if abs(x) + abs(y) <= 2:
            return x, y
    return (0, 9 * (ord(b) - ord(a))) if abs(ord(b) - ord(a)) == 1 else None


def _walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Longest runs of neighbouring keys: start, end and bits of guesses."""
    start, turns, last = 0, 0, None
    for i in range(1, len(value) + 1):
        step = _step(value[i - 1], value[i]) if i < len(value) else None
        if step is None:
            if i - start >= 3:
                yield start, i, log2(len(KEYS)) + log2(i - start) + 3 * turns
            start, turns = i, 0
        elif step != last:
            turns += 1
        last = step


def guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Binary logarithm of the guesses for ``value``, cut in the cheapest way."""
    lower = value.lower()
    lower = lower if len(lower) == len(value) else value
    jumps: dict[int, list[tuple[int, float]]] = {}
    for start, end, bits in _walks(lower):
        jumps.setdefault(start, []).append((end, bits))
    for found in DATE.finditer(value):
        jumps.setdefault(found.start(), []).append((found.end(1), log2(120) if len(found[1]) == 4 else log2(120 * 366)))
    for found in REPEAT.finditer(value):
        if found.end() - found.start() >= 3:
            times = (found.end() - found.start()) // len(found[1])
            bits = guess_bits(found[1], ranks) if times > 1 and len(found[1]) > 1 else log2(_alphabet(found[1]))
            jumps.setdefault(found.start(), []).append((found.end(), bits + log2(times)))
    single = log2(_alphabet(value)) if value else 0.0
    best = [0.0] + [inf] * len(value)
    for i in range(len(value)):
        bits = best[i]
        best[i + 1] = min(best[i + 1], bits + single)
        if value[i].isalpha():
            for end in range(i + 4, min(i + LONGEST_WORD, len(value)) + 1):
                rank = ranks.get(lower[i:end])
                if rank:
                    capitals = 0 if value[i:end] == lower[i:end] else 1 if value[i + 1:end] == lower[i + 1:end] else end - i
                    best[end] = min(best[end], bits + log2(rank + 1) + capitals)
        for end, more in jumps.get(i, ()):
            best[end] = min(best[end], bits + more)
    return best[-1]


def secrets_in(text: str, ranks: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of all secrets, in order."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    starts = sorted(start for _, start, _ in found)
    reach = [0, *accumulate((end for _, _, end in sorted(found, key=lambda s: s[1])), max)]
    guessed = set()
    for context in CONTEXTS:
        for m in context.finditer(text):
            start, end = m.span(m.lastgroup)
            value = text[start:end].rstrip(".,;:!?)]}>")
            end = start + len(value)
            listed = reach[bisect_right(starts, start)] >= end
            if len(value) >= LEAST_LENGTH and not listed and guess_bits(value, ranks) >= LEAST_BITS:
                guessed.add(("guess", start, end))
    return sorted([*found, *guessed], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame, vocabulary: str) -> DataFrame:
    """All secrets of each document: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, in characters).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, repeated rows
    stay. A null or empty text has no spans. Spans of different kinds may overlap;
    a hard-to-guess value that lies within another span isn't listed again.
    ``vocabulary``: path of a word vocabulary, the same on every machine.
    """
    def scan(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ranks, texts = word_ranks(vocabulary), batch["text"]
            hints = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(texts[i].as_py(), ranks)] if hint else []
                     for i, hint in enumerate(hints)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, kind)})
    key = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(scan, f"doc_id {key}, spans array<struct<kind: string, start: long, end: long>>"))
