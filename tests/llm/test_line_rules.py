"""Document rules against a plain reading of them, and boilerplate lines of a host."""

from __future__ import annotations

import random
import re

from tideline.llm.line_rules import clean_documents, judged

SCHEMA = "doc_id long, source string, text string, host int"


def base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), failed)


def test_base_numbers(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "\n\nx\nx \nx\n", "é漢 | a"]
    for _ in range(80):
        text = "".join(rng.choice(("a", "bé", "#c", "d")) + rng.choice((" ", " ", "\n", "\r\n")) for _ in range(rng.randrange(60)))
        texts.append(text + rng.choice(("", text, "a a a a a a a")))
    docs = spark.createDataFrame([(i, None if i % 9 else "h", t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in judged(docs).collect()}
    assert got == {i: base(t) for i, t in enumerate(texts)}


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(12))
    menu = "Home  About us today and every other day of the year"
    rows = [(i, "a", f"{own(i)}\n{menu.upper() if i % 2 else menu}\n", 1) for i in range(30)]
    rows += [(100, "a", menu + "\nshort", 1), (101, "b", f"{own(101)}\n{menu}", 1)]
    rows += [(200 + i, "c", own(200) + "\n" + own(201), 1) for i in range(40)]  # copies of one text aren't boilerplate
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = {r.doc_id: r.text for r in clean_documents(docs).collect()}
    assert 100 not in clean and len(clean) == 71
    assert clean[3] == own(3) + "\n" and clean[101] == f"{own(101)}\n{menu}"


def test_boilerplate_of_a_large_host_may_stand_in_few_of_its_texts(spark):
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(12))
    notice, seldom = "All rights reserved by the owners of this site", "Seen in twenty texts only"
    rows = [(i, "a", own(i) + (f"\n{notice}" if i % 10 == 0 else f"\n{seldom}" if i % 15 == 1 else ""), 1) for i in range(300)]
    rows.append((300, "a", f"{notice}\nand three more words", 1))
    clean = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean == {i: own(i) + ("\n" if i % 10 == 0 else f"\n{seldom}" if i % 15 == 1 else "") for i in range(300)}


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], SCHEMA)).count() == 0
