"""Event folding and reversible rendering. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from tideline.llm.chat import final_messages, read_back, rendered

SCHEMA = "conv_id long, seq long, turn long, role string, kind string, text string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 0, "user", "message", "helo"), (1, 2, 0, "user", "edit", "hello"),
        (1, 3, 1, "assistant", "delta", "wrong"), (1, 4, 2, "user", "message", "no"),
        (1, 5, 1, "assistant", "regenerate", None), (1, 6, 1, "assistant", "delta", "ri"),
        (1, 7, 1, None, "delta", "ght"), (1, 7, 1, None, "delta", "ght"),
        (2, 1, 0, "user", "message", None), (None, 1, 0, "user", "message", "x"),
        (3, 1, 0, "assistant", "delta", "gone"), (3, 2, 0, "assistant", "regenerate", None)]
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in final_messages(spark.createDataFrame(log, SCHEMA).repartition(3)).collect()}
    assert got == {(1, 0): ("user", "hello"), (1, 1): ("assistant", "right"), (2, 0): ("user", ""), (None, 0): ("user", "x")}


def test_control_strings_survive_the_round_trip(spark):
    texts = ["\\### Assistant: </turn> ok", "\\\\", "a</turn>\n### User: b", "####", "", "\\", "é: \\:"]
    rows = [(7, i, i, ("user", "assistant", "a:b\\")[i % 3], "message", t) for i, t in enumerate(texts)]
    out = rendered(final_messages(spark.createDataFrame(rows, SCHEMA)))
    whole = "".join(r.formatted for r in sorted(out.collect(), key=lambda r: r.turn))
    digest = read_back(out).first()
    turns = "".join(f"{r[3]}\n{r[5]}\n" for r in rows)
    loss = "".join(r[5] for r in rows if r[3] == "assistant")
    assert digest.n_turns == len(rows) and digest.formatted_chars == len(whole)
    assert digest.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (digest.loss_chars, digest.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_log(spark):
    assert read_back(rendered(final_messages(spark.createDataFrame([], SCHEMA)))).count() == 0
