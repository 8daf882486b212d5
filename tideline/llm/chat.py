"""Conversations rebuilt from event logs and rendered for training.

A log holds what happened to messages: whole texts, streamed deltas, edits and
regenerations. Events are folded message by message, in the order of their
sequence numbers, so even one endless conversation is spread over many tasks.
Only one light row a message passes through the conversation's own window.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "###", "</turn>"
_CONTROL = r"(\\|###|</turn>|:)"


def escaped(text: F.Column) -> F.Column:
    """A backslash before every control string and backslash: no control string is left bare."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """What each message says after all events of its conversation.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``role``, ``kind`` and ``text``.
    A ``message`` or ``edit`` sets the text of its turn, a ``delta`` adds to it, and
    ``regenerate`` drops it together with all later turns; what follows builds them
    anew. Null texts add nothing; a turn without any event after it was dropped
    is gone; the last role that isn't null counts. Repeated events (all columns
    equal) count once. Null ids form a conversation of their own.
    """
    events = events.select("conv_id", "seq", "turn", "role", "kind", F.coalesce("text", F.lit("")).alias("text")).distinct()
    turns = events.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("dropped"),
        F.max(F.when(F.col("kind").isin("message", "edit"), F.col("seq"))).alias("set"),
        F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("events"))
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = turns.select(F.col("conv_id").alias("of_conv"), F.col("turn").alias("of_turn"),
                        F.max("dropped").over(so_far).alias("cut"))
    left = F.filter("events", lambda e: (e.kind != "regenerate") & (F.col("cut").isNull() | (e.seq > F.col("cut")))
                    & (F.col("set").isNull() | (e.seq >= F.col("set"))))
    return (turns.join(cuts, F.expr("conv_id <=> of_conv and turn <=> of_turn"))
            .select("conv_id", "turn", left.alias("events"))
            .where(F.size("events") > 0)
            .select("conv_id", "turn",
                    F.element_at(F.concat(F.array(F.lit("")), F.array_compact("events.role")), -1).alias("role"),
                    F.array_join("events.text", "").alias("text")))


def rendered(messages: DataFrame) -> DataFrame:
    """One row per message: ``formatted`` text, and the span of it to learn from.

    A conversation's text is that of its messages, by ``turn``. ``loss_start`` and
    ``loss_stop`` count characters and are null but for the assistant's words.
    """
    head = F.concat(F.lit(f"{TURN} "), escaped(F.col("role")), F.lit(": "))
    start = F.when(F.col("role") == "assistant", F.length(head))
    return messages.select("conv_id", "turn", F.concat(head, escaped(F.col("text")), F.lit(f"{END}\n")).alias("formatted"),
                           start.alias("loss_start"), (start + F.length(escaped(F.col("text")))).alias("loss_stop"))


def _digests(batches):
    """Running hashes over the sorted messages; a conversation may span batches."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    state, conv = None, None

    def closed(rows):
        columns = zip(*((c, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4]) for c, s in rows))
        return pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds)], names=names)
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != conv:
                if state:
                    done.append((conv, state))
                conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{row['role']}\n{row['text']}\n".encode())
            state[2] += len(row["loss"] or "")
            state[3].update((row["loss"] or "").encode())
            state[4] += row["chars"]
        if done:
            yield closed(done)
    if state:
        yield closed([(conv, state)])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the rendered text says, one row per conversation.

    ``turns_sha256`` covers role and text of each turn, each with a line end;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    pattern = rf"(?s)^{TURN} ((?:[^:\\]|\\.)*): (.*){END}\n$"
    part = lambda i: unescaped(F.regexp_extract("formatted", pattern, i))
    loss = unescaped(F.expr("substring(formatted, loss_start + 1, loss_stop - loss_start)"))
    return (formatted.select("conv_id", "turn", part(1).alias("role"), part(2).alias("text"), loss.alias("loss"),
                             F.length("formatted").alias("chars"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
