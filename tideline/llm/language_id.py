"""Language identification by a bidirectional gated recurrent network over bytes.

Every byte gets a label from what stands before and after it; a document's
probabilities are the mean of those of its letters. The network is small and
trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.text import LOWER, Texts, byte_table, text_blocks

#: At most so many labelled texts are learned from, chosen by a hash; of each, one stretch of ``SPAN`` characters.
TRAINING_TEXTS = 4000
SPAN = 64
#: Texts are read in chunks of so many bytes; all positions of all texts are labelled.
CHUNK = 128
HIDDEN = 6
UNKNOWN = "und"
HELD_OUT = "(coalesce(crc32(cast(doc_id as string)), 0) % 4 = 2)"
_LETTERS = byte_table((65, 90), (97, 122), (128, 255))
Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _gru(inputs: np.ndarray, table: np.ndarray, recurrent: np.ndarray, keep: bool = False):
    """Run one direction over ``inputs`` (time, sequence); returns all states, and what training needs.

    ``table`` has each byte's share in update gate, reset gate and candidate, one
    after the other, and ``recurrent`` the matrices for the state before.
    """
    steps, n = inputs.shape
    states, memory = np.zeros((steps + 1, n, recurrent.shape[2]), np.float32), []
    for t in range(steps):
        before = states[t]
        update = _sigmoid(np.take(table[0], inputs[t], axis=0) + before @ recurrent[0])
        reset = _sigmoid(np.take(table[1], inputs[t], axis=0) + before @ recurrent[1])
        pushed = before @ recurrent[2]
        candidate = np.tanh(np.take(table[2], inputs[t], axis=0) + reset * pushed)
        np.add(candidate, update * (before - candidate), out=states[t + 1])
        if keep:
            memory.append((update, reset, candidate, pushed))
    return states, memory


def _gru_gradient(inputs, recurrent, states, memory, outer):
    """Backpropagation through time: gradients of the byte table and the recurrent weights."""
    weights, carried = np.zeros_like(recurrent), np.zeros_like(states[0])
    shares = np.zeros((3, *outer.shape), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        update, reset, candidate, pushed = memory[t]
        before, d = states[t], outer[t] + carried
        d_candidate = d * (1 - update) * (1 - candidate**2)
        shares[:, t] = (d * (before - candidate) * update * (1 - update),
                        d_candidate * pushed * reset * (1 - reset), d_candidate)
        carried = d * update
        for i, d_pushed in enumerate((shares[0, t], shares[1, t], d_candidate * reset)):
            weights[i] += before.T @ d_pushed
            carried += d_pushed @ recurrent[i].T
    order = np.argsort(inputs, axis=None, kind="stable")
    found, first = np.unique(inputs.ravel()[order], return_index=True)
    table = np.zeros((3, 256, outer.shape[2]), np.float32)
    table[:, found] = np.add.reduceat(shares.reshape(3, len(order), -1)[:, order], first, axis=1)
    return table, weights


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def loss_and_gradient(weights: Weights, inputs: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions of (time, sequence) bytes, and its gradient."""
    ahead, ahead_memory = _gru(inputs, weights["table"], weights["recurrent"], True)
    back, back_memory = _gru(inputs[::-1], weights["table_back"], weights["recurrent_back"], True)
    hidden = np.concatenate((ahead[1:], back[1:][::-1]), axis=2)
    chance = _softmax(hidden @ weights["out"] + weights["bias"])
    right = chance[:, np.arange(len(labels)), labels]
    error = chance / np.float32(right.size)
    error[:, np.arange(len(labels)), labels] -= np.float32(1 / right.size)
    outer = error @ weights["out"].T
    h = ahead.shape[2]
    table, recurrent = _gru_gradient(inputs, weights["recurrent"], ahead, ahead_memory, outer[..., :h])
    table_back, recurrent_back = _gru_gradient(inputs[::-1], weights["recurrent_back"], back, back_memory, outer[::-1, :, h:])
    return float(-np.log(right + 1e-12).mean()), {
        "table": table, "recurrent": recurrent, "table_back": table_back, "recurrent_back": recurrent_back,
        "out": np.einsum("tnh,tnk->hk", hidden, error), "bias": error.sum(axis=(0, 1))}


def initial_weights(n_labels: int, hidden: int = HIDDEN, seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    some = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return {"table": some(3, 256, hidden), "recurrent": some(3, hidden, hidden),
            "table_back": some(3, 256, hidden), "recurrent_back": some(3, hidden, hidden),
            "out": some(2 * hidden, n_labels), "bias": np.zeros(n_labels, np.float32)}


def fit(inputs: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 200, batch: int = 256,
        rate: float = 0.02) -> Weights:
    """Train with Adam on (sequence, time) bytes and a label for each sequence."""
    weights, rng = initial_weights(n_labels), np.random.default_rng(2)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(1, steps + 1):
        some = rng.integers(0, len(labels), batch)
        _, gradient = loss_and_gradient(weights, np.ascontiguousarray(inputs[some].T, np.intp), labels[some])
        for k, g in gradient.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            move = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            weights[k] = (weights[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return weights


class Model(NamedTuple):
    languages: list[str]
    weights: Weights

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Mean probability of each language over the letters of each text; zeros without letters."""
        sizes = np.diff(texts.offsets)
        chunks = -(-sizes // CHUNK)
        row = np.repeat(np.arange(len(sizes)), chunks)
        start = texts.offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK
        length = np.minimum(texts.offsets[row + 1] - start, CHUNK)
        total, letters = np.zeros((len(sizes), len(self.languages))), np.zeros(len(sizes))
        order = np.argsort(length, kind="stable")
        for some in np.array_split(order, max(1, len(order) // 4096)):
            if not len(some):
                continue
            at = start[some] + np.arange(length[some].max())[:, None]
            inside = at < start[some] + length[some]
            data = np.where(inside, LOWER[texts.data[np.minimum(at, len(texts.data) - 1)]], np.uint8(0)).astype(np.intp)
            ahead, _ = _gru(data, self.weights["table"], self.weights["recurrent"])
            back, _ = _gru(data[::-1], self.weights["table_back"], self.weights["recurrent_back"])
            h = ahead.shape[2]
            flat = lambda states, weights: weights.T @ states.reshape(-1, h).T
            votes = flat(ahead[1:], self.weights["out"][:h]).reshape(-1, *data.shape)
            votes += flat(back[1:], self.weights["out"][h:]).reshape(-1, *data.shape)[:, ::-1]
            votes = np.exp(votes + self.weights["bias"][:, None, None])
            counted = inside & _LETTERS[data]
            votes *= counted / votes.sum(axis=0)
            np.add.at(total, row[some], votes.sum(axis=1).T)
            np.add.at(letters, row[some], counted.sum(axis=0))
        return total / np.maximum(letters, 1)[:, None]


def train(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Model | None:
    """Learn from text and ``lang`` of documents whose crc32(doc_id as text) mod 4 is not 2.

    Null languages and texts are left out; None without any other.
    """
    key = F.xxhash64("doc_id", "text")
    place = F.pmod(key, F.greatest(F.length("text") - SPAN, F.lit(1))) + 1
    chosen = (docs.where("lang is not null and length(text) >= 8 and not " + HELD_OUT)
              .select("lang", F.col("text").substr(place.cast("int"), F.lit(SPAN)).alias("span"), key.alias("key"))
              .orderBy("key", "span").limit(texts).select("lang", "span").collect())
    if not chosen:
        return None
    languages = sorted({r["lang"] for r in chosen})
    inputs = np.zeros((len(chosen), SPAN), np.uint8)
    for row, r in zip(inputs, chosen):
        data = np.frombuffer(r["span"].encode()[:SPAN], np.uint8)
        row[:len(data)] = LOWER[data]
    return Model(languages, fit(inputs, np.array([languages.index(r["lang"]) for r in chosen]), len(languages)))


def with_languages(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` with a column ``language``: the likeliest one (``name``) and its ``score``.

    Only texts are looked at, whole ones. ``und`` with score 0 for a null text,
    one without letters, or if there was nothing to learn from.
    """
    model = train(docs, training_texts)

    @F.arrow_udf("struct<name: string, score: double>")
    def language(text: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, texts in text_blocks(iter([pa.record_batch({"text": text})])):
            chance = model.probabilities(texts)
            names += [model.languages[i] for i in chance.argmax(axis=1)]
            scores += np.minimum(chance.max(axis=1), 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])
    unknown = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", unknown)
    return docs.withColumn("language", F.when(F.col("text").rlike(r"\p{L}"), language("text")).otherwise(unknown))
