"""A Katz backoff language model over word pairs, for corpora of any size.

Texts become blocks of word numbers with the block's distinct words. The counts
are kept in tables partitioned by word hash: each block sends its distinct words,
and later its distinct word pairs, to the partitions, which add up all blocks'
counts and answer with the totals in the same order. So a word or pair travels
once a block however often it occurs, and no task holds the whole model. The pairs
of a very frequent word are split further, by ranges of their followers' hashes.

A token's probability is that of its pair, discounted by Good and Turing's
estimate, or else its own times the backoff weight of the word before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import written
from tideline.llm.text import WHITE_SPACE, SpanHasher, mix, text_blocks

HELD_OUT = "(coalesce(crc32(cast(doc_id as string)), 0) % 5 = 1)"
#: Counts up to this one are discounted.
DISCOUNTED = 5
BLOCK_TOKENS = 1_400_000
#: The end of a text is a token, and what stands before its first word.
END = np.uint64(1)
_FOLLOWER_BYTES = 5


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 7)


def _unpacked(value: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value), kind)


def _packed_sorted(values: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte: the leading bytes are mostly zero."""
    return _packed(np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def _unpacked_sorted(value: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(_unpacked(value, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _rows(batches):
    """One block at a time; several are large together."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def discounts(numbers: np.ndarray) -> np.ndarray:
    """What each count from 0 to ``DISCOUNTED`` is multiplied with.

    ``numbers``: how many entries have count 0, 1, 2, ... ``DISCOUNTED`` + 1. Good
    and Turing's estimate; where it gives no usable discount, as in small
    corpora, an absolute one.
    """
    n, r = np.maximum(numbers, 0).astype(float), np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        common = (DISCOUNTED + 1) * n[-1] / n[1]
        found = ((r + 1) * n[2:] / n[1:-1] / r - common) / (1 - common)
    if not ((found > 0) & (found < 1)).all():
        found = 1 - (n[1] + 1) / (n[1] + 2 * n[2] + 2) / r
    return np.concatenate(([0], found))


def _discounted(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, by[np.minimum(counts, DISCOUNTED)], 1.0)


class Words(NamedTuple):
    """The model of single tokens: training tokens, distinct ones, discounts, and the share of unknown ones."""

    tokens: int
    distinct: int
    discounts: np.ndarray
    unknown: float

    @classmethod
    def of(cls, stats: np.ndarray) -> Words:
        tokens, distinct, numbers = int(stats[0]), int(stats[1]), stats[2:]
        if not tokens:
            return cls(0, 0, np.zeros(DISCOUNTED + 1), 1.0)
        by, r = discounts(numbers), np.arange(DISCOUNTED + 1)
        left = (numbers[:-1] * r * (1 - by))[1:].sum()
        if not left:  # every word is frequent: as if one more token had been unknown
            return cls(tokens + 1, distinct, by, 1 / (tokens + 1))
        return cls(tokens, distinct, by, left / tokens)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.discounts) / max(self.tokens, 1), self.unknown)


def _blocks(batches):
    """Word numbers of many texts together, with their distinct words in order of their hashes."""
    task, number = TaskContext.get().partitionId(), 0
    waiting, size = [], 0

    def block():
        hashes = np.concatenate([h for h, *_ in waiting])
        order = np.argsort(hashes)
        new = np.append(True, np.diff(hashes[order]) != 0)
        tokens = np.empty(len(hashes), np.int32)
        tokens[order] = np.cumsum(new) - 1
        words = hashes[order][new]
        column = lambda i: pa.array([pa.concat_arrays([w[i] for w in waiting]).to_pylist()])
        return pa.record_batch({
            "block": pa.array([task << 32 | number]), "doc_ids": column(1).cast(pa.list_(pa.int64())), "held_out": column(2),
            "sizes": [_packed(np.concatenate([w[3] for w in waiting]))], "tokens": [_packed(tokens)],
            "words": [_packed_sorted(words)], "n_words": [len(words)], "end_word": [int(np.searchsorted(words, END))]})
    for rows, texts in text_blocks(batches):
        texts = texts.lower()
        words = texts.words(WHITE_SPACE)
        hashes = mix(SpanHasher(texts.data)(words.start, words.stop)) | np.uint64(2)  # END is none of them
        waiting.append((np.insert(hashes, words.first[1:], END), rows["doc_id"].cast(pa.int64()), rows["held_out"],
                        np.diff(words.first) + 1))
        size += len(hashes)
        if size >= BLOCK_TOKENS:
            yield block()
            waiting, size, number = [], 0, number + 1
    if waiting:
        yield block()


_BLOCK = ("block long, doc_ids array<long>, held_out array<boolean>, sizes binary, tokens binary, words binary, "
          "n_words long, end_word long")


def _trained(row: dict) -> np.ndarray:
    """Whether each token of a block is one to learn from."""
    return np.repeat(~np.array(row["held_out"], bool), _unpacked(row["sizes"], np.int64))


def _cuts(words: np.ndarray, parts: int) -> np.ndarray:
    """Where the parts begin: each is a range of hashes, so a block's words are in order of parts."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate(([0], np.searchsorted(words, edges), [len(words)]))


def _word_counts(parts: int):
    def run(batches):
        for row in _rows(batches):
            words, tokens = _unpacked_sorted(row["words"]), _unpacked(row["tokens"], np.int32)
            counts, cuts = np.bincount(tokens[_trained(row)], minlength=len(words)), _cuts(words, parts)
            ranges = list(zip(cuts[:-1], cuts[1:]))
            yield pa.record_batch({"part": pa.array(range(parts), pa.int32()), "block": pa.array([row["block"]] * parts),
                                   "words": [_packed_sorted(words[i:j]) for i, j in ranges],
                                   "counts": [_packed(counts[i:j]) for i, j in ranges]})
    return run, "part int, block long, words binary, counts binary"


def _numbers(counts: np.ndarray) -> np.ndarray:
    """Tokens, distinct entries, and how many have count 0, 1, ... ``DISCOUNTED`` + 1."""
    few = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
    return np.concatenate(([counts.sum(), (counts > 0).sum()], few))


def _added(keys: np.ndarray, counts: np.ndarray):
    """Sum of counts over equal keys, for each key; and one place of each distinct key."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    sums = np.add.reduceat(counts[order], first) if len(first) else counts
    total = np.empty_like(counts)
    total[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
    return total, order[first]


def _word_totals(part: pa.Table) -> pa.Table:
    words = [_unpacked_sorted(x.as_py()) for x in part["words"]]
    counts = np.concatenate([_unpacked(x.as_py(), np.int64) for x in part["counts"]])
    total, once = _added(np.concatenate(words), counts)
    ends = np.cumsum([len(w) for w in words])
    return pa.table({"block": part["block"], "part": part["part"], "totals": [_packed(x) for x in np.split(total, ends[:-1])],
                     "stats": pa.array([_numbers(total[once])] + [None] * (len(words) - 1), pa.list_(pa.int64()))})


def _pairs(tokens: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; the end before a text's first."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(sizes) - sizes] = end
    return before


def _block_pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs (history * words + follower), each token's pair, and the tokens."""
    tokens = _unpacked(row["tokens"], np.int32)
    before = _pairs(tokens, _unpacked(row["sizes"], np.int64), row["end_word"])
    keys = before.astype(np.int64) * row["n_words"] + tokens
    order = np.argsort(keys)
    new = np.append(True, np.diff(keys[order]) != 0)
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return keys[order][new], at, tokens


def _totals(pieces: list[dict], name: str, kind) -> np.ndarray:
    """A block's answers from all parts, in their order."""
    return np.concatenate([np.zeros(0, kind), *(_unpacked(p[name], kind) for p in sorted(pieces, key=lambda p: p["part"]))])


def _slices(times: np.ndarray, most: int) -> np.ndarray:
    """Into how many ranges of followers the pairs of words that occur so often are split."""
    return 1 + times // most


def _pair_counts(parts: int, most: int):
    """Each block's distinct pairs by part: one row a part, and one for each range of a split history."""
    def run(batches):
        for row in _rows(batches):
            words, (pairs, at, _) = _unpacked_sorted(row["words"]), _block_pairs(row)
            counts = np.bincount(at[_trained(row)], minlength=len(pairs)).astype(np.int64)
            known = _totals(row["word_totals"], "totals", np.int64)
            history, follower = (x.astype(np.int32) for x in np.divmod(pairs, len(words)))
            del pairs, at
            # A follower is told by some bytes of its hash, enough among those of one history.
            codes = words[follower].view(np.uint8).reshape(-1, 8)[:, 8 - _FOLLOWER_BYTES:]
            starts = np.flatnonzero(np.append(True, np.diff(history) != 0))
            number = np.diff(np.append(starts, len(history)))
            histories = words[history[starts]]
            slices = _slices(known[history[starts]], most)
            split = slices > 1
            rest = np.flatnonzero(~split)
            cuts = _cuts(histories[rest], parts)
            edges = np.append(0, np.cumsum(number[rest]))[cuts]
            places = np.flatnonzero(np.repeat(~split, number)).astype(np.int32)
            pieces = [(part, -1, rest[i:j], number[rest[i:j]], places[a:b]) for part, (i, j, a, b)
                      in enumerate(zip(cuts[:-1], cuts[1:], edges[:-1], edges[1:]))]
            for at in np.flatnonzero(split):
                first, n = starts[at], int(slices[at])
                ranges = first + _cuts(words[follower[first:first + number[at]]], n)
                home = int(histories[at] % np.uint64(parts))
                # A range without followers in this block is asked too, for its share of the history's numbers.
                pieces += [((home + k) % parts, int(at) << 24 | k, np.array([at]), np.array([j - i]), np.arange(i, j))
                           for k, (i, j) in enumerate(zip(ranges[:-1], ranges[1:]))]
            part, place, of, numbers, pairs_of = zip(*pieces)
            yield pa.record_batch({
                "part": pa.array(part, pa.int32()), "block": pa.array([row["block"]] * len(part)), "place": pa.array(place, pa.int64()),
                "histories": [_packed_sorted(histories[x]) for x in of], "numbers": [_packed(x) for x in numbers],
                "followers": [codes[x].tobytes() for x in pairs_of], "counts": [_packed(counts[x]) for x in pairs_of],
                "known": [_packed(known[follower[x]]) for x in pairs_of]})
    return run, ("part int, block long, place long, histories binary, numbers binary, followers binary, counts binary, known binary")


def _pair_totals(model: Words):
    """Totals of each block's pairs; for each history, how many followers have few counts, and their own probability."""
    def run(part: pa.Table) -> pa.Table:
        read = lambda name, kind: [_unpacked(x.as_py(), kind) for x in part[name]]
        histories = [_unpacked_sorted(x.as_py()) for x in part["histories"]]
        numbers, counts = read("numbers", np.int64), read("counts", np.int64)
        pair_ends, history_ends = (np.cumsum([len(x) for x in y])[:-1] for y in (counts, histories))
        distinct, place = np.unique(np.concatenate(histories), return_inverse=True)
        history = np.repeat(place.astype(np.int32), np.concatenate(numbers))
        codes = np.zeros((len(history), 8), np.uint8)
        codes[:, :_FOLLOWER_BYTES] = np.frombuffer(b"".join(part["followers"].to_pylist()), np.uint8).reshape(-1, _FOLLOWER_BYTES)
        keys = mix(codes.view(np.uint64).ravel() + mix(distinct[history]))
        del codes
        counts = np.concatenate(counts)
        total, once = _added(keys, counts)
        del keys, counts
        seen = once[total[once] > 0]
        own = model.probability(np.concatenate(read("known", np.int64))[seen])
        size = len(distinct)
        few = np.stack([np.bincount(history[seen[total[seen] == r]], minlength=size) for r in range(1, DISCOUNTED + 1)])
        own = np.bincount(history[seen], own, size)
        back = lambda x, kind: [_packed(y) for y in np.split(x[..., place].astype(kind), history_ends, axis=-1)]
        return pa.table({"block": part["block"], "part": part["part"], "place": part["place"],
                         "totals": [_packed(x) for x in np.split(total, pair_ends)],
                         **{f"few_{r}": back(few[r - 1], np.int32) for r in range(1, DISCOUNTED + 1)}, "own": back(own, np.float32),
                         "stats": pa.array([_numbers(total[once])] + [None] * (len(histories) - 1), pa.list_(pa.int64()))})
    few = ", ".join(f"few_{r} binary" for r in range(1, DISCOUNTED + 1))
    return run, f"block long, part int, place long, totals binary, {few}, own binary, stats array<long>"


def _scores(model: Words, numbers: np.ndarray, most: int):
    by = discounts(numbers)

    def run(batches):
        for row in _rows(batches):
            pairs, at, tokens = _block_pairs(row)
            known = _totals(row["word_totals"], "totals", np.int64)
            history, follower = (x.astype(np.int32) for x in np.divmod(pairs, row["n_words"]))
            starts = np.append(True, np.diff(history) != 0)
            place, times = np.cumsum(starts) - 1, known[history[starts]].astype(float)
            split = _slices(known[history[starts]], most) > 1
            whole = [p for p in row["pair_totals"] if p["place"] < 0]
            ranges = sorted((p for p in row["pair_totals"] if p["place"] >= 0), key=lambda p: p["place"])
            total = _totals(whole, "totals", np.int64)
            if ranges:
                among, found = split[place], total
                total = np.empty(len(pairs), np.int64)
                total[~among] = found
                total[among] = np.concatenate([_unpacked(p["totals"], np.int64) for p in ranges])
                del among, found

            def added(name, kind):
                """A number of each history, over all ranges of its followers."""
                found = np.zeros(len(times))
                found[~split] = _totals(whole, name, kind)
                for p in ranges:
                    found[p["place"] >> 24] += _unpacked(p[name], kind)[0]
                return found
            left = sum(added(f"few_{r}", np.int32) * r * (1 - by[r]) for r in range(1, DISCOUNTED + 1))
            # If nothing was discounted, as if one more follower had been a new one.
            full = (left <= 0) & (times > 0)
            times, left = times + full, np.where(full, 1, left)
            own = np.maximum(1 - added("own", np.float32), model.unknown)
            backoff = np.where(times > 0, left / np.maximum(times, 1) / own, 1.0)
            chance = np.where(total > 0, _discounted(total, by) / np.maximum(times, 1)[place],
                              backoff[place] * model.probability(known)[follower])
            sizes = _unpacked(row["sizes"], np.int64)
            first = np.cumsum(sizes) - sizes
            n = model.tokens if model.distinct else 0
            base = np.log10((known + 0.5) / (n + 0.5 * (model.distinct + 1)))
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                "n_tokens": sizes, "n_known": np.add.reduceat((known > 0).astype(np.int64)[tokens], first),
                "base_score": np.add.reduceat(base[tokens], first),
                "score": np.add.reduceat(np.log10(chance)[at], first)})
    return run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _sum_of(stats: DataFrame) -> np.ndarray:
    """Add up the parts' statistics, a few numbers each."""
    rows = stats.where("stats is not null").select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect()
    found = np.zeros(DISCOUNTED + 4, np.int64)
    for place, value in rows:
        found[place] = value
    return found


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    columns = [c for c in answers.columns if c not in ("block", "stats")]
    return answers.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias(name))


def scored(docs: DataFrame) -> DataFrame:
    """Learn from the documents that aren't held out, and score all.

    ``docs`` needs ``doc_id`` and ``text``. Held out are those whose crc32(doc_id as
    text) mod 5 is 1. Tokens are runs of anything but white space, with A-Z in
    lower case, then one end; a null text has only that. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` tokens seen in training,
    ``train_tokens``, ``base_score`` of single tokens with half a count added, and
    ``score``, the model's log10 probability of the text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text").mapInArrow(_blocks, _BLOCK))
    word_totals = written(blocks.mapInArrow(*_word_counts(parts)).groupBy("part")
                          .applyInArrow(_word_totals, "block long, part int, totals binary, stats array<long>"))
    stats = _sum_of(word_totals)
    model = Words.of(stats)
    counted = blocks.join(_by_block(word_totals, "word_totals"), "block")
    most = max(model.tokens // parts, 1)  # a part's share of all pairs
    pair_totals = written(counted.mapInArrow(*_pair_counts(parts, most)).groupBy("part").applyInArrow(*_pair_totals(model)))
    return (counted.drop("words").join(_by_block(pair_totals, "pair_totals"), "block")
            .mapInArrow(*_scores(model, _sum_of(pair_totals)[2:], most))
            .withColumn("train_tokens", F.lit(int(stats[0])).cast("long")))
