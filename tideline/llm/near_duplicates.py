"""Exact Jaccard join of documents on word shingles, without comparing all pairs.

1. *Shared shingles.* An inverted index over all shingles, packed into one row
   per block of texts and part of the index, tells which shingles occur in
   more than one place. Linked documents share most of theirs, so every document
   with too few shared shingles is done here, and only shared ones travel on.
2. *Signatures.* Shingles are put in one order: rare ones first, frequent ones
   last, each by hash. Take the first shingle that two linked documents share.
   If it is rare, it stands within the first ``n - overlap + 1`` shingles of
   both: the rare part of that prefix is indexed shingle by shingle. If it is
   frequent, everything that they share is frequent. Single frequent shingles
   would match masses of unrelated documents, so the prefix is extended until
   it must hold two shared shingles with nothing unshared between them in
   either document, and combinations of two neighbours are indexed.
3. *Verification.* Everyone under a signature is compared with its leader, the
   document with the most shared shingles. Then those that are still in
   different components, and could link by the number of their shared shingles
   and by short sketches, are compared pair by pair. Groups of copies so cost
   about one comparison a member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.tables import written
from tideline.llm.text import WHITE_SPACE, SpanHasher, distinct, mix, sequence_hashes, text_blocks

SHINGLE_WORDS = 5
PERCENT = 75
#: A shingle is frequent if it is in more sets than this.
FREQUENT = 64
_PLACE_BITS = np.uint64(16)  # shingle hashes have 48 bits, so that a place in the block fits beside them
_SEVERAL = np.uint64(2**16 - 1)
SKETCH_WORDS = 16
_WORDS = [f"w{i}" for i in range(SKETCH_WORDS)]
_INDEX = "part int, block long, entries binary, sets binary"
_SKETCH = pa.struct([(w, pa.int64()) for w in _WORDS])


def shingle_sets(batches: Iterator[pa.RecordBatch], shingle_words: int):
    """Per block of rows: the rows and each one's sorted distinct shingle hashes."""
    for rows, texts in text_blocks(batches, max_rows=int(_SEVERAL)):
        texts = texts.lower()
        words = texts.words(WHITE_SPACE)
        hashes = mix(SpanHasher(texts.data)(words.start, words.stop))
        sets = []
        for first, last in zip(words.first[:-1], words.first[1:]):
            length = min(shingle_words, last - first)
            found = sequence_hashes(hashes[first:last], length) if length else hashes[:0]
            sets.append(distinct(found >> _PLACE_BITS))
        yield rows, sets


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit digest of a whole set; none for an empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profiles(shingle_words: int):
    def run(batches):
        for rows, sets in shingle_sets(batches, shingle_words):
            yield pa.record_batch({"doc_id": rows["doc_id"].cast(pa.int64()),
                                   "n_shingles": pa.array(map(len, sets), pa.int64()),
                                   "set_id": pa.array(map(set_id, sets), pa.int64())})
    return run, "doc_id long, n_shingles long, set_id long"


def pack(entries: np.ndarray, step: int) -> bytes:
    """Entries in order, whose shingles are equal modulo ``step``, laid out so that Spark can compress them.

    Steps from one shingle to the next are small numbers; their bytes are stored by
    position, which brings the zero bytes together.
    """
    gaps = np.diff((entries >> _PLACE_BITS) // np.uint64(step), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :6]
    places = (entries & _SEVERAL).astype(np.uint16).view(np.uint8).reshape(-1, 2)
    return np.concatenate((gaps, places), axis=1).T.tobytes()


def unpack(packed: pa.Scalar, step: int, rest: int) -> np.ndarray:
    """The entries given to ``pack``; ``rest`` is their shingles' remainder."""
    columns = np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T
    gaps = np.zeros(columns.shape, np.uint8)
    gaps[:, :6] = columns[:, :6]
    shingles = np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64) * np.uint64(step) + np.uint64(rest)
    return shingles << _PLACE_BITS | np.ascontiguousarray(columns[:, 6:]).view(np.uint16).ravel().astype(np.uint64)


def _packed_index(shingle_words: int, parts: int):
    """One row per block of texts and part of the index: its shingles with the places of their sets.

    A shingle in several sets of the block is surely shared. It is sent once, whatever
    their number. Which sets have it is told by one more row per block, which also holds
    the id and size of the set at each place and stays out of the index.
    """
    def run(batches):
        for _, sets in shingle_sets(batches, shingle_words):
            by_id = {set_id(s): s for s in sets if len(s)}
            if not by_id:
                continue
            about = np.array([[i, len(s)] for i, s in by_id.items()], np.int64)
            block = int.from_bytes(hashlib.blake2b(about.tobytes(), digest_size=8).digest(), "little", signed=True)
            entries = np.sort(np.concatenate(list(by_id.values())) << _PLACE_BITS
                              | np.repeat(np.arange(len(about), dtype=np.uint64), about[:, 1]))
            keys = entries >> _PLACE_BITS
            same = keys[1:] == keys[:-1]
            local = np.concatenate((same, [False])) | np.concatenate(([False], same))
            sent = np.where(local, entries | _SEVERAL, entries)[~np.concatenate(([False], same))]
            part = ((sent >> _PLACE_BITS) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            pieces = [pack(sent[order[i:j]], parts) for i, j in zip(cuts[:-1], cuts[1:])] + [pack(entries[local], 1)]
            yield pa.record_batch({"part": pa.array([*range(parts), -1 - block % parts], pa.int32()),
                                   "block": pa.array([block] * len(pieces), pa.int64()), "entries": pa.array(pieces, pa.binary()),
                                   "sets": pa.array([None] * parts + [about.tobytes()], pa.binary())})
    return run, _INDEX


def _shared(parts: int):
    """From one part of the index: of each block's shingles, those that occur elsewhere too."""
    def run(part: pa.Table) -> pa.Table:
        number = part["part"][0].as_py()
        if number < 0:
            return part
        entries = [unpack(x, parts, number) for x in part["entries"]]
        keys = np.sort(np.concatenate(entries) >> _PLACE_BITS)
        again = np.append(distinct(keys[1:][keys[1:] == keys[:-1]]), np.uint64(2**64 - 1))
        found = [e[(again[np.searchsorted(again, e >> _PLACE_BITS)] == e >> _PLACE_BITS) & (e & _SEVERAL != _SEVERAL)] for e in entries]
        return part.set_column(2, "entries", pa.array([pack(e, parts) for e in found], pa.binary()))
    return run, _INDEX


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 1024 classes of shingles, whether a set has an odd number of them.

    Two sets' sketches differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((mix(shingles) % np.uint64(SKETCH_WORDS * 64)).astype(np.int64), minlength=SKETCH_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets_of_block(parts: int, percent: int):
    """The sets of one block that share enough shingles to link at all."""
    def run(block: pa.Table) -> pa.Table:
        about = next(x for x in block["sets"] if x.is_valid)
        about = np.frombuffer(about.as_buffer(), np.int64).reshape(-1, 2)
        entries = distinct(np.concatenate([unpack(x, 1, 0) if part < 0 else unpack(x, parts, part)
                                           for x, part in zip(block["entries"], block["part"].to_pylist())]))
        place = (entries & _SEVERAL).astype(np.int64)
        keys = (entries >> _PLACE_BITS)[np.argsort(place, kind="stable")]
        counts = np.bincount(place, minlength=len(about))
        able = counts * 100 >= about[:, 1] * percent
        found = [keys[end - n:end] for end, n in zip(np.cumsum(counts)[able], counts[able])]
        return pa.table({"set_id": pa.array(about[able, 0]), "n": pa.array(about[able, 1]), "shared": pa.array(counts[able], pa.int64()),
                         "shingles": pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64())),
                         "sketch": pa.array([dict(zip(_WORDS, sketch(f).tolist())) for f in found], _SKETCH)})
    return run, f"set_id long, n long, shared long, shingles array<long>, sketch struct<{', '.join(f'{w}: long' for w in _WORDS)}>"


def signatures(shingles: np.ndarray, size: int, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set is indexed; two linked sets have one in common.

    ``shingles`` are the shared ones of a set of ``size``, in order;
    ``frequent`` has the frequent ones, in order, and a last entry above all.
    """
    overlap = -(-percent * size // 100)
    common = frequent[np.searchsorted(frequent[:-1], shingles)] == shingles
    singles = shingles[~common][:size - overlap + 1]
    common = shingles[common]
    if len(common) < overlap:
        return singles
    unshared = size * (100 - percent) // percent  # in both sets together, at most
    common = common[:unshared + 2 + size - overlap]
    return np.concatenate((singles, mix(common[:-1] * np.uint64(3) + mix(common[1:]))))


def _signatures(frequent: np.ndarray, percent: int):
    def run(batches):
        for batch in batches:
            found = [signatures(s.values.to_numpy().view(np.uint64), n.as_py(), frequent, percent).view(np.int64)
                     for s, n in zip(batch["shingles"], batch["n"])]
            yield pa.record_batch([batch["set_id"], batch["n"], batch["shared"], pa.array(found, pa.list_(pa.int64()))],
                                  names=["set_id", "n", "shared", "signatures"])
    return run, "set_id long, n long, shared long, signatures array<long>"


def _frequent(sets: DataFrame) -> np.ndarray:
    """Shingles in many sets; at most a million, as the limit rises with their total."""
    total = sets.agg(F.sum("shared")).first()[0] or 0
    found = (sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
             .where(F.col("count") > max(FREQUENT, total >> 20)).select("shingle").toArrow()["shingle"].to_numpy())
    return np.append(np.sort(found).view(np.uint64), np.uint64(2**64 - 1))


def _able(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with so many common shingles, and sizes of that sum, are linked."""
    return shared * (100 + percent) >= sizes * percent


def _could_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` could link, by what is known without their shingles.

    They share no more than the fewer shared shingles of both, and differ in at least
    as many as their sketches.
    """
    apart = reduce(add, [F.bit_count(F.col(f"sketch_a.{w}").bitwiseXOR(F.col(f"sketch_b.{w}"))) for w in _WORDS])
    most = F.least("shared_a", "shared_b", (F.col("shared_a") + F.col("shared_b") - apart) / 2)
    return _able(most, F.col("n_a") + F.col("n_b"), percent)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets that could link."""
    side = lambda name: sets.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "shared", "sketch")))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_could_link(percent)).select("a", "b")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets that reach the threshold."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"),
                                    F.col("shingles").alias(f"in_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_able(F.size(F.array_intersect("in_a", "in_b")), F.col("n_a") + F.col("n_b"), percent)).select("a", "b"))


def _open_pairs(keys: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs under one signature that could link and are in different components.

    Most pairs, also of texts that are half alike, are settled here, before their
    shingles are fetched and compared.
    """
    members = (keys.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    lists = (members.groupBy("signature")
             .agg(F.min("n").alias("least"), F.min("component").alias("one"), F.max("component").alias("other"))
             .where("one != other").select("signature", "least"))
    members = (members.join(lists, "signature")
               .where(_able(F.col("shared"), F.col("n") + F.greatest("least", F.col("n") * percent / 100), percent))
               .join(sets.select("set_id", "sketch"), "set_id"))
    side = lambda name: members.select("signature", *(F.col(c).alias(f"{c}_{name}")
                                                      for c in ("set_id", "component", "n", "shared", "sketch")))
    return (side("a").join(side("b"), "signature")
            .where((F.col("set_id_a") < F.col("set_id_b")) & (F.col("component_a") != F.col("component_b")) & _could_link(percent))
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())


def _set_components(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node``, ``component`` of every set that is linked with another one."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = written(texts.mapInArrow(*_packed_index(shingle_words, parts))
                   .groupBy("part").applyInArrow(*_shared(parts))
                   .groupBy("block").applyInArrow(*_sets_of_block(parts, percent)).dropDuplicates(["set_id"]))

    keys = written(sets.select("set_id", "n", "shared", "shingles").mapInArrow(*_signatures(_frequent(sets), percent))
                   .select("set_id", "n", "shared", F.explode("signatures").alias("signature")))
    leaders = (keys.groupBy("signature").agg(F.count("*").alias("members"),
                                             F.max(F.struct(F.col("shared") / F.col("n"), "set_id")).alias("leader"))
               .where("members > 1").select("signature", F.col("leader.set_id").alias("leader")))
    led = (keys.join(leaders, "signature").where("leader != set_id")
           .select(F.least("leader", "set_id").alias("a"), F.greatest("leader", "set_id").alias("b")).distinct())
    links = written(_links(_likely(led, sets, percent), sets, percent))
    groups = connected_components(links)
    more = written(_links(_open_pairs(keys, groups, sets, percent), sets, percent))
    return groups if more.isEmpty() else connected_components(links.union(more))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by chains of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of anything but white space, with A-Z in lower case. A document's
    set holds its distinct shingles; a shorter text is one shingle; a null or
    blank text has none and is linked with nothing. Two documents link when
    the sets' Jaccard similarity is at least ``percent`` / 100. Returns one row
    per input row, repeated rows included: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of the group (nulls ignored).
    """
    texts = docs.select("doc_id", "text")
    profiles = written(texts.mapInArrow(*_profiles(shingle_words)))
    groups = _set_components(texts, shingle_words, percent).withColumnRenamed("node", "set_id")
    classes = (profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("set_id", "component_id")
    return (profiles.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group.

    All columns of ``docs`` are kept as they are. Rows with equal id and text become
    one; different texts with that id all stay, so that none is lost. Rows without a
    ``doc_id`` can't be named as anyone's copy and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)
