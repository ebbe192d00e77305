"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find.

1. One pass over the texts turns each document into its set of word shingles, a SuperMinHash
   signature of it and a digest of the whole set. Documents with equal sets form one class.
2. Bands of the signature put similar classes into common buckets. Within a bucket, pairs whose
   signatures come close to the threshold are grouped; only a spanning forest leaves the task.
3. Groups are joined with the texts again, and their links confirmed on the full shingle sets.
4. Confirmed links merge into components; the smallest document id stands for each.

Buckets and groups above ``BLOCK`` members are dealt in pairs of blocks over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.storage import saved
from marquee.llm.words import find_words, mix, slices, windows

#: Signature positions in a band, and the largest chance to miss a pair just at the threshold.
BAND_ROWS = 5
MISSED = 1e-5
#: Signature estimates may fall this far below the true similarity: over four deviations.
MARGIN = 0.16
#: Members of a bucket or group that one task compares with as many others.
BLOCK = 1024
PAIRS_AT_ONCE = 200_000

_RANK_BITS = 24
_EMPTY = np.uint32(0xFFFFFFFF)
_STEP = 0x9E3779B97F4A7C15


def n_bands(similarity: float) -> int:
    """Bands that miss a pair of this similarity with a chance below :data:`MISSED`."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_ROWS))


def superminhash(elements: np.ndarray, owner: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """SuperMinHash signatures (``n_sets`` x ``size``) of sets given as hashed elements.

    Each element visits the positions in an order of its own, with a rank that grows by one per
    visit, and a position keeps its lowest rank. Later visits can't lower a position that is
    taken, so a set leaves the loop when all its positions are: after one or two visits for
    long texts. Sets without elements keep the largest value everywhere."""
    signature = np.full(n_sets * size, _EMPTY, dtype=np.uint32)
    order = None
    for visit in range(size):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((visit + 1) * _STEP % 2**64))
        rank = (drawn & np.uint64((1 << _RANK_BITS) - 1)).astype(np.uint32) | np.uint32(visit << _RANK_BITS)
        pick = (((drawn >> np.uint64(32)) * np.uint64(size - visit)) >> np.uint64(32)).astype(np.int64) + visit
        if order is None:
            position = pick
        else:
            position = _swap(order, visit, pick)
        np.minimum.at(signature, owner * size + position, rank)
        unfinished = (signature.reshape(-1, size) == _EMPTY).any(axis=1)[owner]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (int(unfinished.sum()), 1))
            _swap(order, 0, pick[unfinished])
        else:
            order = order[unfinished]
        elements, owner = elements[unfinished], owner[unfinished]
    return signature.reshape(-1, size)


def _swap(order: np.ndarray, visit: int, pick: np.ndarray) -> np.ndarray:
    """One step of a shuffle in each row; returns the positions drawn."""
    rows = np.arange(len(order))
    drawn = order[rows, pick].astype(np.int64)
    order[rows, pick] = order[:, visit]
    order[:, visit] = drawn
    return drawn


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes, and index of the text, in this order.

    A text of fewer than ``size`` words has its whole sequence as one shingle, one without
    words none."""
    words = find_words(texts)
    shingles, first = windows(words, size)
    owner = words.text[first]
    counts, firsts = words.counts(), words.firsts()
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        whole = np.full(len(short), length, dtype=np.uint64)
        for k in range(length):
            whole = mix(whole + words.hash[firsts[short] + k])
        shingles, owner = np.append(shingles, whole), np.append(owner, short)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[fresh], owner[fresh]


def document_signatures(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """``doc_id``, ``n_shingles``, two digests of the whole set, and the signature."""
    bands = n_bands(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, owner = shingle_sets(batch.column("text"), shingle_words)
            n = batch.num_rows
            signature = superminhash(shingles, owner, n, bands * BAND_ROWS)
            digests = []
            for seed in (1, 2):
                sums = np.zeros(n, dtype=np.uint64)
                np.add.at(sums, owner, mix(shingles + np.uint64(seed)))
                digests.append(pa.array(sums.view(np.int64)))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(np.bincount(owner, minlength=n).astype(np.int64)),
                    *digests,
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_1", "set_2", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_1 long, set_2 long, signature binary"
    )


def _band_rows(classes: DataFrame) -> DataFrame:
    """A row for each class and band: the bucket, and the signature in one byte a position."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            signature = np.stack([np.frombuffer(x, np.uint32) for x in batch.column("signature").to_pylist()])
            short = pa.array([row.tobytes() for row in mix(signature.astype(np.uint64)).astype(np.uint8)], pa.binary())
            for band in range(signature.shape[1] // BAND_ROWS):
                bucket = np.full(len(ids), band + 1, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bucket = mix(bucket * np.uint64(_STEP) + signature[:, band * BAND_ROWS + k])
                yield pa.record_batch([pa.array(bucket.view(np.int64)), pa.array(ids), short], names=["bucket", "doc_id", "short"])

    return classes.select("doc_id", "signature").mapInArrow(cut, "bucket long, doc_id long, short binary")


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """``members`` of keys with two or more, dealt so that any two of a key meet in a task.

    A key above :data:`BLOCK` members is cut into blocks, and each pair of blocks is a unit;
    the rows of a unit lie together, sorted, in one partition."""
    sizes = members.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    partner = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        members.join(sizes, key)
        .withColumn("own", block)
        .select("*", partner.alias("other"))
        .withColumn("unit", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("n", "own", "other", key)
        .repartition("unit")
        .sortWithinPartitions("unit")
    )


def whole_units(batches: Iterator[pa.RecordBatch], least_rows: int = 4096) -> Iterator[pa.Table]:
    """Tables of complete units from batches sorted by ``unit``, many small units at once."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        unit = batch.column("unit").to_numpy()
        last = int(np.searchsorted(unit, unit[-1]))
        if last and sum(b.num_rows for b in kept) >= least_rows:
            yield pa.Table.from_batches([*kept[:-1], batch.slice(0, last)])
            kept = [batch.slice(last)]
    if kept:
        yield pa.Table.from_batches(kept)


def pairs_within(unit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with equal ``unit`` (sorted), some at a time."""
    end = np.searchsorted(unit, unit, side="right")
    partners = end - np.arange(len(unit)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    low = 0
    while low < len(unit):
        high = max(low + 1, int(np.searchsorted(total, total[low] + PAIRS_AT_ONCE, side="right")) - 1)
        left = np.repeat(np.arange(low, high), partners[low:high])
        right = left + 1 + np.arange(len(left)) - np.repeat(total[low:high] - total[low], partners[low:high])
        if len(left):
            yield left, right
        low = high


class Groups:
    """Union-find over the positions of an array, merged many links at a time."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


_LINKS = "a long, b long"


def _links(groups: Groups, ids: np.ndarray) -> pa.RecordBatch:
    inner = np.flatnonzero(groups.root != np.arange(len(ids)))
    return pa.record_batch([pa.array(ids[inner]), pa.array(ids[groups.root[inner]])], names=["a", "b"])


def _candidate_links(buckets: DataFrame, similarity: float) -> DataFrame:
    least = similarity - MARGIN

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            short = np.stack([np.frombuffer(x, np.uint8) for x in table.column("short").to_pylist()])
            groups = Groups(len(short))
            for left, right in pairs_within(table.column("unit").to_numpy()):
                apart = groups.root[left] != groups.root[right]
                left, right = left[apart], right[apart]
                close = (short[left] == short[right]).mean(axis=1) >= least
                groups.merge(left[close], right[close])
            yield _links(groups, table.column("doc_id").to_numpy())

    return buckets.mapInArrow(group, _LINKS)


def _confirmed_links(members: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    percent = round(similarity * 100)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches, least_rows=256):
            sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
            size = np.array([len(x) for x in sets])
            first = np.concatenate([[0], np.cumsum(size)])
            _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            # A set's shingles, numbered, with its position above them: sorted over the whole array.
            keys = (np.repeat(np.arange(len(sets)), size) << 32) + numbers
            groups = Groups(len(sets))
            for left, right in pairs_within(table.column("unit").to_numpy()):
                near = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
                left, right = left[near], right[near]
                at = 0
                while at < len(left):
                    apart = groups.root[left[at:]] != groups.root[right[at:]]
                    left, right, at = left[at:][apart], right[at:][apart], 0
                    if not len(left):
                        break
                    n = max(1, int(np.searchsorted(np.cumsum(size[left]), 1_000_000)))
                    a, b = left[:n], right[:n]
                    ends = np.cumsum(size[a])
                    inner = np.arange(ends[-1]) - np.repeat(ends - size[a], size[a])
                    wanted = numbers[np.repeat(first[a], size[a]) + inner] + (np.repeat(b, size[a]) << 32)
                    found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
                    common = np.add.reduceat(found.astype(np.int64), ends - size[a])
                    linked = 100 * common >= percent * (size[a] + size[b] - common)
                    groups.merge(a[linked], b[linked])
                    at = n
            yield _links(groups, table.column("doc_id").to_numpy())

    return members.mapInArrow(confirm, _LINKS)


def _with_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, owner = shingle_sets(batch.column("text"), shingle_words)
            cut = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("cluster"),
                    pa.array([shingles[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                ],
                names=["doc_id", "cluster", "shingles"],
            )

    return docs.select("doc_id", "cluster", "text").mapInArrow(sets, "doc_id long, cluster long, shingles binary")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents are linked when
    their shingle sets share at least ``similarity`` (in whole percent) of their union, and
    ``component_id`` is the smallest id reachable over links. Empty or null texts have no
    shingles and are linked with nothing. Rows that repeat a ``doc_id`` with the same text are
    one document. A row without ``doc_id`` takes part in no link: it is kept, with a null
    component."""
    signed = saved(document_signatures(docs, shingle_words, similarity), "signatures")
    whole = ["n_shingles", "set_1", "set_2"]
    classes = saved(
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*whole)
        .agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id")),
        "classes",
    )
    near = connected_components(_candidate_links(_in_blocks(_band_rows(classes), "bucket"), similarity), "candidates")
    near = saved(near.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(near, "doc_id")
    links = _confirmed_links(_in_blocks(_with_sets(texts, shingle_words), "cluster"), shingle_words, similarity)
    merged = connected_components(links, "links")
    named = classes.select(*whole, F.col("doc_id").alias("node")).join(merged, "node", "left")
    named = named.select(*whole, F.coalesce("component", "node").alias("component"))
    return signed.join(named, whole, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    judged = near_duplicates(docs, shingle_words, similarity)
    dropped = saved(judged.filter("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
