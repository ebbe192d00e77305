"""Benchmark passages in training texts, also edited or paraphrased ones.

Three words in a row of a benchmark item are a seed. A document has it if it holds the three in
order, with at most two other words put in after each of the first two. However the edits are
spread, every copy that is similar enough keeps such a seed: to break all of them takes more edits
than the score allows. A bitmap of fixed size tells the scan which words may be seeds; a join then
finds the items they belong to. Where enough of an item's words stand around a seed, the document
is aligned with the item (Smith-Waterman over words), and the score tells how much of the item is
there. How many documents share a seed makes no difference. Words are letters and digits, so
changed punctuation is no edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved
from marquee.llm.words import ALPHANUMERIC, find_words, picked, slices, windows

SEED_WORDS = 3
#: Where the words of a seed stand in a document.
SPREADS = [(0, a, a + b) for a in (1, 2, 3) for b in (1, 2, 3)]
#: Shorter items are phrases that any text may hold.
LEAST_WORDS = 5
SIMILARITY = 0.8
#: Bits of the bitmap, as a power of two.
BITMAP = 26
#: Cost of a word changed, left out or put in, where a word kept counts 1.
EDIT = 0.25
PAIRS_AT_ONCE = 256


def _seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``words`` (32-bit hashes) and ``seeds`` of every item that is long enough."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            seeds, first = windows(words, SEED_WORDS)
            edges, of_text = words.firsts(), np.searchsorted(words.text[first], np.arange(batch.num_rows + 1))
            short = _short(words.hash)
            yield pa.record_batch(
                [
                    batch.column("item_id"),
                    pa.array([short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                    pa.array([np.unique(seeds[a:b]).view(np.int64) for a, b in zip(of_text[:-1], of_text[1:], strict=True)], pa.list_(pa.int64())),
                ],
                names=["item_id", "words", "seeds"],
            )

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return items.mapInArrow(cut, "item_id long, words binary, seeds array<long>").filter(F.octet_length("words") >= 4 * LEAST_WORDS)


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each word's hash; 0 and 1 are left for padding."""
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(2)


def _bitmap(items: DataFrame) -> np.ndarray:
    """Which of ``2**BITMAP`` classes of hashes hold a seed."""
    place = F.explode("seeds").alias("seed")
    cell = F.shiftrightunsigned("seed", 64 - BITMAP)
    cells = items.select(place).select(F.shiftright(cell, 6).alias("at"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - BITMAP}) & 63))").alias("bit"))
    bitmap = np.zeros(1 << (BITMAP - 6), dtype=np.int64)
    for row in cells.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect():
        bitmap[row.at] = row.bits
    return bitmap.view(np.uint64)


def _regions(docs: DataFrame, bitmap: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents around words that may be seeds, ``reach`` words each way.

    Seeds within the same ``2 * reach`` words share one, so that none grows with its document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            firsts, short = words.firsts(), _short(words.hash)
            hits = []
            for places in SPREADS:
                seeds, first = picked(words, places)
                cell = seeds >> np.uint64(64 - BITMAP)
                hit = np.flatnonzero(bitmap[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1))
                hits.append((seeds[hit], first[hit]))
            seeds, first = (np.concatenate(column) for column in zip(*hits, strict=True))
            order = np.argsort(first, kind="stable")
            seeds, first = seeds[order], first[order]
            text = words.text[first]
            part = (first - firsts[text]) // (2 * reach)
            apart = np.append(True, (text[1:] != text[:-1]) | (part[1:] != part[:-1]))[: len(first)]
            edges = np.append(np.flatnonzero(apart), len(first))
            rows: tuple[list, ...] = ([], [], [], [])
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                low, high = firsts[text[a]], firsts[text[a] + 1]
                start, end = max(low, first[a] - reach), min(high, first[b - 1] + reach)
                for column, value in zip(rows, (text[a], start - low, short[start:end].tobytes(), np.unique(seeds[a:b]).view(np.int64)), strict=True):
                    column.append(value)
            ids = batch.column("doc_id").take(pa.array(np.array(rows[0], dtype=np.int64)))
            columns = [ids, pa.array(np.array(rows[1], dtype=np.int64)), pa.array(rows[2], pa.binary()), pa.array(rows[3], pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "start", "region", "seeds"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(find, "doc_id long, start long, region binary, seeds array<long>")


def align(items: list[np.ndarray], regions: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment of each item with its region: score, and where it ends there.

    All pairs advance together, one word of the item at a time. Words put into the region are
    covered by a running maximum over the row."""
    item = np.ones((len(items), max(map(len, items))), dtype=np.uint32)
    region = np.zeros((len(items), max(map(len, regions))), dtype=np.uint32)
    for row, (a, b) in enumerate(zip(items, regions, strict=True)):
        item[row, : len(a)], region[row, : len(b)] = a, b
    cost = np.arange(region.shape[1] + 1, dtype=np.float32) * np.float32(EDIT)
    scores = np.zeros((len(items), region.shape[1] + 1), dtype=np.float32)
    best, end = np.zeros(len(items), dtype=np.float32), np.zeros(len(items), dtype=np.int64)
    for word in item.T:
        kept = scores[:, :-1] + np.where(region == word[:, None], np.float32(1), np.float32(-EDIT))
        scores = np.maximum(scores - np.float32(EDIT), 0)
        scores[:, 1:] = np.maximum(scores[:, 1:], kept)
        scores = np.maximum.accumulate(scores + cost, axis=1) - cost
        at = scores.argmax(axis=1)
        top = scores[np.arange(len(items)), at]
        better = top > best + 1e-4
        best[better], end[better] = top[better], at[better]
    return best, end


_FOUND = "doc_id long, item_id long, similarity double, first_word long, last_word long"


def _aligned(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs that are similar enough. Those that share too few words for it are not aligned."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            shared = [
                np.isin(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)).sum() * 4 >= similarity * len(a) - 1e-6
                for a, b in zip(whole.column("words").to_pylist(), whole.column("region").to_pylist(), strict=True)
            ]
            whole = whole.filter(pa.array(shared, pa.bool_()))
            for low in range(0, whole.num_rows, PAIRS_AT_ONCE):
                batch = whole.slice(low, PAIRS_AT_ONCE)
                items, regions = ([np.frombuffer(x, np.uint32) for x in batch.column(c).to_pylist()] for c in ("words", "region"))
                best, end = align(items, regions)
                _, back = align([x[::-1] for x in items], [x[::-1] for x in regions])
                start = batch.column("start").to_numpy()
                share = best.astype(np.float64) / [len(x) for x in items]
                found = pa.record_batch(
                    [
                        batch.column("doc_id"),
                        batch.column("item_id"),
                        pa.array(np.minimum(share, 1.0)),
                        pa.array(start + [len(x) for x in regions] - back),
                        pa.array(start + end - 1),
                    ],
                    names=[c.split()[0] for c in _FOUND.split(", ")],
                )
                yield found.filter(pa.array(share >= similarity - 1e-6))

    return pairs.select("doc_id", "item_id", "start", "region", "words").mapInArrow(score, _FOUND)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document (``doc_id``) and benchmark item (``item_id``) of which it holds a copy.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``similarity`` is
    the share of the item's words that are there in order, less a quarter for every edit, at the
    best place; ``first_word`` and ``last_word`` bound it in the document. Null texts count as
    empty. Items of fewer than five words can't be found."""
    items = saved(_seeds(benchmark), "benchmark-items")
    longest = items.agg(F.max(F.octet_length("words") / 4)).first()[0]
    if longest is None:
        return docs.sparkSession.createDataFrame([], _FOUND)
    regions = saved(_regions(docs, _bitmap(items), int(longest * (1 + (1 - similarity) / EDIT)) + 1), "regions")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    shared = regions.select("doc_id", "start", F.explode("seeds").alias("seed"))
    matches = shared.join(seeds, "seed").select("doc_id", "start", "item_id").distinct()
    pairs = regions.drop("seeds").join(matches, ["doc_id", "start"]).join(items.drop("seeds"), "item_id")
    found = _aligned(pairs, similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "last_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.last_word"
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item."""
    leaks = saved(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
