"""A maximum-entropy language model over hashed context features, trained and applied by Spark.

Every word has a place in a tree of classes, given by its hash: sixteen classes, sixteen parts of each,
and so on, deeper the more distinct words there are. A word's probability is that of each step
on its way, times its share in the last class. A step follows from how often each of the sixteen parts
was taken at all, after the word before, after the one before that (a skip), and after both; the
logarithms of these counts are the features. Words are hashed as they are, so any word counts as a
context, and no list of words limits the model.

Spark adds up the counts of all training texts. The features' weights are trained by gradient steps in
every task over its texts, and averaged. They depend on how often a context was seen; a text's own words
are left out of the counts while it trains them. A word that no training text has stands outside the
tree: it is as likely as a word seen never among all single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved
from marquee.llm.words import Words, find_words, mix, slices

PARTS, BITS = 16, 4
ALL_PARTS = np.ones(PARTS, dtype=np.float32)
#: Distinct words for each of the last classes, and the most levels of the tree (a million last classes).
SHARING, DEEPEST = 16, 5
#: Rows of counts for each kind of context: four per distinct word, within the memory of a task. Contexts
#: beyond that share rows by their hash.
LEAST_ROWS, MOST_ROWS = 1 << 12, 1 << 17
CONTEXTS = 3
SMOOTHING = 1.0
#: Weights by how often a context was seen, in powers of two.
SEEN = 24
RATE, START = 0.3, 0.5
#: Tokens of one gradient step; their features fit the processor's cache.
TOKENS_AT_ONCE = 1 << 13
#: The most frequent words, whose counts every task has; the others' are joined.
FREQUENT = 1 << 16
END_HASH = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Model:
    """``hashes`` and ``counts`` of the frequent words, ``last`` (tokens and distinct words of each last
    class), ``usual`` (log share of each part by level), ``after`` (log counts by context,
    less that of the context's most frequent part, ``most``, so that no sum of them is large),
    ``seen`` (how often each context was, in powers of two, with and without one of these times) and
    ``weights``."""

    hashes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    last: np.ndarray
    usual: list[np.ndarray]
    after: np.ndarray | None = None
    most: np.ndarray | None = None
    seen: np.ndarray | None = None
    weights: np.ndarray | None = None

    @property
    def depth(self) -> int:
        return len(self.usual)

    @property
    def rows(self) -> int:
        return int(np.clip(4 << int(self.n_words).bit_length(), LEAST_ROWS, MOST_ROWS))


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of all tokens: the words of each text and then its end."""
    end = words.firsts()[1:] + np.arange(words.n_texts)
    hashes = np.full(len(words.hash) + words.n_texts, END_HASH)
    text = np.empty(len(hashes), dtype=np.int64)
    place = np.arange(len(words.hash)) + words.text
    hashes[place], text[place], text[end] = words.hash, words.text, np.arange(words.n_texts)
    return hashes, text


def contexts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A hash of the word before each token, of the one before that, and of both; before a text stand ends."""
    before = np.append(END_HASH, hashes[:-1])
    skipped = np.append([END_HASH, END_HASH], hashes[:-2])[: len(hashes)]
    skipped[np.append(True, text[1:] != text[:-1])] = END_HASH
    return np.stack([mix(before + np.uint64(1)), mix(skipped + np.uint64(2)), mix(before * np.uint64(3) + skipped)])


def steps(hashes: np.ndarray, known: np.ndarray, depth: int, rows: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each level: the node where every token stands, the part it takes, and the rows of its contexts."""
    for level in range(depth):
        node = (hashes >> np.uint64(64 - BITS * level)).astype(np.int64) if level else np.zeros(len(hashes), dtype=np.int64)
        part = (hashes >> np.uint64(64 - BITS * (level + 1))).astype(np.int64) % PARTS
        salt = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        found = ((known ^ ((node.astype(np.uint64) + np.uint64(1)) * salt)) * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(40)
        # The number of rows is a power of two.
        yield level, node, part, (found & np.uint64(rows - 1)).astype(np.int64) + rows * np.arange(CONTEXTS)[:, None]


def word_counts(texts: DataFrame) -> DataFrame:
    """Every distinct token of the training texts (``word``, a hash) and its number ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, n = np.unique(tokens(find_words(batch.column("text")))[0], return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], names=["word", "n"])

    return saved(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def tree(counted: DataFrame) -> Model:
    """The model without contexts: the classes' shares of all tokens."""
    n_words, n_tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, counts = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(hashes)
    depth = 2
    while PARTS**depth * SHARING < n_words and depth < DEEPEST:
        depth += 1
    node = F.shiftrightunsigned("word", 64 - BITS * depth).alias("node")
    sums = counted.groupBy(node).agg((F.sum("n") + F.count("*")).alias("n")).toArrow()
    last = np.full(PARTS**depth, 1e-3)
    last[sums.column("node").to_numpy()] += sums.column("n").to_numpy()
    levels = [last.reshape(PARTS**level, PARTS, -1).sum(axis=2) for level in range(depth)]
    usual = [np.log(n / n.sum(axis=1, keepdims=True)).astype(np.float32) for n in levels]
    return Model(hashes[order], counts[order], n_tokens, n_words, last, usual)


def with_contexts(texts: DataFrame, model: Model) -> Model:
    """Count for every context how often each part was taken after it."""
    depth, rows, width = model.depth, model.rows, 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * rows * PARTS, dtype=np.int64)
        for batch in slices(batches, "text"):
            hashes, text = tokens(find_words(batch.column("text")))
            taken = [(found * PARTS + part).ravel() for _, _, part, found in steps(hashes, contexts(hashes, text), depth, rows)]
            total += np.bincount(np.concatenate(taken), minlength=len(total))
        if total.any():
            pieces = [piece.astype(np.int32).tobytes() for piece in total.reshape(-1, width)]
            yield pa.record_batch([pa.array(np.arange(len(pieces))), pa.array(pieces, pa.binary())], names=["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
                sums.setdefault(piece, np.zeros(width))[:] += np.frombuffer(counts, np.int32)
        for piece, counts in sums.items():
            logs = np.log(counts + SMOOTHING).astype(np.float32).tobytes()
            yield pa.record_batch([pa.array([piece]), pa.array([logs], pa.binary())], names=["piece", "counts"])

    schema = "piece long, counts binary"
    added = texts.mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).toArrow()
    after = np.full((CONTEXTS * rows * PARTS // width, width), np.log(SMOOTHING), dtype=np.float32)
    for piece, counts in zip(added.column("piece").to_pylist(), added.column("counts").to_pylist()):
        after[piece] = np.frombuffer(counts, np.float32)
    after = after.reshape(-1, PARTS)
    most = after.max(axis=1)
    times = np.exp(after).sum(axis=1) - PARTS * SMOOTHING
    seen = np.stack([np.minimum(np.log2(np.maximum(times - own, 0) + 1.5), SEEN - 1).astype(np.uint8) for own in (0, 1)])
    return replace(model, after=after - most[:, None], most=most, seen=seen, weights=np.full((depth, CONTEXTS, SEEN), START, dtype=np.float32))


def trained(texts: DataFrame, model: Model) -> Model:
    """Find the weights of the contexts: each task takes gradient steps over its texts, Spark the mean."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, n = model.weights.copy(), np.full(model.weights.shape, 1e-8), 0
        for batch in slices(batches, "text"):
            all_hashes, text = tokens(find_words(batch.column("text")))
            all_known = contexts(all_hashes, text)
            for low in range(0, len(all_hashes), TOKENS_AT_ONCE):
                hashes, known = all_hashes[low : low + TOKENS_AT_ONCE], all_known[:, low : low + TOKENS_AT_ONCE]
                every = np.arange(len(hashes))
                slope = np.zeros(weights.shape)
                for level, node, part, found in steps(hashes, known, model.depth, model.rows):
                    scores, features = model.usual[level].take(node, axis=0), []
                    for kind, rows in enumerate(found):
                        logs, bucket = model.after.take(rows, axis=0), model.seen[1].take(rows)
                        # Without the token itself, which is one of those counted.
                        most = model.most.take(rows)
                        logs[every, part] = np.log(np.maximum(np.exp(logs[every, part] + most) - 1, SMOOTHING)) - most
                        scores += weights[level, kind].take(bucket)[:, None] * logs
                        features.append((logs, bucket))
                    shares = np.exp(scores, out=scores)
                    shares /= (shares @ ALL_PARTS)[:, None]
                    for kind, (logs, bucket) in enumerate(features):
                        error = logs[every, part] - np.einsum("np,np->n", shares, logs)
                        slope[level, kind] = np.bincount(bucket, error, SEEN) / len(hashes)
                squares += slope**2
                weights += (RATE * slope / np.sqrt(squares)).astype(np.float32)
                n += len(hashes)
        if n:
            columns = [pa.array(np.arange(weights.size)), pa.array(weights.ravel().astype(np.float64) * n), pa.array(np.full(weights.size, n))]
            yield pa.record_batch(columns, names=["weight", "total", "n"])

    found = texts.mapInArrow(learn, "weight long, total double, n long")
    means = found.groupBy("weight").agg((F.sum("total") / F.sum("n")).alias("mean")).toArrow()
    weights = model.weights.copy().ravel()
    weights[means.column("weight").to_numpy()] = means.column("mean").to_numpy()
    return replace(model, weights=weights.reshape(model.weights.shape))


def log_steps(hashes: np.ndarray, known: np.ndarray, model: Model) -> np.ndarray:
    """The log probability of every token's last class after its contexts."""
    out = np.zeros(len(hashes))
    for low in range(0, len(hashes), TOKENS_AT_ONCE):
        chosen = slice(low, low + TOKENS_AT_ONCE)
        every = np.arange(len(hashes[chosen]))
        for level, node, part, found in steps(hashes[chosen], known[:, chosen], model.depth, model.rows):
            scores = model.usual[level].take(node, axis=0)
            for kind, rows in enumerate(found):
                logs = model.after.take(rows, axis=0)
                logs *= model.weights[level, kind].take(model.seen[0].take(rows))[:, None]
                scores += logs
            out[chosen] += scores[every, part]
            out[chosen] -= np.log(np.exp(scores, out=scores) @ ALL_PARTS)
    return out


_SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent double, model double, "
    "words array<long>, times array<long>, steps array<double>"
)


def _scored(docs: DataFrame, model: Model) -> DataFrame:
    """What each text's score takes from the model, and its rare words with how often they stand."""
    log_last = np.log10(model.last)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            hashes, text = tokens(find_words(batch.column("text")))
            chance = log_steps(hashes, contexts(hashes, text), model) / np.log(10)
            chance -= log_last[(hashes >> np.uint64(64 - BITS * model.depth)).astype(np.int64)]
            at = np.minimum(np.searchsorted(model.hashes, hashes), max(len(model.hashes) - 1, 0))
            frequent = model.hashes[at] == hashes if len(model.hashes) else np.zeros(len(hashes), dtype=bool)
            weight = np.where(frequent, np.log10(model.counts[at] + 1.0), 0) if len(model.hashes) else np.zeros(len(hashes))
            rare = np.flatnonzero(~frequent)
            order = rare[np.lexsort((hashes[rare], text[rare]))]
            fresh = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1]))[: len(order)]
            first = np.flatnonzero(fresh)
            cuts = pa.array(np.searchsorted(text[order[first]], np.arange(n + 1)).astype(np.int32))
            columns = [
                *(batch.column(c) for c in ("row", "doc_id", "held_out")),
                pa.array(np.bincount(text, minlength=n)),
                pa.array(np.bincount(text[frequent], minlength=n)),
                pa.array(np.bincount(text, weight, n)),
                pa.array(np.bincount(text, np.where(frequent, chance, 0), n)),
                pa.ListArray.from_arrays(cuts, pa.array(hashes[order[first]].view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.append(first, len(order))))),
                pa.ListArray.from_arrays(cuts, pa.array(np.add.reduceat(chance[order], first) if len(first) else np.zeros(0))),
            ]
            yield pa.record_batch(columns, names=[c.split()[0] for c in _SCORED.split(", ")])

    return docs.mapInArrow(score, _SCORED)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text in ``docs`` under a model of those not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty, and a null ``held_out`` as
    false. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` (from single words with one
    added to every count) and ``score`` (the model's)."""
    held_out = F.coalesce(held_out, F.lit(False))
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out")
    )
    texts = docs.filter("not held_out").select("text")
    counted = word_counts(texts)
    model = trained(texts, with_contexts(texts, tree(counted)))
    scored = saved(_scored(docs, model), "scored")

    # Frequent words are counted already, so no word meets in one task with very many rows.
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times", "steps")).alias("w"))
    rare = rare.select("row", F.col("w.words").alias("word"), "w.times", "w.steps")
    sums = rare.join(counted, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare"), F.sum("times").alias("n_rare"), F.sum("steps").alias("rare_steps")
    )
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    known = F.col("frequent") + F.coalesce("rare", F.lit(0.0))
    unseen = float(np.log10(model.n_tokens + model.n_words + 1))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * unseen).alias("base_score"),
        (known + F.col("model") + F.coalesce("rare_steps", F.lit(0.0)) - (F.col("n_tokens") - n_known) * unseen).alias("score"),
    )
