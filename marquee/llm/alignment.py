"""How the tokens of two tokenizers match over the same texts.

Both split a text's bytes; where a token of each ends at the same byte, a group of matching tokens
ends. The two sorted lists of ends are merged in pieces of equal work: a binary search along each
diagonal of the merge finds where a piece starts in either list, so no piece needs another one. A
group that runs over a border is put together again from the numbers of ends before each piece.

``A`` is a byte-level BPE in a JSON file, ``B`` a sentence-piece model that puts a space before the
text; ``A`` gets the same space.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frequency_joins import BROADCAST_KEYS, join_counted
from marquee.llm.storage import saved
from marquee.llm.words import slices

#: Token ends merged at once, and token pairs written out at once.
PIECE = 1 << 16
PAIRS_AT_ONCE = 1 << 22

#: Between two words: before a single space that a letter or sign of the usual alphabets follows.
WORD_START = re.compile(r"(?<=[^ ])(?= [!-~À-ɏЀ-ӿ])")
PLAIN_WORD = re.compile(r" [!-~À-ɏЀ-ӿ](?:.*[^ ])?$", re.DOTALL)
#: Characters of words that are encoded at once.
RUN = 1 << 15

ROW_SCHEMA = (
    "doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<bigint>, links array<bigint>"
)


class Tokenizers:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        if self.a.normalizer or not isinstance(self.a.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel):
            raise ValueError(f"{path_a} is not a plain byte-level tokenizer")
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        # The byte-level alphabet: printable bytes stand for themselves, the others for letters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        entries = {k: entry for entry, k in self.a.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = [self._entry_bytes(entries.get(k, ""), letters) for k in range(max(entries) + 1)]
        self.bytes_b = [self._piece_bytes(self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        if any(b" " in token.lstrip(b" ") for token in self.bytes_b):
            raise ValueError(f"{path_b} has tokens that reach over words")
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        # Every token as it is written within a list, at the end of A's list, of B's list, and of all.
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        self.written = [f"{k}{sep}" for n, seps in ((n_a, ",|"), (n_b, (",", ";", ""))) for sep in seps for k in range(n)]

    @staticmethod
    def _entry_bytes(entry: str, letters: dict[str, int]) -> bytes:
        return bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A's ids of all texts in a row, their number for each text, and the same for B.

        A text that either of them doesn't give back has none. No token reaches over a space between two
        words, so each word is encoded once, however often it occurs."""
        words = [WORD_START.split(" " + text) if text else [] for text in texts]
        known: dict[str, int] = {}
        places = np.array([known.setdefault(word, len(known)) for text in words for word in text], dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        encode_a = lambda parts: [found.ids for found in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        encode_b = lambda parts: self.b.encode([part[1:] for part in parts], num_threads=1)
        runs = _runs(list(known))
        found_a = _by_word(runs, encode_a, self.bytes_a, self.sizes_a)
        found_b = _by_word(runs, encode_b, self.bytes_b, self.sizes_b)
        broken = np.bincount(text, weights=((found_a[2] < 0) | (found_b[2] < 0))[places], minlength=len(texts)) > 0
        out = []
        for ids, starts, sizes in (found_a, found_b):
            taken = np.where(broken[text], 0, sizes[places])
            before = np.cumsum(taken) - taken
            out.append(ids[np.repeat(starts[places] - before, taken) + np.arange(taken.sum())])
            out.append(np.bincount(text, weights=taken, minlength=len(texts)).astype(np.int64))
        return tuple(out)


def _runs(words: list[str]) -> list[list[tuple[int, str]]]:
    """The numbered ``words`` in runs of some length that can be encoded at once.

    Words with blanks at the end or several at the start could join their neighbours, and stand alone."""
    runs, run, length = [], [], 0
    for k, word in enumerate(words):
        if not PLAIN_WORD.match(word):
            runs.append([(k, word)])
            continue
        run.append((k, word))
        length += len(word)
        if length > RUN:
            runs.append(run)
            run, length = [], 0
    return [*runs, run] if run else runs


def _by_word(runs: list, encode: Callable, tokens: list[bytes], token_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words of ``runs``, the first one and the number of each word's (-1 if they don't give it back)."""
    n_words = sum(map(len, runs))
    ids, starts, sizes = [], np.zeros(n_words, dtype=np.int64), np.full(n_words, -1)
    done = 0
    while runs:
        again = []
        parts = ["".join([word for _, word in run]) for run in runs]
        for run, part, found in zip(runs, parts, encode(parts)):
            if b"".join(map(tokens.__getitem__, found)) != part.encode():
                again += [[word] for word in run] if len(run) > 1 else []
                continue
            ids.append(np.array(found, dtype=np.int64))
            word_ends = np.cumsum([len(word.encode()) for _, word in run])
            ends = np.searchsorted(np.cumsum(token_sizes[ids[-1]]), word_ends, side="right")
            places = [k for k, _ in run]
            sizes[places] = np.diff(ends, prepend=0)
            starts[places] = done + ends - sizes[places]
            done += len(found)
        runs = again
    return np.concatenate([np.zeros(0, dtype=np.int64), *ids]), starts, sizes


@lru_cache(maxsize=2)
def load_tokenizers(path_a: str, path_b: str) -> Tokenizers:
    return Tokenizers(path_a, path_b)


def piece_starts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every piece of ``size`` merged elements starts in the sorted ``a`` and ``b``, and both
    lengths at the end. Of equal elements, ``a``'s comes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        goes_on = np.zeros(len(diagonal), dtype=bool)
        goes_on[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(goes_on, middle + 1, low), np.where(open_ & ~goes_on, middle, high)
    return low, diagonal - low


def matching_groups(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each element of the strictly rising ``a`` and ``b``; a group ends where both have an end."""
    group_a, group_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    from_a, from_b = piece_starts(a, b, size)
    before = 0
    for a0, a1, b0, b1 in zip(from_a[:-1], from_a[1:], from_b[:-1], from_b[1:]):
        # An end of both can be cut in two: A's in the last piece, B's in this one.
        cut = a0 > 0 and b0 < b1 and a[a0 - 1] == b[b0]
        merged = np.sort(np.concatenate([a[a0 - cut : a1], b[b0:b1]]), kind="stable")
        common = merged[1:][merged[1:] == merged[:-1]]
        group_a[a0:a1] = before + np.searchsorted(common, a[a0:a1])
        group_b[b0:b1] = before + np.searchsorted(common, b[b0:b1])
        before += len(common)
    return group_a, group_b


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def linked_pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc: np.ndarray, n_a: int, n_b: int):
    """Distinct ``(doc * n_a + a) * n_b + b`` of all tokens that share a group, and how often each occurs.

    Equal tokens of a group count together, so a long group costs its distinct tokens, not all pairs."""
    in_a, times_a = np.unique(group_a * n_a + a, return_counts=True)
    in_b, times_b = np.unique(group_b * n_b + b, return_counts=True)
    first_b = np.searchsorted(in_b // n_b, np.arange(len(doc) + 1))
    group = in_a // n_a
    partners = np.diff(first_b)[group]
    total = np.append(0, np.cumsum(partners))
    keys, times = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    low = 0
    while low < len(in_a):
        high = max(low + 1, int(np.searchsorted(total, total[low] + PAIRS_AT_ONCE, side="right")) - 1)
        left = np.repeat(np.arange(low, high), partners[low:high])
        right = np.arange(total[low], total[high]) - total[left] + first_b[group[left]]
        pair = (doc[group[left]] * n_a + in_a[left] % n_a) * n_b + in_b[right] % n_b
        found = _summed(pair, times_a[left] * times_b[right])
        keys.append(found[0])
        times.append(found[1])
        low = high
    return _summed(np.concatenate(keys), np.concatenate(times))


def _aligned(batch: pa.RecordBatch, both: Tokenizers, digest: bool, schema: pa.Schema) -> pa.RecordBatch:
    a, count_a, b, count_b = both.encode([text or "" for text in batch.column("text").to_pylist()])
    n_a, n_b = len(both.bytes_a), len(both.bytes_b)
    # Both have the same bytes, text after text, so the ends of all texts form two lists.
    group_a, group_b = matching_groups(np.cumsum(both.sizes_a[a]), np.cumsum(both.sizes_b[b]))
    n_groups = int(group_a[-1]) + 1 if len(a) else 0
    size_a, size_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    rows = np.arange(batch.num_rows)
    doc = np.repeat(rows, count_a)[np.cumsum(size_a) - 1] if n_groups else np.zeros(0, dtype=np.int64)
    per_doc = lambda values: np.bincount(doc, weights=values, minlength=len(rows)).astype(np.int64)

    # Tokens in writing order: group by group, A before B; each with the sign that follows it.
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    ends_text = np.zeros(len(b), dtype=bool)
    ends_text[np.cumsum(count_b)[count_b > 0] - 1] = True
    written = np.concatenate([a + n_a * last_a, 2 * n_a + b + n_b * last_b + n_b * ends_text])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    pieces = written[order].tolist()
    groups, low = [], 0
    for high in np.cumsum(count_a + count_b).tolist():
        text = "".join(map(both.written.__getitem__, pieces[low:high]))
        groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
        low = high

    keys, times = linked_pairs(a, b, group_a, group_b, doc, n_a, n_b)
    offsets = np.searchsorted(keys // (n_a * n_b), np.arange(len(rows) + 1)).astype(np.int32)
    nested = lambda values: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))
    columns = [batch.column("doc_id"), count_a, count_b, per_doc(np.ones(n_groups)), per_doc(size_a * size_b), groups]
    columns = [*columns, nested(keys % (n_a * n_b)), nested(times)]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(arrays, schema)], schema=schema)


def token_groups(docs: DataFrame, path_a: str, path_b: str, digest: bool = False) -> DataFrame:
    """The matching tokens of every text of ``docs``.

    Returns ``doc_id``, the numbers of tokens and groups, ``n_links`` (pairs of an A and a B token in one
    group), ``groups`` as text, like ``a1,a2|b1;a3|b2`` in ids (its SHA-256 if ``digest``), and ``pairs``
    with ``links``: each distinct pair, as A's id times B's vocabulary plus B's id, and its number of links.

    Null and empty texts have no tokens, nor have texts that either tokenizer changes (by folding letters,
    for instance). Repeated rows stay; columns besides ``doc_id`` and ``text`` are ignored."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = ROW_SCHEMA.format(id_type=docs.schema["doc_id"].dataType.simpleString())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _aligned(batch, load_tokenizers(path_a, path_b), digest, arrow_schema)

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def link_strengths(docs: DataFrame, path_a: str, path_b: str, digest: bool = False, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """:func:`token_groups` with what the whole corpus says of its links, instead of the pairs.

    A pair counts in how many texts it is linked. ``count_sum`` adds this up over a text's links;
    ``n_best`` are the links to a token of B that is linked with A's token in the most texts."""
    found = saved(token_groups(docs, path_a, path_b, digest).withColumn("row", F.monotonically_increasing_id()), "token-groups")
    vocabulary = load_tokenizers(path_a, path_b).b.get_piece_size()
    texts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    texts = saved(texts.withColumn("a", F.expr(f"pair div {vocabulary}")), "pair-counts")
    most = texts.groupBy("a").agg(F.max("texts").alias("most"))
    strengths = saved(texts.join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best")), "pair-strengths")

    links = found.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.links").alias("times")
    )
    sums = join_counted(links, strengths, "pair", "texts", broadcast_keys).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("texts")).alias("count_sum"),
    )
    return found.drop("pairs", "links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
