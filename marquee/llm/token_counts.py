"""Token counts of a byte-level BPE tokenizer, from two machines compiled out of its file.

The *splitter* is a deterministic transducer over kinds of characters. It finds the pieces into
which the tokenizer cuts a text before merging. Texts are cut into chunks; each chunk is
reduced to a map from entry state to exit state, the maps are composed by a parallel prefix
scan, and then all chunks run at once from their true entry states.

The *merger* is an automaton over all tokens. Reading a piece byte by byte, it knows the tokens
that end at each byte. Exactly one of them can close the tokenization up to there: the one that
stands unmerged behind the last token before it. Each step adds one emitted token to the count
at that earlier byte, so the count of a piece is known when its last byte is read.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import EXACT_CODES, slices, span_hashes, text_bytes

CHUNK = 512
#: Text handled at once: every byte takes some 50 bytes of memory meanwhile.
SLICE_BYTES = 2 << 20
#: Distinct pieces whose counts a task remembers.
REMEMBERED = 2_000_000

# Kinds of characters. The letters of English contractions ('s 't 'm 'd, 're 've, 'll) stand apart.
LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, STMD, R, V, L, E = range(11)
KINDS = 11
_LETTERS = (LETTER, STMD, R, V, L, E)
#: Other blanks than the space, beyond those that Unicode counts as separators.
_CONTROL_BLANKS = "\t\n\x0b\x0c\r\x85"

#: What a step says: a piece starts at this character; one starts at the character before it.
HERE, BEFORE = 1, 2


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output for each state and kind; kinds from ``KINDS`` on start a text.

    A piece is a contraction, or a run of letters, of numbers or of other signs with at most one
    space before it, or a run of blanks without the last one if a piece follows."""
    states = ["start", "letters", "numbers", "others", "quote", "'r", "'v", "'l", "space", "blank", "..space", "..blank"]
    number = {name: k for k, name in enumerate(states)}
    runs = {NUMBER: "numbers", OTHER: "others", QUOTE: "others", SPACE: "space", BLANK: "blank"} | dict.fromkeys(_LETTERS, "letters")
    fresh = runs | {QUOTE: "quote"}

    def step(state: str, kind: int) -> tuple[str, int]:
        blank = kind in (SPACE, BLANK)
        if state in ("letters", "numbers", "others"):
            return (state, 0) if runs[kind] == state and not (kind == QUOTE and state != "others") else (fresh[kind], HERE)
        if state == "quote":
            if kind in (STMD, R, V, L):
                return {STMD: "start", R: "'r", V: "'v", L: "'l"}[kind], 0
            return ("others", 0) if kind in (OTHER, QUOTE) else (fresh[kind], HERE)
        if state in ("'r", "'v", "'l"):
            if kind == (L if state == "'l" else E):
                return "start", 0
            return ("letters", BEFORE) if kind in _LETTERS else (fresh[kind], HERE | BEFORE)
        if state == "start":
            return fresh[kind], HERE
        if blank:
            return ("..space" if kind == SPACE else "..blank"), 0
        long = BEFORE if state.startswith("..") else 0
        return (runs[kind], long) if state.endswith("space") else (fresh[kind], HERE | long)

    following = np.zeros((len(states), 2 * KINDS), dtype=np.uint8)
    output = np.zeros((len(states), 2 * KINDS), dtype=np.uint8)
    for state in states:
        for kind in range(KINDS):
            name, said = step(state, kind)
            following[number[state], kind], output[number[state], kind] = number[name], said
            unfinished = BEFORE if state in ("'r", "'v", "'l") else 0
            following[number[state], KINDS + kind], output[number[state], KINDS + kind] = number[fresh[kind]], HERE | unfinished
    return following, output


def transduce(symbols: np.ndarray, following: np.ndarray, output: np.ndarray) -> np.ndarray:
    """The output at each symbol, from state 0, with chunks of the input worked through at once."""
    n = len(symbols)
    chunks = -(-n // CHUNK)
    grid = np.zeros(chunks * CHUNK, dtype=np.uint8)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    n_states, width = following.shape
    step = following.ravel().astype(np.int16)
    maps = np.tile(np.arange(n_states, dtype=np.int16), (chunks, 1))
    for row in grid:
        maps = step[maps * width + row[:, None]]
    # Prefix scan: after each round, a map reaches over twice as many chunks.
    reach = 1
    while reach < chunks:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    state = np.append(np.int16(0), maps[:-1, 0])
    said = np.empty_like(grid)
    emit = output.ravel()
    for at, row in enumerate(grid):
        cell = state * width + row
        said[at] = emit[cell]
        state = step[cell]
    return said.T.ravel()[:n]


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LNZ":
            kinds[code] = {"L": LETTER, "N": NUMBER, "Z": BLANK}[major]
    for signs, kind in ((_CONTROL_BLANKS, BLANK), (" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in signs]] = kind
    return kinds


class Merger:
    """Counts the tokens of pieces by running all of them through the token automaton at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        ids = {token: k for k, token in enumerate(vocabulary)}
        tokens = [bytes(letters[c] for c in token) for token in ids]
        self.size = np.array([len(t) for t in tokens])
        self.rank = np.full(len(tokens), -1)
        self.left = np.arange(len(tokens))
        self.right = np.arange(len(tokens))
        pairs = {}
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[a + b]
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, ids[a], ids[b]
            pairs[ids[a] << 20 | ids[b]] = rank
        self.pairs = np.array(sorted(pairs))
        self.pair_rank = np.array([pairs[p] for p in self.pairs.tolist()])
        self._compile(tokens)

    def _compile(self, tokens: list[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        token_at = {}
        for number, token in enumerate(tokens):
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            token_at[node] = number
        self.step = np.zeros((len(children), 256), dtype=np.int32)
        #: The longest token that ends where a node ends, and the next shorter one for a token.
        self.longest = np.full(len(children), -1)
        self.shorter = np.full(len(tokens), -1)
        back = np.zeros(len(children), dtype=np.int64)
        level = [0]
        while level:
            below = []
            for node in level:
                if node:
                    self.step[node] = self.step[back[node]]
                    token, rest = token_at.get(node), self.longest[back[node]]
                    self.longest[node] = rest if token is None else token
                    if token is not None:
                        self.shorter[token] = rest
                for byte, child in children[node].items():
                    back[child] = self.step[back[node], byte] if node else 0
                    below.append(child)
                for byte, child in children[node].items():
                    self.step[node, byte] = child
            level = below

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token ``b`` can follow token ``a``: no merge joins them across the border.

        Merges are undone from the last to the first, on whichever side it was. A merge of the
        two parts that then touch must not come before the one just undone."""
        apart = np.ones(len(a), dtype=bool)
        open_ = np.arange(len(a))
        limit = np.full(len(a), len(self.rank) * 2)
        while len(open_):
            pair = (a << 20) | b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined = (self.pairs[at] == pair) & (self.pair_rank[at] < limit)
            apart[open_[joined]] = False
            go = ~joined & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            open_, a, b = open_[go], a[go], b[go]
            on_left = self.rank[a] > self.rank[b]
            limit = np.where(on_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(on_left, self.right[a], a), np.where(on_left, b, self.left[b])
        return apart

    def counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of tokens of each span of ``data``, none of them empty."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        first = np.concatenate([[0], np.cumsum(size)])
        last = np.zeros(first[-1], dtype=np.int32)
        count = np.zeros(first[-1], dtype=np.int32)
        node = np.zeros(len(start), dtype=np.int32)
        for at in range(int(size[0]) if len(size) else 0):
            n = int(np.searchsorted(-size, -at))  # the spans longer than this come first
            node = self.step[node[:n], data[start[:n] + at]]
            token = self.longest[node]
            todo = np.arange(n)
            while len(todo):
                own = token[todo]
                before = at - self.size[own]
                place = first[todo] + before
                inner = before >= 0
                fits = ~inner
                fits[inner] = self.stay_apart(last[place[inner]].astype(np.int64), own[inner])
                done = todo[fits]
                last[first[done] + at] = own[fits]
                count[first[done] + at] = 1 + np.where(inner[fits], count[np.maximum(place[fits], 0)], 0)
                todo = todo[~fits]
                token[todo] = self.shorter[token[todo]]
        out = np.empty(len(start), dtype=np.int64)
        out[order] = count[first[1:] - 1]
        return out


class TokenCounter:
    """Both machines of one tokenizer file, and the counts of pieces seen so far."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = dict(sorted(spec["model"]["vocab"].items(), key=lambda x: x[1]))
        self.merger = Merger(vocabulary, spec["model"]["merges"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.following, self.output = splitter()
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets at which pieces start, and which of them are special tokens."""
        text = data.tobytes().decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(width)])
        symbols = np.append(character_kinds()[codes], np.uint8(OTHER))
        fresh = np.zeros(len(symbols), dtype=bool)
        fresh[np.searchsorted(at, offsets)] = True
        border = fresh.copy()
        special = []
        for match in self.special.finditer(text):
            if not border[match.start() + 1 : match.end()].any():
                special.append(match.span())
                fresh[list(match.span())] = True
        said = transduce(symbols + np.uint8(KINDS) * fresh, self.following, self.output)
        starts = (said & HERE > 0) | np.append(said[1:] & BEFORE > 0, False)
        for low, high in special:
            starts[low + 1 : high] = False
        first = np.flatnonzero(starts[:-1])
        return at[first], np.isin(first, [low for low, _ in special])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64)
        start, special = self.pieces(data, offsets)
        end = np.append(start[1:], len(data))
        hashes, example, piece = np.unique(span_hashes(data, start, end, EXACT_CODES), return_index=True, return_inverse=True)
        counts = np.zeros(len(hashes), dtype=np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            counts = np.where(self.known[at] == hashes, self.known_counts[at], 0)
        new = np.flatnonzero(counts == 0)
        counts[new] = self.merger.counts(data, start[example[new]], end[example[new]])
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, hashes[new])
        self.known, self.known_counts = np.insert(self.known, place, hashes[new]), np.insert(self.known_counts, place, counts[new])
        each = np.where(special, 1, counts[piece])
        total = np.concatenate([[0], np.cumsum(each)])
        return np.diff(total[np.searchsorted(start, offsets)])


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. ``tokenizer`` is the path
    of a byte-level BPE tokenizer in JSON, as the machines that run the tasks see it. Its added
    tokens count as one where their strings stand in a text; none is put around texts."""
    tokenizer = os.path.expanduser(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            _, offsets = text_bytes(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(_counter(tokenizer).count(batch.column("text")))]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
