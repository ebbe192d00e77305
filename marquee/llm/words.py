"""Words of whole Arrow text columns as 64-bit hashes, found with numpy instead of a Python loop.

A word is a run of word bytes; ASCII capitals count as small letters. Equal words get equal
hashes in every process, and two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, and text that an operator handles at once; a longer text stands alone.
PIECE_BYTES = 1 << 17
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)


def _byte_set(separators: str) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Everything but blanks: the words of prose as they stand, punctuation included.
SPACED = _byte_set(" \t\n\x0b\x0c\r")
#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * _MIX_1
    h = (h ^ (h >> np.uint64(29))) * _MIX_2
    return h ^ (h >> np.uint64(32))


_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_CODES = mix(_FOLDED + np.uint64(1)) | np.uint64(1)
#: The same for texts in which capitals count.
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if _POWERS["n"] < n:
        size = max(n, PIECE_BYTES + 1)
        inverse = pow(int(_BASE), -1, 1 << 64)
        _POWERS.update(n=size, up=_powers(int(_BASE), size), down=_powers(inverse, size))
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words in text order: index of the text, byte offsets within ``data``, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    n_texts: int
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def firsts(self) -> np.ndarray:
        """Index of each text's first word, with the number of all words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts())])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A hash of each span of bytes; the spans are in order and don't overlap.

    Sums of ``codes`` times powers of an odd base, taken between two places of a running sum."""
    out = np.zeros(len(start), dtype=np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + PIECE_BYTES, side="right")))
        first, last = int(start[low]), int(end[high - 1])
        up, down = _power_tables(last - first + 1)
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum(codes[data[first:last]] * up[: last - first], out=sums[1:])
        a, b = start[low:high] - first, end[low:high] - first
        out[low:high] = mix((sums[b] - sums[a]) * down[a])
        low = high
    return out


def find_words(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    """All words of all ``texts``."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    start = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])[: len(inside)]))
    end = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False)[: len(inside)])) + 1
    return Words(
        text=np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))),
        start=start,
        end=end,
        hash=span_hashes(data, start, end),
        n_texts=len(offsets) - 1,
        data=data,
        offsets=offsets,
    )


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words inside one text."""
    return picked(words, range(size))


def picked(words: Words, places: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The same for the words at ``places``, which start with 0 and rise; others between them are left out."""
    n = len(words.hash) - places[-1]
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    joined = words.hash[:n].copy()
    for k in places[1:]:
        joined = joined * _MIX_2 + words.hash[k : n + k]
    first = np.flatnonzero(words.text[:n] == words.text[places[-1] :])
    return mix(joined[first]), first


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high
