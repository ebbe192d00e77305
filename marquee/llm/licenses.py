"""Licence scan with a suffix automaton over the words of known licence wordings.

The automaton holds every run of words of every wording. Fed with a document word by word, it
tells at each word the longest run that ends there and that some wording also has. Runs that
can't be extended are chained, in the order of the wording, into spans of it, so an edited or
partly quoted licence is found with the share that it covers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.license_texts import PHRASES, TEMPLATES
from marquee.llm.words import ALPHANUMERIC, find_words, slices

#: Shorter runs are no evidence, unless they are a whole wording.
LEAST_RUN = 4
#: Share of a wording that a chain must cover to count as this licence.
LEAST_COVERAGE = 0.6


class WordAutomaton:
    """The generalised suffix automaton of several sequences."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.sequences = sequences
        for sequence in sequences:
            last = 0
            for item in sequence:
                last = self._append(last, item)
        #: For each state, where its runs end: sequence and position behind the run.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        #: For each state, the sequences that its longest run ends with.
        self.complete: list[list[int]] = [[] for _ in self.next]
        for number, sequence in enumerate(sequences):
            state = 0
            for end, item in enumerate(sequence, 1):
                state = self.next[state][item]
                above = state
                while above > 0:
                    self.ends[above].append((number, end))
                    above = self.link[above]
            self.complete[state].append(number)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.complete[state] += self.complete[self.link[state]]

    def _append(self, last: int, item: int) -> int:
        """The state for the sequence so far and ``item``, made if it is missing."""
        known = self.next[last].get(item)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, item, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and item not in self.next[last]:
            self.next[last][item] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][item]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, item, known)
        return new

    def _split(self, last: int, item: int, known: int) -> int:
        """A state of its own for the shorter runs of ``known``."""
        short = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(item) == known:
            self.next[last][item] = short
            last = self.link[last]
        return short

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def matches(self, items: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each item: position behind it, length of the longest known run there, state."""
        state = length = 0
        for end, item in enumerate(items, 1):
            while state and item not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if item in self.next[state]:
                state = self.next[state][item]
                length += 1
            yield end, length, state


class LicenseScanner:
    """Finds phrases and spans of licence wordings in the words of texts."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in [*phrases, *templates]]
        self.n_phrases = len(phrases)
        words = find_words(pa.array([text for _, text in [*phrases, *templates]]), ALPHANUMERIC)
        self.vocabulary, items = np.unique(words.hash, return_inverse=True)
        cuts = words.firsts()
        self.automaton = WordAutomaton([items[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        follows = np.zeros((len(self.vocabulary), len(self.vocabulary)), dtype=bool)
        for sequence in self.automaton.sequences:
            follows[sequence[:-1], sequence[1:]] = True
        self.follows = follows

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[dict], list[dict]]]:
        """For each text: number of words, phrases with their first word, spans of wordings."""
        words = find_words(texts, ALPHANUMERIC)
        item = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[item] == words.hash
        # Only where two words in a row stand so in some wording can a run of two or more begin.
        joined = known[:-1] & known[1:] & (words.text[:-1] == words.text[1:])
        joined[joined] = self.follows[item[:-1][joined], item[1:][joined]]
        change = np.flatnonzero(np.diff(np.concatenate([[0], joined.astype(np.int8), [0]])))
        found: dict[int, tuple[list, dict]] = defaultdict(lambda: ([], defaultdict(list)))
        firsts = words.firsts()
        for low, high in zip(change[::2].tolist(), change[1::2].tolist(), strict=True):
            text = int(words.text[low])
            self._collect(item[low : high + 1].tolist(), low - int(firsts[text]), *found[text])
        for text, n_words in enumerate(words.counts().tolist()):
            phrases, runs = found.get(text, ([], {}))
            yield n_words, phrases, [span for number, own in runs.items() for span in self._chains(number, own)]

    def _collect(self, items: list[int], offset: int, phrases: list[dict], runs: dict[int, list]) -> None:
        steps = list(self.automaton.matches(items))
        for (end, length, state), (_, following, _) in zip(steps, [*steps[1:], (0, 0, 0)], strict=True):
            if length < 2:
                continue
            for number in self.automaton.complete[state]:
                whole = len(self.automaton.sequences[number])
                if whole > length:
                    continue
                if number < self.n_phrases:
                    phrases.append({"label": self.labels[number], "first_word": offset + end - whole})
                else:
                    runs[number].append((offset + end - whole, 0, whole))
            if length >= max(LEAST_RUN, following):
                for number, behind in self.automaton.ends[state]:
                    if number >= self.n_phrases:
                        runs[number].append((offset + end - length, behind - length, length))

    def _chains(self, number: int, runs: list[tuple[int, int, int]]) -> Iterator[dict]:
        """The best chains of runs of one wording, apart from each other in the text."""
        whole = len(self.automaton.sequences[number])
        runs = sorted(set(runs))
        best: list[tuple[int, int]] = []  # words covered by the best chain up to a run; its first word
        oldest = 0
        for at, (text, template, size) in enumerate(runs):
            covered, first = size, text
            while runs[oldest][0] < text - 2 * whole:
                oldest += 1
            for before in range(oldest, at):
                text_2, template_2, size_2 = runs[before]
                overlap = max(0, text_2 + size_2 - text, template_2 + size_2 - template)
                if text_2 < text and template_2 < template and overlap < size and best[before][0] + size - overlap > covered:
                    covered, first = best[before][0] + size - overlap, best[before][1]
            best.append((covered, first))
        taken = -1
        for (covered, first), (text, _, size) in sorted(zip(best, runs, strict=True), key=lambda x: (x[0][1], -x[0][0])):
            if first > taken and covered >= LEAST_COVERAGE * whole:
                taken = text + size - 1
                yield {"license": self.labels[number], "first_word": first, "last_word": taken, "coverage": min(1.0, covered / whole)}


_SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<label string, first_word long>>, "
    "spans array<struct<license string, first_word long, last_word long, coverage double>>"
)
_PHRASE = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
_SPAN = pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())])


def license_spans(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``spans`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. Words are runs of
    letters, digits and non-ASCII characters, counted from 0, with A-Z as small letters."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for batch in slices(batches, "text"):
            n_words, found, spans = zip(*scanner.scan(batch.column("text")), strict=True)
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(_PHRASE)), pa.array(spans, pa.list_(_SPAN))]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "phrases", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, _SCHEMA)
