"""Find licence wording with a suffix automaton of licence texts.

The automaton knows every run of words in the notices and short names. A
document is streamed through it word by word, which gives, at each word, the
longest run ending there that some licence text holds (the matching statistics).
A short name stands where such a run ends with it. Long runs of one notice, in
the notice's order and close together, are chained into one covered span, so a
notice is still found with words changed or missing.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wattshift.llm.license_texts import NOTICES, PHRASES
from wattshift.llm.words import texts_of

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MIN_RUN = 5
MAX_GAP = 30
MIN_COVERED = 0.5


class Span(NamedTuple):
    label: str
    start: int
    end: int
    covered: float


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters."""
    return WORD.findall(text.lower())


class LicenseAutomaton:
    """A suffix automaton over all notices and short names, kept apart by words
    that no document has."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]):
        self.next: list[dict] = [{}]
        self.length, self.link, self.end = [0], [-1], [-1]
        self.notice_at: list[tuple[str, int, int]] = []  # label, first position and size, for each position
        last = 0
        for label, text in [*notices.items(), *((None, phrase) for phrase in phrases)]:
            words, first = words_of(text.encode()), len(self.notice_at)
            for word in [*words, first]:
                last = self._add(last, word)
                self.notice_at.append((label, first, len(words)))
        self.names = [self._names_ending(phrases, state) for state in range(len(self.next))]

    def _add(self, last: int, word) -> int:
        new = self._state({}, self.length[last] + 1, 0, len(self.notice_at))
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            if self.length[target] > self.length[last] + 1:
                copy = self._state(dict(self.next[target]), self.length[last] + 1, self.link[target], self.end[target])
                self.link[target] = copy
                while last >= 0 and self.next[last].get(word) == target:
                    self.next[last][word] = copy
                    last = self.link[last]
                target = copy
            self.link[new] = target
        return new

    def _state(self, following: dict, length: int, link: int, end: int) -> int:
        for column, value in ((self.next, following), (self.length, length), (self.link, link), (self.end, end)):
            column.append(value)
        return len(self.next) - 1

    def _names_ending(self, phrases: dict[str, str], state: int) -> list[tuple[int, str]]:
        """Size and label of each short name that runs at this state may end with."""
        found = []
        for phrase, label in phrases.items():
            words, home = words_of(phrase.encode()), 0
            for word in words:
                home = self.next[home][word]
            above = state
            while self.length[above] > self.length[home]:
                above = self.link[above]
            if above == home:
                found.append((len(words), label))
        return found

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Short names as (first word, label), and runs of ``MIN_RUN`` words or more
        that can't be continued, as (first word, words, last position in the notices)."""
        names, runs = [], []
        following, link, length = self.next, self.link, self.length
        state = size = 0
        for at, word in enumerate(words):
            target = following[state].get(word)
            if target is None:
                if not state:
                    continue
                if size >= MIN_RUN:
                    runs.append((at - size, size, self.end[state]))
                while target is None and state:
                    state = link[state]
                    target = following[state].get(word)
                size = length[state]
                if target is None:
                    continue
            state, size = target, size + 1
            for n, label in self.names[state]:
                if size >= n:
                    names.append((at - n + 1, label))
        if size >= MIN_RUN:
            runs.append((len(words) - size, size, self.end[state]))
        return names, runs

    def chain(self, runs: list[tuple[int, int, int]]) -> list[Span]:
        """Join runs of one notice that keep its order; a run out of order, or too
        far off, starts the notice anew."""
        open_chains: dict[str, list[int]] = {}  # start and end in the document, end in the notices, covered words
        spans = []

        def close(label: str, chain: list[int]) -> None:
            spans.append(Span(label, chain[0], chain[1], min(1.0, chain[3] / sizes[label])))

        sizes = {label: size for label, _, size in self.notice_at if label}
        for start, size, end in runs:
            label = self.notice_at[end][0]
            if label is None:
                continue
            chain = open_chains.get(label)
            if chain and start - chain[1] <= MAX_GAP and end > chain[2]:
                chain[3] += min(size, end - chain[2], start + size - chain[1])
                chain[1], chain[2] = start + size, end
            else:
                if chain:
                    close(label, chain)
                open_chains[label] = [start, start + size, end, size]
        for label, chain in open_chains.items():
            close(label, chain)
        return sorted(spans, key=lambda span: (span.start, span.label))


@functools.cache
def automaton() -> LicenseAutomaton:
    return LicenseAutomaton(NOTICES, PHRASES)


RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, start: long, end: long, covered: double>>"
)
_SPANS = pa.list_(
    pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
)


def scan_text(text: bytes) -> dict:
    words = words_of(text)
    names, runs = automaton().scan(words)
    spans = automaton().chain(runs)
    base = {label for _, label in names}
    starts = [start for start, _ in names]
    return {
        "n_words": len(words),
        "n_base": len(names),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {span.label for span in spans if span.covered >= MIN_COVERED})),
        "score": max((span.covered for span in spans), default=0.0),
        "spans": [span._asdict() for span in spans],
    }


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence names and notices in every document's whole text.

    ``n_base`` counts the places of short names, ``first_word`` and ``last_word``
    are their smallest and largest first word (from 0; null without one), and
    ``base_labels`` names them. ``spans`` holds the chained parts of notices with
    the share of the notice that they cover, ``score`` the largest share, and
    ``labels`` adds notices of which half or more is there. A missing text is
    empty: no words, no labels, score 0.
    """
    fields = [(name, kind) for name, kind in zip(
        ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"),
        (*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), _SPANS),
        strict=True,
    )]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text) for text in texts_of(batch)]
            columns = [pa.array([row[name] for row in found], kind) for name, kind in fields]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(n for n, _ in fields)])

    return documents.select("doc_id", "text").mapInArrow(scan, RESULT)
