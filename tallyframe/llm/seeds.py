"""Where known passages may occur in texts: shared word runs, grouped into windows for alignment."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyframe.llm.textarrays import Text, shingle_hashes, word_hashes

SEED_WORDS = 3


class Passages(NamedTuple):
    """Known passages as word hashes: ``words[offsets[k]:offsets[k + 1]]`` is the k-th."""

    words: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, k: int) -> np.ndarray:
        return self.words[self.offsets[k]:self.offsets[k + 1]]


class Seeds(NamedTuple):
    """Word runs of passages in ascending order of their hash, with passage and position in it."""

    hashes: np.ndarray
    passages: np.ndarray
    places: np.ndarray


def passages_of(texts: list[str | None]) -> Passages:
    text = Text(pa.array(texts, type=pa.string()))
    _, _, rows, words = word_hashes(text, punctuation=False)
    return Passages(words, np.searchsorted(rows, np.arange(len(texts) + 1)))


def runs_of(passages: Passages, size: int = SEED_WORDS) -> Seeds:
    """Every run of ``size`` words inside a passage; a shorter passage has none."""
    hashes = shingle_hashes(passages.words, size)
    owner = np.searchsorted(passages.offsets, np.arange(len(hashes)), side="right") - 1
    whole = np.arange(len(hashes)) + size <= passages.offsets[owner + 1]
    hashes, owner, places = hashes[whole], owner[whole], (np.arange(len(hashes)) - passages.offsets[owner])[whole]
    order = np.argsort(hashes, kind="stable")
    return Seeds(hashes[order], owner[order], places[order])


class Words(NamedTuple):
    """The words of some texts, with the hash of the run of ``size`` words that starts at each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    runs: np.ndarray
    size: int


def words_of(text: Text, size: int = SEED_WORDS) -> Words:
    starts, ends, rows, hashes = word_hashes(text, punctuation=False)
    return Words(starts, ends, rows, hashes, shingle_hashes(hashes, size), size)


def filter_table(hashes: np.ndarray) -> np.ndarray:
    """A table of the hashes' last 20 bits that tells most other hashes at once."""
    table = np.zeros(1 << 20, dtype=bool)
    table[hashes & np.uint64((1 << 20) - 1)] = True
    return table


def matches(words: Words, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the words at which a run among the sorted ``hashes`` starts, inside one text."""
    if not len(hashes):
        return np.empty(0, dtype=np.int64)
    at = np.flatnonzero(table[words.runs & np.uint64((1 << 20) - 1)])
    found = hashes[np.minimum(np.searchsorted(hashes, words.runs[at]), len(hashes) - 1)] == words.runs[at]
    at = at[found]
    return at[words.rows[at] == words.rows[at + words.size - 1]]


class Windows(NamedTuple):
    """Stretches of text to align with a passage: text row, passage, first word and end word."""

    rows: np.ndarray
    passages: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def windows(words: Words, at: np.ndarray, seeds: Seeds, passages: Passages, margins: np.ndarray) -> Windows:
    """The different windows around the seeds that start at the words ``at``, in order.

    A window holds the whole passage as its seed lies in it, and the passage's margin in words more
    on either side.
    """
    low = np.searchsorted(seeds.hashes, words.runs[at], side="left")
    times = np.searchsorted(seeds.hashes, words.runs[at], side="right") - low
    at = np.repeat(at, times)
    seed = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(at))
    passage, begin = seeds.passages[seed], at - seeds.places[seed]
    order = np.lexsort((begin, passage, words.rows[at]))
    rows, passage, begin = words.rows[at][order], passage[order], begin[order]
    new = (np.diff(rows, prepend=-1) != 0) | (np.diff(passage, prepend=-1) != 0) | (np.diff(begin, prepend=0) != 0)
    rows, passage, begin = rows[new], passage[new], begin[new]
    first = np.maximum(begin - margins[passage], np.searchsorted(words.rows, rows, side="left"))
    end = begin + np.diff(passages.offsets)[passage] + margins[passage]
    return Windows(rows, passage, first, np.minimum(end, np.searchsorted(words.rows, rows, side="right")))


def joined(found: Windows) -> list[tuple[int, int, int, int]]:
    """(row, passage, first word, end word) of the windows, those of one passage that overlap as one."""
    parts: list[tuple[int, int, int, int]] = []
    for now in zip(*(part.tolist() for part in found), strict=True):
        if parts and parts[-1][:2] == now[:2] and now[2] <= parts[-1][3]:
            parts[-1] = (*parts[-1][:3], max(parts[-1][3], now[3]))
        else:
            parts.append(now)
    return parts
