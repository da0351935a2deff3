"""Language identification of whole texts, with spans for texts that mix languages.

Script ranges narrow the languages a word may belong to, letter trigrams score the word in each of
them, and a Viterbi pass with a switching penalty labels the text's spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import Text, chunks

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHUNK_BYTES = 1 << 19
WORDS_AT_ONCE = 1 << 16

# First code points of ranges that belong to one script, in ascending order; 0 ends a known range.
SCRIPT_STARTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x32000, "other"),
)
_SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


class Model(NamedTuple):
    """Log-probability of each trigram bucket by language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form if it is a letter, else 0, and its script."""
    letters = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x323B0):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            letters[point] = ord(lower) if len(lower) == 1 else point
    starts = [start for start, _ in SCRIPT_STARTS]
    names = np.array([_SCRIPTS.index(name) for _, name in SCRIPT_STARTS], dtype=np.uint8)
    return letters, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


class Words(NamedTuple):
    """Letters of some texts: trigram bucket of each, and first letter, row, script and place of each word."""

    buckets: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(text: Text) -> Words:
    points = np.frombuffer(text.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    offsets = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])[text.offsets]
    lowered, script_of = _characters()
    letters = lowered[points]
    at = np.flatnonzero(letters)
    rows = np.searchsorted(offsets, at, side="right") - 1
    first = np.ones(len(at), dtype=bool)
    first[1:] = (np.diff(at) > 1) | (np.diff(rows) > 0)
    last = np.append(first[1:], True)[:len(at)]
    middle = letters[at].astype(np.uint64)
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    before[first], after[last] = 0, 0
    code = (before * np.uint64(0x9E3779B1) + middle) * np.uint64(0x85EBCA77) + after
    buckets = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 16)
    firsts = np.flatnonzero(first)
    starts = at[firsts] - offsets[rows[firsts]]
    ends = at[last] + 1 - offsets[rows[last]]
    return Words(buckets.astype(np.int64), firsts, rows[firsts], script_of[points[at[firsts]]], starts, ends)


def fit(labelled: DataFrame, documents_per_language: int = 4000) -> Model:
    """Learn from the ``text`` and non-null ``lang`` of labelled rows.

    About ``documents_per_language`` texts of each language are used, chosen by a hash of the text; a
    language with fewer gives all it has. Rows with a null text or language are ignored. Without any other
    row the model knows no language.
    """
    known = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    known = known.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros((len(_SCRIPTS), 0), dtype=bool))
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, documents_per_language / sizes[k]))), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = np.zeros((len(languages), BUCKETS + len(_SCRIPTS)), dtype=np.int64)
        for batch, text in chunks(batches, limit=CHUNK_BYTES):
            own = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            words = split_words(text)
            letters = np.diff(np.append(words.firsts, len(words.buckets)))
            for k in np.unique(own):
                mine = own[words.rows] == k
                trigrams[k, :BUCKETS] += np.bincount(words.buckets[np.repeat(mine, letters)], minlength=BUCKETS)
                trigrams[k, BUCKETS:] += np.bincount(words.scripts[mine], minlength=len(_SCRIPTS))
        k, bucket = np.nonzero(trigrams)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(bucket), pa.array(trigrams[k, bucket])], names=["k", "bucket", "n"])

    counted = sample.mapInArrow(count, "k long, bucket long, n long").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), BUCKETS + len(_SCRIPTS)))
    counts[counted["k"], counted["bucket"]] = counted["n"]
    trigrams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    scores = np.log(trigrams / trigrams.sum(axis=1, keepdims=True))
    uses = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return Model(languages, np.ascontiguousarray(scores.T, dtype=np.float32), uses.T)


def word_scores(words: Words, table: np.ndarray) -> np.ndarray:
    """Score of each word in each language, some words at a time, so that a long text needs little memory."""
    scores = np.empty((len(words.firsts), table.shape[1]), dtype=table.dtype)
    stops = np.append(words.firsts, len(words.buckets))
    for k in range(0, len(scores), WORDS_AT_ONCE):
        firsts = stops[k:k + WORDS_AT_ONCE + 1]
        own = table[words.buckets[firsts[0]:firsts[-1]]]
        np.add.reduceat(own, firsts[:-1] - firsts[0], axis=0, out=scores[k:k + WORDS_AT_ONCE])
    return scores


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each unit of text on its row's best path, all rows in step.

    ``scores`` has a line for each unit, in the order of ``rows``. Each change of language between
    neighbours costs ``penalty``; of equal paths the one that stays, then the first language, wins.
    """
    path = np.zeros(len(rows), dtype=np.int64)
    if not len(rows):
        return path
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(np.append(firsts, len(rows)))
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    came = np.empty(scores.shape, dtype=np.uint8)
    own = np.arange(scores.shape[1])
    total = scores[firsts].astype(np.float64)
    for k in range(1, sizes[0]):
        now = total[:active[k]]
        best = now.argmax(axis=1)
        switched = now[np.arange(len(now)), best][:, None] - penalty
        stay = now >= switched
        at = firsts[:active[k]] + k
        came[at] = np.where(stay, own, best[:, None])
        total[:active[k]] = np.where(stay, now, switched) + scores[at]
    state = total.argmax(axis=1)
    for k in range(sizes[0] - 1, -1, -1):
        at = firsts[:active[k]] + k
        path[at] = state[:active[k]]
        if k:
            state[:active[k]] = came[at, state[:active[k]]]
    return path


def identify(docs: DataFrame, model: Model, penalty: float = 12.0) -> DataFrame:
    """Add the language of every whole text: ``lang_pred``, ``score`` and ``lang_spans``.

    Neighbouring words with the same best language form a unit, and the best path through the units
    gives the spans, as character positions. ``lang_pred`` is the language with the most letters and
    ``score`` its share of all letters. A text that is null or has no letters gets ``und``, score 0
    and no spans. A word in a script that no learned language uses counts for none of them, so a text
    of such words gets ``und`` and score 0 too; long stretches of them form ``und`` spans. All columns
    and rows of ``docs`` stay; a column with one of the three names is replaced. A model without languages
    labels all texts ``und``.
    """
    added = "lang_pred string, score double, lang_spans array<struct<lang: string, first: int, end: int>>"
    kept = docs.drop("lang_pred", "score", "lang_spans")
    if not model.languages:
        return kept.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.from_json(F.lit("[]"), "array<struct<lang: string, first: int, end: int>>").alias("lang_spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    span = pa.struct([("lang", pa.string()), ("first", pa.int32()), ("end", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, uses = shared.value
        for batch, text in chunks(batches, limit=CHUNK_BYTES):
            words, n = split_words(text), len(text)
            letters = np.diff(np.append(words.firsts, len(words.buckets)))
            if len(words.firsts):
                scores = word_scores(words, table)
                fits = uses[words.scripts]
                foreign = ~fits.any(axis=1)
                lowest = scores.min(axis=1, keepdims=True) - penalty
                # The last column stands for no learned language; each foreign letter costs the others 1.
                scores = np.concatenate([np.where(fits, scores, lowest), lowest], axis=1)
                scores[foreign, :-1] = -letters[foreign, None]
                scores[foreign, -1] = 0
                best = scores.argmax(axis=1)
                units = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(words.rows, prepend=-1) != 0))
                path = best_path(np.add.reduceat(scores, units, axis=0), words.rows[units], penalty)
                sizes, rows = np.add.reduceat(np.where(foreign, 0, letters), units), words.rows[units]
                new = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
                ends = words.ends[np.append(units[new[1:]], len(words.rows)) - 1]
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[path[new]], type=pa.string()), pa.array(words.starts[units[new]].astype(np.int32)),
                     pa.array(ends.astype(np.int32))], fields=list(span))
                span_rows = rows[new]
            else:
                path = sizes = rows = span_rows = np.empty(0, dtype=np.int64)
                spans = pa.array([], type=span)
            by_language = np.bincount(rows * len(names) + path, weights=sizes, minlength=n * len(names))
            by_language = by_language.reshape(n, len(names))[:, :-1]
            total = np.bincount(words.rows, weights=letters, minlength=n)
            won = np.where(by_language.any(axis=1), by_language.argmax(axis=1), len(languages))
            score = by_language.max(axis=1) / np.maximum(total, 1)
            offsets = np.searchsorted(span_rows, np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[won], type=pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                names=[*batch.schema.names, "lang_pred", "score", "lang_spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(label, f"{fields}, {added}")
