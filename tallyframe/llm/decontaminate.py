"""Find benchmark items in training documents, edited copies included.

A copy that scores high enough keeps a known number of an item's word pairs. So the rarest pairs lead
to every place worth a look, and places with too few pairs are passed over. Local alignment of the
words at the others scores how much of an item the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.seeds import Passages, Seeds, Windows, filter_table, joined, matches, passages_of, runs_of, windows, words_of
from tallyframe.llm.textarrays import chunks, shingle_hashes

BLOCK_BYTES = 16 << 20
PAIR = 2
MIN_WORDS = 3
MIN_SCORE = 0.5
_PAIRS_AT_ONCE = 1 << 20
_GAP = 1.0
_FOUND = "doc_id long, item_id long, score double, first_byte long, end_byte long"


def align(passage: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: the best score, and the text words from and up to which it runs.

    A match gives 1, a replaced, missing or added word costs 1, and an unedited copy scores the
    passage's length.
    """
    n = len(text)
    steps = _GAP * np.arange(n + 1)
    row, begin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in passage:
        across = row[:-1] + np.where(text == word, 1.0, -1.0)
        down = row[1:] - _GAP
        now = np.zeros(n + 1)
        now[1:] = np.maximum(np.maximum(across, down), 0)
        origin = np.arange(n + 1)
        origin[1:] = np.where(now[1:] <= 0, origin[1:], np.where(across >= down, begin[:-1], begin[1:]))
        reach = np.maximum.accumulate(now + steps)
        source = np.maximum.accumulate(np.where(now + steps >= reach, np.arange(n + 1), 0))
        row, begin = reach - steps, origin[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (float(row[top]), int(begin[top]), top)
    return best


def least_pairs(sizes: np.ndarray, min_score: float) -> np.ndarray:
    """How many pairs of neighbouring words of a passage every copy with at least ``min_score`` keeps.

    The matched words of a copy stand in one group more than it has edits, at most, and each group has
    a pair less than words. So the pairs are no fewer than matches minus edits, which is the score, less one.
    """
    return np.maximum(np.ceil(min_score * sizes).astype(np.int64) - 1, 1)


def rare_seeds(pairs: Seeds, documents: np.ndarray, sizes: np.ndarray, least: np.ndarray) -> Seeds:
    """The pairs of each passage in the fewest documents, as many as no copy can be without.

    Of a passage's pairs a copy lacks all but ``least``, at most; one pair more than that is sure to
    hit it. Passages of fewer than ``MIN_WORDS`` words have no seeds.
    """
    order = np.lexsort((pairs.places, documents, pairs.passages))
    owner = pairs.passages[order]
    rank = np.arange(len(order)) - np.searchsorted(owner, owner, side="left")
    kept = np.sort(order[(rank < (sizes - least)[owner]) & (sizes[owner] >= MIN_WORDS)])
    return Seeds(*(part[kept] for part in pairs))


def with_pairs(found: Windows, places: np.ndarray, span: int, passages: Passages, pairs: np.ndarray, least: np.ndarray) -> Windows:
    """The windows that hold at least ``least`` of their passage's pairs.

    ``pairs`` numbers the pair that starts at each word of the passages, and ``places`` holds, in
    ascending order, number times ``span`` plus position of all pairs in the text.
    """
    times = np.diff(passages.offsets)[found.passages] - 1
    stops = np.cumsum(times)
    enough = np.zeros(len(times), dtype=bool)
    start = 0
    while start < len(times):
        before = stops[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(stops, before + _PAIRS_AT_ONCE, side="right")))
        own, some = found.passages[start:stop], times[start:stop]
        window = np.repeat(np.arange(start, stop), some)
        pair = pairs[np.repeat(passages.offsets[own] - np.cumsum(some) + some, some) + np.arange(len(window))] * span
        at = np.searchsorted(places, pair + found.firsts[window])
        inside = np.append(places, np.iinfo(np.int64).max)[at] < pair + found.ends[window] - 1
        enough[start:stop] = np.bincount(window[inside] - start, minlength=stop - start) >= least[own]
        start = stop
    return Windows(*(part[enough] for part in found))


def _block(texts: DataFrame, items: list[tuple[int, str]], min_score: float) -> DataFrame:
    spark = texts.sparkSession
    item_ids = np.array([i for i, _ in items], dtype=np.int64)
    passages = passages_of([t for _, t in items])
    sizes = np.diff(passages.offsets)
    least = least_pairs(sizes, min_score)
    runs = runs_of(passages, PAIR)
    known = spark.sparkContext.broadcast((filter_table(runs.hashes), np.unique(runs.hashes)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hashes = known.value
        total = np.zeros(len(hashes), dtype=np.int64)
        for _, text in chunks(batches):
            words = words_of(text, PAIR)
            at = matches(words, table, hashes)
            seen = np.unique(words.rows[at] * len(hashes) + np.searchsorted(hashes, words.runs[at]))
            total += np.bincount(seen % max(1, len(hashes)), minlength=len(hashes))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["run", "n"])

    counted = texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    documents = np.zeros(len(known.value[1]), dtype=np.int64)
    documents[counted["run"].to_numpy(dtype=np.int64)] = counted["n"]
    seeds = rare_seeds(runs, documents[np.searchsorted(known.value[1], runs.hashes)], sizes, least)
    pairs = np.searchsorted(known.value[1], shingle_hashes(passages.words, PAIR))
    shared = spark.sparkContext.broadcast((item_ids, tuple(passages), tuple(seeds), filter_table(seeds.hashes), pairs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known_passages, known_seeds, table, numbers = shared.value
        known_passages, known_seeds = Passages(*known_passages), Seeds(*known_seeds)
        for batch, text in chunks(batches):
            words = words_of(text, PAIR)
            found = []
            near = windows(words, matches(words, table, known_seeds.hashes), known_seeds, known_passages, sizes - least)
            at, span = matches(words, *known.value), len(words.hashes) + 1
            places = np.sort(np.searchsorted(known.value[1], words.runs[at]) * span + at)
            for row, k, first, end in joined(with_pairs(near, places, span, known_passages, numbers, least)):
                passage = known_passages[k]
                score, begin, stop = align(passage, words.hashes[first:end])
                if score >= min_score * len(passage):
                    start = text.offsets[row]
                    found.append((batch.column("doc_id")[row].as_py(), int(ids[k]), score / len(passage),
                                  int(words.starts[first + begin] - start), int(words.ends[first + stop - 1] - start)))
            columns = list(zip(*found, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "item_id", "score", "first_byte", "end_byte"])

    return texts.mapInArrow(find, _FOUND)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item.

    Returns ``doc_id``, ``item_id``, ``score`` (1 for an unedited copy, less for each word changed,
    missing or added) and the best copy's place as UTF-8 bytes ``first_byte`` to ``end_byte``.
    Capital letters and ASCII punctuation don't matter. Items are taken in blocks of about
    ``BLOCK_BYTES``, each of which is compared with all documents. Null texts, empty texts and items
    of fewer than three words match nothing; repeated rows count once. Either table may be empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / BLOCK_BYTES)
    found = texts.sparkSession.createDataFrame([], _FOUND)
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = found.unionByName(_block(texts, [tuple(r) for r in block.collect()], min_score))
    best = F.max(F.struct("score", (-F.col("first_byte")).alias("before"), "end_byte")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", (-F.col("best.before")).alias("first_byte"), "best.end_byte")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, whatever other rows share their ``doc_id``."""
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, min_score).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, key == F.col("_leak"), "left_anti")
