"""Remove long passages that occur more than once in a corpus, byte for byte.

Anchors chosen by content bring equal passages together: of all short strings inside a window of
``length`` bytes, the one with the smallest hash is the window's anchor, wherever the window stands.
Neighbouring windows with one anchor form a stretch. Stretches that occur several times as a whole
are repeats. Those that share no more than their anchor are compared by an enhanced suffix array, in
which a stack scan finds the maximal repeats with all their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import Text, chunks, span_hash
from tallyframe.sources import fs

LENGTH = 200
ANCHOR_BYTES = 48
# Anchors with more different stretches than this are resolved window by window instead.
MOST_STRETCHES = 4096
_SORTED_AT_ONCE = 100_000


class Stretches(NamedTuple):
    """Runs of neighbouring windows with one anchor: its hash, the run's text hash, row, first byte and size."""

    anchors: np.ndarray
    contents: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray


def stretches(text: Text, length: int) -> Stretches:
    n, width = len(text.data), min(ANCHOR_BYTES, length)
    across = length - width + 1
    if n < length:
        none = np.empty(0, dtype=np.int64)
        return Stretches(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    sums = text.prefix_hash()
    at = np.arange(n - width + 1)
    bits = np.uint64(int(n).bit_length())
    ranked = span_hash(sums, at, at + width) >> bits << bits | at.astype(np.uint64)
    # Sliding minimum: the end of one block of positions and the beginning of the next.
    padded = np.pad(ranked, (0, -len(ranked) % across), constant_values=np.iinfo(np.uint64).max).reshape(-1, across)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - length + 1)
    anchor = (np.minimum(behind[starts], ahead[starts + across - 1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rows = text.rows_of(starts)
    inside = starts + length <= text.offsets[rows + 1]
    starts, anchor, rows = starts[inside], anchor[inside], rows[inside]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    sizes = np.diff(np.append(first, len(starts)))
    begin, anchor, rows = starts[first], anchor[first], rows[first]
    return Stretches(span_hash(sums, anchor, anchor + width), span_hash(sums, begin, begin + sizes + length - 1), rows,
                     begin - text.offsets[rows], sizes)


def maximal_repeats(contents: list[bytes], length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Strings of ``length`` bytes or more that occur repeatedly in ``contents`` and can't be extended.

    Returns each one's length with all its occurrences, as (content, first byte). Positions with
    enough text after them are sorted by that text. An interval of this order whose texts share a
    prefix is a repeat; it is maximal to the right by construction, and to the left if the bytes
    before its occurrences differ or one of them begins a content.
    """
    sizes = np.array([len(c) for c in contents])
    wide = int(sizes.max(initial=0))
    if wide < length:
        return []
    data = np.frombuffer(b"".join([*contents, bytes(wide)]), dtype=np.uint8)
    begin = np.cumsum(sizes) - sizes
    times = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(contents)), times)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, wide)[begin[owner] + place]
    left = sizes[owner] - place
    suffixes[np.arange(wide) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{wide}").ravel(), kind="stable")
    owner, place, left = owner[order], place[order], left[order]
    differs = suffixes[order[1:]] != suffixes[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), wide)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    before = np.where(place > 0, data[begin[owner] + place - 1].astype(np.int64), -1 - np.arange(len(owner)))

    found = []
    joined = np.concatenate([[False], common >= length, [False]])
    firsts, ends = np.flatnonzero(~joined[:-1] & joined[1:]), np.flatnonzero(joined[:-1] & ~joined[1:]) + 1
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    for a, b in zip(firsts.tolist(), ends.tolist(), strict=True):
        if changes[a] == changes[b - 1]:
            continue  # the same byte stands before all of them, so longer repeats hold these
        open_at: list[tuple[int, int]] = []
        for k in range(a, b):
            shared = int(common[k]) if k < b - 1 else 0
            start = k
            while open_at and open_at[-1][0] > shared:
                size, start = open_at.pop()
                if changes[start] != changes[k]:
                    found.append((size, [(int(owner[i]), int(place[i])) for i in range(start, k + 1)]))
            if shared and (not open_at or open_at[-1][0] < shared):
                open_at.append((shared, start))
    return found


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _cover(rows: list[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeated parts of the stretches of some anchors that occur only once as a whole."""
    spans: dict[int, list[tuple[int, int]]] = {}
    for size, places in maximal_repeats([r[3] for r in rows], length):
        for owner, place in places:
            if rows[owner][2] == 1:
                spans.setdefault(owner, []).append((place, place + size))
    for owner, own in spans.items():
        doc, start = rows[owner][:2]
        for first, end in merge_spans(own):
            yield doc, start + first, start + end


def repeated_spans(docs: DataFrame, texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Parts of ``docs`` to remove: ``doc`` (a key of ``texts``), ``first`` and ``end``, which may overlap.

    ``texts`` holds ``doc``, ``doc_id`` and ``text`` of the same rows.
    """
    spark = docs.sparkSession
    work, most = fs.new_run_dir(spark, "passages"), MOST_STRETCHES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in chunks(batches):
            found = stretches(text, length)
            doc = batch.column("doc").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.anchors.view(np.int64)), pa.array(found.contents.view(np.int64)), pa.array(doc[found.rows]),
                 pa.array(found.firsts), pa.array(found.windows.astype(np.int32))],
                names=["anchor", "content", "doc", "first", "windows"])

    texts.select("doc", "text").mapInArrow(scan, "anchor long, content long, doc long, first long, windows int").write.parquet(f"{work}/all")
    every = spark.read.parquet(f"{work}/all")
    shared = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    every.join(shared, "anchor").write.parquet(f"{work}/shared")
    candidates = spark.read.parquet(f"{work}/shared")
    one = F.min(F.struct("doc", "first", "windows")).alias("one")
    candidates.groupBy("anchor", "content").agg(F.count("*").alias("times"), one).select(
        "anchor", "content", "times", "one.*").write.parquet(f"{work}/kinds")
    kinds = spark.read.parquet(f"{work}/kinds")
    whole = candidates.join(kinds.filter("times > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "doc", "first", (F.col("first") + F.col("windows") + (length - 1)).alias("end"))

    counts = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("fewest")).filter("kinds > 1 and fewest = 1")
    open_kinds = kinds.join(counts, "anchor").select("doc", F.struct("anchor", "first", "windows", "times", "kinds").alias("part"))

    def with_parts(some: DataFrame) -> DataFrame:
        """Texts with their stretches; several uses in one query share one shuffle of the texts."""
        return texts.join(some.groupBy("doc").agg(F.collect_list("part").alias("parts")), "doc")

    few, many = open_kinds.filter(F.col("part.kinds") <= most), open_kinds.filter(F.col("part.kinds") > most)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in chunks(batches):
            data, rows = text.data.tobytes(), []
            for doc, start, own in zip(batch.column("doc").to_pylist(), text.offsets.tolist(), batch.column("parts").to_pylist()):
                rows += [(p["anchor"], doc, p["first"], p["times"], data[start + p["first"]:start + p["first"] + p["windows"] + length - 1])
                         for p in own]
            yield _batch(rows, ("anchor", "doc", "first", "times", "content"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        anchor, size = None, 0
        for batch in batches:
            spans: list[tuple[int, int, int]] = []
            for now, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != anchor and size > _SORTED_AT_ONCE:
                    spans += _cover(held, length)
                    held, size = [], 0
                anchor = now
                held.append(tuple(row))
                size += len(row[3]) - length + 1
            yield _batch(spans, ("doc", "first", "end"))
        yield _batch(list(_cover(held, length)), ("doc", "first", "end"))

    contents = with_parts(few).mapInArrow(cut, "anchor long, doc long, first long, times long, content binary")
    compared = contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc long, first long, end long")
    spans = whole.union(compared)
    if counts.filter(F.col("kinds") > most).isEmpty():
        return spans

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in chunks(batches):
            sums = text.prefix_hash()
            for doc, start, own in zip(batch.column("doc").to_pylist(), text.offsets.tolist(), batch.column("parts").to_pylist()):
                for p in own:
                    first = p["first"] + np.arange(p["windows"])
                    hashes = span_hash(sums, start + first, start + first + length).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), pa.array(np.full(len(first), doc)), pa.array(first), pa.array(np.full(len(first), p["times"]))],
                        names=["window", "doc", "first", "times"])

    windows = with_parts(many).mapInArrow(single, "window long, doc long, first long, times long")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    return spans.union(windows.filter("times = 1").join(again, "window").select("doc", "first", (F.col("first") + length).alias("end")))


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=pa.binary() if n == "content" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=list(names))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((first, end))
    return merged


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts somewhere else.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``removed`` (spans as ``first`` and ``end``
    byte) and ``kept`` (the bytes that are left, which may begin or end inside a character), one row
    for each row of ``docs``. All copies go, the first one too, also within one document. Strings are
    judged on the texts as given and never cross documents. Null texts count as empty; repeated rows
    are copies of each other. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select(_key().alias("doc"), "doc_id", "text")
    spans = repeated_spans(docs, texts, length).groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch, text in chunks(batches):
            data, removed, kept = text.data.tobytes(), [], []
            for start, stop, own in zip(text.offsets[:-1].tolist(), text.offsets[1:].tolist(), batch.column("spans").to_pylist()):
                merged = merge_spans([(s["first"], s["end"]) for s in own or ()])
                edges = [0, *(x for s in merged for x in s), stop - start]
                kept.append(b"".join(data[start + a:start + b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"first": a, "end": b} for a, b in merged])
            sizes = np.diff(text.offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept])),
                 pa.array(removed, type=span), pa.array(kept, type=pa.binary())], names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    return texts.join(spans, "doc", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, removed array<struct<first: long, end: long>>, kept binary")
