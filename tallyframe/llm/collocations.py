"""Fixed phrases of each language, from a weighted de Bruijn graph of its words.

Edges are the longest runs of words that are counted, and each leads from its first words to its last
ones. Only edges are counted over the corpus. How often a shorter phrase occurs follows from the flow out
of its node: the sum of the edges that begin with it, plus the times it stands at the end of a piece of
text. Runs of edges without a branch are joined into paths, which tell a fixed phrase from a sentence that
is copied as a whole.

Words are 64-bit hashes of language and word until the result is named. Python only cuts texts into words
and counts within a few megabytes; all sums are Spark's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.textarrays import Text, chunks, mix, span_hash, stretches
from tallyframe.sources import fs

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
NO_LANGUAGE = "und"
CHUNK_BYTES = 1 << 20
# Size of the table that says which phrases are frequent. It doesn't grow with the corpus; when it
# fills up, more edges are counted than are needed, with the same result.
TABLE_BITS = 27
_PART_SLOTS = 1 << 13

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BETWEEN = _SEPARATORS.copy()
_BETWEEN[[0x20, 0x09]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a text in order: their keys, places and pieces. Only the first ``own`` of them are counted."""

    def __init__(self, text: Text, languages: pa.Array, stop: int):
        names = languages.dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names.dictionary.to_pylist()],
                         dtype=np.uint64)
        self.starts, self.ends = text.words(between=_BETWEEN)
        self.rows = text.rows_of(self.starts)
        self.pieces = np.cumsum(_SEPARATORS[text.data], dtype=np.int32)[self.starts]
        hashes = span_hash(text.prefix_hash(fold_case=True), self.starts, self.ends)
        self.keys = np.maximum(mix(hashes ^ salts[names.indices.to_numpy()[self.rows]]), 1) if len(hashes) else hashes
        self.own = int(np.searchsorted(self.starts, stop))

    def after(self, k: int) -> np.ndarray:
        """The key ``k`` words after each word, 0 where the piece ends before."""
        out = np.zeros(len(self.keys), dtype=np.uint64)
        n = max(0, len(out) - k)
        together = (self.rows[k:] == self.rows[:n]) & (self.pieces[k:] == self.pieces[:n])
        out[:n] = np.where(together, self.keys[k:], 0)
        return out


def _longer(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return mix(keys * _ODD + following)


def _words(batches: Iterator[pa.RecordBatch], ahead: int) -> Iterator[tuple[pa.RecordBatch, Text, Words]]:
    for batch, whole in chunks(batches, limit=CHUNK_BYTES):
        for text, stop in stretches(whole, CHUNK_BYTES, _BETWEEN, ahead):
            yield batch, text, Words(text, batch.column("lang"), stop)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns.values()], names=list(columns))


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of bits in which the place of every ``key`` is set, put together on the executors."""
    place = keys.select(F.shiftrightunsigned("key", 64 - TABLE_BITS).alias("place"))
    slots = place.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    size = min(_PART_SLOTS, 1 << (TABLE_BITS - 6))

    def join(group: pa.Table) -> pa.Table:
        bits, slot = np.zeros(size, dtype=np.int64), group["slot"].to_numpy()
        bits[slot % size] = group["bits"]
        return pa.table({"part": [int(slot[0]) // size], "bits": [bits.tobytes()]})

    table = np.zeros((1 << (TABLE_BITS - 6)) // size * size, dtype=np.uint64)
    for row in slots.groupBy(F.floor(F.col("slot") / size)).applyInArrow(join, "part long, bits binary").toLocalIterator():
        table[row.part * size:(row.part + 1) * size] = np.frombuffer(row.bits, dtype=np.uint64)
    return table


def _known(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(65 - (64 * len(table)).bit_length())
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def word_graph(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Edges of the graph: ``w0`` to ``w{max_words - 1}`` and how often they stand together, ``n``.

    A 0 stands for the end of a piece. It also stands for the rest of an edge from the word on with which its
    beginning occurs fewer than ``min_count`` times, so that the many rare edges add up to a few, and edges
    that begin with a rare word are left out. No count of a phrase that occurs ``min_count`` times changes.
    """

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _words(batches, max_words - 1):
            keys = [words.keys[:words.own]]
            whole = np.ones(words.own, dtype=bool)
            for k in range(1, max_words):
                following = words.after(k)[:words.own][whole]
                keys.append(_longer(keys[-1], following)[following != 0])
                whole[whole] = following != 0
            found, times = np.unique(np.concatenate(keys), return_counts=True)
            yield _batch(key=found, n=times)

    parts = docs.mapInArrow(count_parts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = docs.sparkSession.sparkContext.broadcast(_bit_table(parts.filter(F.col("n") >= min_count)))
    names = [f"w{k}" for k in range(max_words)]

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _words(batches, max_words - 1):
            edge = [words.keys[:words.own]]
            at = np.flatnonzero(_known(frequent.value, edge[0]))
            edge[0] = edge[0][at]
            key = edge[0]
            for k in range(1, max_words):
                following = words.after(k)[at]
                longer = _longer(key, following)
                following[(edge[-1] == 0) | ~_known(frequent.value, longer)] = 0
                edge.append(following)
                key = np.where(following == 0, mix(key), longer)
            _, places, times = np.unique(key, return_index=True, return_counts=True)
            yield _batch(**{name: c[places] for name, c in zip(names, edge, strict=True)}, n=times)

    fields = ", ".join(f"{c} long" for c in names)
    return docs.mapInArrow(count_edges, f"{fields}, n long").groupBy(*names).agg(F.sum("n").alias("n"))


def unbranched_paths(edges: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Add to each edge ``path_words``, the number of words on its path.

    Two edges are on one path if no other edge enters or leaves the node between them.
    """
    names = [f"w{k}" for k in range(max_words)]
    node = [f"v{k}" for k in range(max_words - 1)]
    entering = edges.select(F.xxhash64(*names).alias("a"), *(F.col(c).alias(v) for c, v in zip(names[1:], node, strict=True)))
    leaving = edges.select(F.xxhash64(*names).alias("b"), *(F.col(c).alias(v) for c, v in zip(names, node)))
    single = [side.groupBy(*node).agg(F.min(end).alias(end), F.count("*").alias("n")).filter("n = 1").drop("n")
              for side, end in ((entering, "a"), (leaving, "b"))]
    paths = connected_components(single[0].join(single[1], node).select("a", "b"))
    sizes = paths.groupBy("root").agg(F.count("*").alias("edges"))
    length = paths.join(sizes, "root").select(F.col("node").alias("_edge"), (F.col("edges") + max_words - 1).alias("_words"))
    return edges.withColumn("_edge", F.xxhash64(*names)).join(length, "_edge", "left").withColumn(
        "path_words", F.coalesce("_words", F.lit(max_words).cast("long"))).drop("_edge", "_words")


def _named(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Language and spelling of the words with the given ``key``, and the number of words of each language."""
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_table(keys))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, words in _words(batches, 0):
            languages = batch.column("lang")
            keys, places = np.unique(words.keys[:words.own], return_index=True)
            places = places[_known(wanted.value, keys)]
            spelled = [bytes(text.data[words.starts[k]:words.ends[k]]).decode("utf-8", "replace") for k in places]
            total = np.bincount(words.rows[:words.own], minlength=len(languages))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(words.keys[places].view(np.int64)), pa.array(np.zeros(len(some), dtype=np.int64))]),
                 pa.concat_arrays([languages.take(pa.array(words.rows[places])), languages.take(pa.array(some))]).cast(pa.string()),
                 pa.array(spelled + [None] * len(some), type=pa.string()),
                 pa.concat_arrays([pa.array(np.zeros(len(places), dtype=np.int64)), pa.array(total[some])])],
                names=["key", "lang", "word", "n"])

    work = fs.new_run_dir(docs.sparkSession, "words")
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs.mapInArrow(spell, "key long, lang string, word string, n long").groupBy("key", "lang", lower.alias("word")).agg(
        F.sum("n").alias("n")).write.parquet(work)
    found = docs.sparkSession.read.parquet(work)
    return found.filter("word is not null").select("key", "lang", "word"), found.filter("word is null").select("lang", "n")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of 2 to ``max_words`` words whose parts stand together most firmly, for each ``lang``.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score`` and ``path_words``. Texts are
    cut into pieces at ``.,;:!?`` and line breaks, and A-Z are lower-cased. A phrase that occurs ``a`` times, at
    least ``min_count``, is cut in two parts, which occur ``l`` and ``r`` times; its score is a million times
    a * a / (l * r), rounded down, for the cut with the lowest one. Phrases inside a longer one that occurs at
    least half as often are left out. ``n`` is the number of words in the language and ``path_words`` the
    length of the longest unbranched path that holds the phrase. The first ``top`` of each language are
    returned; of equal scores those that occur more often, then by phrase.

    A null ``lang`` is ``und``. Null and empty texts have no words, repeated rows count as often as they
    stand there, and other columns are ignored.
    """
    spark = docs.sparkSession
    work = fs.new_run_dir(spark, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    word_graph(texts, max_words, min_count).write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")

    # Phrases by their number of words, from the flow out of their nodes.
    phrases = {}
    for m in range(1, max_words + 1):
        own = [f"w{k}" for k in range(m)]
        frequent = edges.filter(F.col(own[-1]) != 0).groupBy(*own).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        (unbranched_paths(frequent, m) if m == max_words else frequent).write.parquet(f"{work}/{m}")
        phrases[m] = spark.read.parquet(f"{work}/{m}")

    scored = []
    for m in range(2, max_words + 1):
        own = [f"w{k}" for k in range(m)]
        found = phrases[m].withColumnRenamed("n", "a")
        if m < max_words:
            inside = [phrases[longer].select(*(F.col(f"w{at + k}").alias(f"w{k}") for k in range(m)), "n",
                                             F.col("path_words") if longer == max_words else F.lit(longer).cast("long").alias("path_words"))
                      for longer in range(m + 1, max_words + 1) for at in range(longer - m + 1)]
            around = inside[0]
            for other in inside[1:]:
                around = around.unionByName(other)
            around = around.groupBy(*own).agg(F.max("n").alias("most"), F.max("path_words").alias("path_words"))
            found = found.join(around, own, "left").filter("most is null or 100 * most < 50 * a").drop("most").withColumn(
                "path_words", F.coalesce("path_words", F.lit(m).cast("long")))
        for k in range(1, m):
            found = found.join(phrases[k].select(*(f"w{j}" for j in range(k)), F.col("n").alias(f"l{k}")), own[:k])
            found = found.join(phrases[m - k].select(*(F.col(f"w{j}").alias(f"w{k + j}") for j in range(m - k)), F.col("n").alias(f"r{k}")), own[k:])
        exact = "cast({} as decimal(18, 0))"
        cut = F.array_min(F.array(*(F.struct(
            F.expr(f"1000000 * {exact.format('a')} * {exact.format('a')} div ({exact.format(f'l{k}')} * {exact.format(f'r{k}')})").alias("score"),
            F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, m))))
        scored.append(found.withColumn("cut", cut).select(F.array(*own).alias("words"), "a", "cut.l", "cut.r", "cut.score", "path_words"))
    everything = scored[0]
    for other in scored[1:]:
        everything = everything.unionByName(other)
    everything.write.parquet(f"{work}/scored")
    everything = spark.read.parquet(f"{work}/scored")

    names, totals = _named(texts, everything.select(F.explode("words").alias("key")))
    for k in range(max_words):
        spelled = names.select(F.col("key").alias(f"_key{k}"), F.col("word").alias(f"_word{k}"), *(["lang"] if k == 0 else []))
        everything = everything.join(spelled, F.get("words", F.lit(k)) == F.col(f"_key{k}"), "left" if k > 1 else "inner")
    named = everything.withColumn("phrase", F.concat_ws(" ", *(f"_word{k}" for k in range(max_words))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase"))
    return named.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(
        totals.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "path_words")
