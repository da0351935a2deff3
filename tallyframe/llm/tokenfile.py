"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

A file set has three tables. ``code`` gives the code length of every token id that occurs; canonical
order makes the codes themselves redundant. ``parts`` tells how many ids come before each part of
``blocks``, which holds whole documents in ascending order of
``doc_id``: the bits of about 65,536 ids a block, and the bit offset of every 512th id, from which
decoding can start. Blocks don't depend on each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import chunks, per_row
from tallyframe.llm.tokens import PIECE_CHUNK_BYTES, encoded_pieces, encoder, ship
from tallyframe.sources import fs

MAX_BITS = 18
BLOCK_TOKENS = 1 << 16
LANE_TOKENS = 512

_BLOCKS = ("part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
           "checkpoints array<long>, bits binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol: the shortest total for these counts with no code over ``max_bits``.

    Package-merge: pairs of the cheapest items move up one level at a time; a symbol's length is the
    number of levels at which it is among the items taken. Symbols with a count of 0 get length 0.
    """
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    n = len(used)
    if n <= 1:
        lengths[used] = 1
        return lengths
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols don't fit into codes of {max_bits} bits")
    leaves = counts[used].astype(np.float64)
    level, is_leaf = leaves, [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        is_leaf.append(order < n)
    take = 2 * n - 2
    for flags in reversed(is_leaf):
        own = int(flags[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, sizes = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.width = int(sizes[-1]) if len(sizes) else 1
        spans = np.int64(1) << (self.width - sizes)
        firsts = np.cumsum(spans) - spans
        size = int(self.ids.max(initial=0)) + 1
        self.code = np.zeros(size, dtype=np.uint64)
        self.length = np.zeros(size, dtype=np.int64)
        self.code[self.ids] = firsts >> (self.width - sizes)
        self.length[self.ids] = sizes
        self.symbol_at = np.zeros(1 << self.width, dtype=np.uint32)
        self.length_at = np.ones(1 << self.width, dtype=np.int64)
        self.symbol_at[:spans.sum()] = np.repeat(self.ids, spans)
        self.length_at[:spans.sum()] = np.repeat(sizes, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, highest first in 32-bit words, and the bit offset of every lane."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        words = np.zeros(int(ends[-1]) // 32 + 2 if len(ids) else 0, dtype=np.uint64)
        if len(ids):
            shifted = self.code[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
            word = at >> 5
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), at[::LANE_TOKENS]

    def decode(self, bits: list[bytes], checkpoints: list[np.ndarray], counts: list[int]) -> np.ndarray:
        """Ids of several blocks, one after the other; all lanes advance by one id at a time."""
        if not sum(counts):
            return np.empty(0, dtype=np.uint32)
        words = np.frombuffer(b"".join([*bits, bytes(4)]), dtype=">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        starts = np.cumsum([0, *(8 * len(b) for b in bits[:-1])])
        at = np.concatenate([c + s for c, s in zip(checkpoints, starts, strict=True)])
        left = np.concatenate([np.minimum(LANE_TOKENS, n - LANE_TOKENS * np.arange(len(c)))
                               for c, n in zip(checkpoints, counts, strict=True)])
        out = np.zeros((len(at), LANE_TOKENS), dtype=np.uint32)
        last, shift = len(pairs) - 1, np.uint64(64 - self.width)
        for k in range(int(left.max())):
            window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64) >> shift
            out[:, k] = self.symbol_at[window]
            at = at + self.length_at[window]
        return out[np.arange(LANE_TOKENS) < left[:, None]]


def _token_table(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids with the end id, as little-endian integers of two or four bytes."""
    name = ship(docs, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_type(encoder(name).tokenizer.get_vocab_size(), end_id)
        for batch, text in chunks(batches, limit=PIECE_CHUNK_BYTES):
            rows, index, lengths, ids = encoded_pieces(text, name)
            flat = np.frombuffer(b"".join(ids), dtype=np.uint32).astype(kind)
            firsts, sizes = np.cumsum(lengths) - lengths, lengths[index]
            ends = np.cumsum(sizes)
            tokens = flat[np.repeat(firsts[index] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
            stops = np.cumsum(per_row(rows, len(text), sizes))
            tokens = np.insert(tokens, stops, kind(end_id))
            offsets = np.concatenate([[0], stops + np.arange(1, len(text) + 1)]) * tokens.itemsize
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(text), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(text), tokens.itemsize, dtype=np.int32)),
                 column.cast(pa.binary())], names=["doc_id", "width", "ids"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(tokenize, "doc_id long, width int, ids binary")


def id_type(vocabulary: int, end_id: int) -> type:
    """The smaller integer type that holds every id."""
    return np.uint16 if max(vocabulary, end_id + 1) <= 1 << 16 else np.uint32


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids"), strict=True):
        yield np.frombuffer(ids.as_buffer(), dtype=np.uint16 if width == 2 else np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            found = np.bincount(np.concatenate(list(_ids(batch))))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode every text and write its ids to a new file set at ``path``.

    Null texts count as empty: they hold only the end id. Rows with equal ``doc_id`` are all kept, in
    the order of their ids' hash; rows with a null ``doc_id`` come first. Other columns of ``docs``
    are ignored. An empty table gives an empty file set. Only the count of each id reaches the
    driver, at most one number for each entry of the vocabulary.
    """
    spark = docs.sparkSession
    work = fs.new_run_dir(spark, "token-ids")
    _token_table(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(work)
    tokens = spark.read.parquet(work)
    counted = tokens.select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counted.toPandas().sort_values("id")
    ids, lengths = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(
        [(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)], "id long, length int",
    ).coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((ids, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = Code(*code.value), TaskContext.get().partitionId(), 0
        docs_in, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            bits, checkpoints = own.encode(np.concatenate(held))
            row = {"part": part, "start": start, "n_tokens": size, "doc_ids": docs_in,
                   "doc_tokens": [len(x) for x in held], "checkpoints": checkpoints.tolist(), "bits": bits}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, ids_of_doc in zip(batch.column("doc_id").to_pylist(), _ids(batch), strict=True):
                docs_in.append(doc_id)
                held.append(ids_of_doc)
                size += len(ids_of_doc)
                if size >= BLOCK_TOKENS:
                    yield packed()
                    docs_in, held, size, start = [], [], 0, start + size
        if held:
            yield packed()

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        *((c, pa.list_(pa.int64())) for c in ("doc_ids", "doc_tokens", "checkpoints")),
                        ("bits", pa.binary())])
    order = ["doc_id", F.xxhash64("ids")]
    (tokens.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    sizes.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, one row per document.

    ``start`` counts the ids of all documents before this one in the files; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    lengths = spark.read.parquet(f"{path}/code").toPandas()
    code = spark.sparkContext.broadcast((lengths["id"].to_numpy(), lengths["length"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(*code.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 32):
                rows = batch.slice(k, 32).to_pydict()
                ids = own.decode(rows["bits"], [np.array(c, dtype=np.int64) for c in rows["checkpoints"]], rows["n_tokens"])
                sizes = np.array([n for doc in rows["doc_tokens"] for n in doc], dtype=np.int64)
                first = np.array(rows["before"]) + np.array(rows["start"])
                starts = np.concatenate([b + np.cumsum([0, *doc[:-1]]) for b, doc in zip(first, rows["doc_tokens"], strict=True)])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for doc in rows["doc_ids"] for d in doc], type=pa.int64()), pa.array(starts), pa.array(sizes),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], type=pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
