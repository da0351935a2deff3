"""Near-duplicate documents: HyperMinHash sketches find them, their full word-run sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.textarrays import Text, chunks, mix, shingle_hashes, word_hashes
from tallyframe.sources import fs

SHINGLE_WORDS = 5
PERCENT = 75
REGISTERS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 6
BANDS = 48
# Five standard deviations of the estimate below the similarity to confirm.
MIN_ESTIMATE = PERCENT / 100 - 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1 << 31, size=REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(1 << 32, size=REGISTERS, dtype=np.uint32)
# Each band reads its own choice of registers; a shuffled deck is dealt out until all bands have theirs.
_DECKS = [_random.permutation(REGISTERS)[:REGISTERS // BAND_REGISTERS * BAND_REGISTERS] for _ in range(BANDS)]
_BAND_PLACES = np.concatenate(_DECKS)[:BANDS * BAND_REGISTERS].reshape(BANDS, BAND_REGISTERS)


def shingle_sets(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct run of five words; a row of one to four words has them all as one."""
    _, _, rows, words = word_hashes(text)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, dtype=np.uint64)])
    hashes = shingle_hashes(padded, SHINGLE_WORDS)
    first = np.searchsorted(rows, rows, side="left") if len(rows) else rows
    last = np.append(rows, np.full(SHINGLE_WORDS - 1, -1))[SHINGLE_WORDS - 1:] == rows
    short = np.flatnonzero((np.bincount(rows, minlength=len(text)) < SHINGLE_WORDS)[rows] & (first == np.arange(len(rows))))
    for at in short:
        own = np.zeros(SHINGLE_WORDS, dtype=np.uint64)
        n = int(np.searchsorted(rows, rows[at], side="right")) - at
        own[:n] = words[at:at + n]
        hashes[at] = shingle_hashes(own, SHINGLE_WORDS)[0]
    last[short] = True
    rows, hashes = rows[last], hashes[last]
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.diff(keys[order]) != 0
    kept = np.sort(order[new])
    return rows[kept], hashes[kept]


def sketch(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set; ``firsts`` says where the sets begin in ``hashes``.

    Per register, the smallest of the set's hash values is kept as its number of leading zeros and the
    ten bits after its first one, which is how a 32-bit float stores it.
    """
    folded = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(firsts), REGISTERS), dtype=np.uint16)
    for k in range(REGISTERS):
        lowest = np.minimum.reduceat(folded * _FACTORS[k] + _SHIFTS[k], firsts)
        bits = np.maximum(lowest, 1).astype(np.float32).view(np.uint32)
        out[:, k] = (bits >> np.uint32(23 - MANTISSA_BITS)) - np.uint32(127 << MANTISSA_BITS)
    return out


def chance_of_collision(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of disjoint sets of these sizes agree.

    The smallest of n uniform values lies in (x, x + dx) with probability n exp(-n x) dx; registers
    divide each power of two into 2^10 equal cells, so the products of both probabilities are summed.
    """
    x = 2.0 ** -np.arange(1, 33)
    a, b = np.asarray(a, dtype=float)[..., None], np.asarray(b, dtype=float)[..., None]
    middle = 1.5 * x
    return np.minimum(1, (a * b * np.exp(-(a + b) * middle) * x * x).sum(axis=-1) / 2 ** MANTISSA_BITS)


def estimate(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs of sets, corrected for registers that agree by chance."""
    agree = np.stack([(sketches == own).mean(axis=1) for own in sketches])
    chance = np.stack([chance_of_collision(sizes, n) for n in sizes])
    return (agree - chance) / np.maximum(1 - chance, 1e-9)


def similar(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Which pairs of the ``n`` sets have 100 * intersection >= 75 * union, from all their members."""
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    order = np.argsort(column[shared], kind="stable")
    column, owner = np.unique(column[shared][order], return_inverse=True)[1], rows[shared][order]
    common = np.zeros((n, n), dtype=np.float64)
    width = 2048
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        member = np.zeros((n, width), dtype=np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        common += member @ member.T
    sizes = np.bincount(rows, minlength=n)
    return 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """One link to its component's first member for every other member."""
    seen, links = np.zeros(len(linked), dtype=bool), []
    for start in range(len(linked)):
        if seen[start]:
            continue
        front = np.array([start])
        seen[start] = True
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & ~seen)
            seen[front] = True
            links += [(int(k), start) for k in front]
    return links


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text in chunks(batches):
        rows, hashes = shingle_sets(text)
        sizes = np.bincount(rows, minlength=len(text))
        full = np.flatnonzero(sizes)
        keys, prints = np.zeros(len(text), dtype=np.int64), [None] * len(text)
        if len(full):
            firsts = np.searchsorted(rows, full)
            keys[full] = set_keys(hashes, firsts)
            for row, registers in zip(full, sketch(hashes, firsts), strict=True):
                prints[row] = registers.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(keys), pa.array(prints, type=pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "sketch"])


def set_keys(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, whatever the order of its members."""
    return mix(np.add.reduceat(mix(hashes), firsts)).view(np.int64)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for k in range(0, whole.num_rows, 4096):
            batch = whole.slice(k, 4096)
            registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
            bands = np.full((len(registers), BANDS), 1, dtype=np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for place in _BAND_PLACES.T:
                bands = mix(bands ^ (registers[:, place].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            keys = batch.column("set_key").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(bands.ravel().view(np.int64)), pa.array(np.repeat(keys, BANDS))], names=["band", "set_key"])


def likely_links(registers: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets between which a chain of high enough estimates leads.

    Every set is compared only with those not reached yet, so a group of like sets costs little.
    """
    links, rest, waiting = [], np.arange(len(sizes)), []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        own = waiting.pop()
        chance = chance_of_collision(sizes[rest], sizes[own])
        agree = (registers[rest] == registers[own]).mean(axis=1)
        found = (agree - chance) / np.maximum(1 - chance, 1e-9) >= MIN_ESTIMATE
        links += [(int(k), own) for k in rest[found]]
        waiting += rest[found].tolist()
        rest = rest[~found]
    return links


def _estimated(group: pa.Table) -> pa.Table:
    """Links between the sets of one band whose sketches are alike."""
    keys = group["set_key"].to_numpy()
    registers = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
    links = np.array(likely_links(registers, group["n_shingles"].to_numpy()), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})


def _in_pairs_of_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each group to ``blocks`` blocks and repeat its rows so that every pair of blocks ``i``, ``j`` is together."""
    blocked = members.join(members.groupBy(group).agg(blocks.cast("int").alias("blocks")), group).withColumn(
        "own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))
    return blocked.withColumn("pair", F.explode(others)).select(*members.columns, "pair.i", "pair.j")


def _confirm(group: pa.Table) -> pa.Table:
    """Links between the sets of one group whose full sets are similar enough."""
    group = group.combine_chunks()
    keys, sizes = group["set_key"].to_numpy(), group["n_shingles"].to_numpy()
    registers = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
    likely = estimate(registers, sizes) >= MIN_ESTIMATE
    np.fill_diagonal(likely, False)
    worth = np.flatnonzero(likely.any(axis=1))
    links: list[tuple[int, int]] = []
    if len(worth):
        rows, hashes = shingle_sets(Text(group["text"].combine_chunks().take(pa.array(worth))))
        # A repeated doc_id brings texts of other sets along, which are recognised by their key.
        own = np.zeros(len(worth), dtype=np.int64)
        full = np.unique(rows)
        own[full] = set_keys(hashes, np.searchsorted(rows, full)) if len(full) else 0
        right = own == keys[worth]
        linked = similar(rows, hashes, len(worth)) & right & right[:, None]
        links = [(int(keys[worth[a]]), int(keys[worth[b]])) for a, b in forest(linked)]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})


def _grouped(texts: DataFrame) -> DataFrame:
    """Group of every ``doc_id``: ``doc_id``, ``n_shingles``, ``root`` (the same in a group) and ``full`` (has words).

    Equal sets are handled as one. Sets that share a band of registers are compared by their sketches, and
    chains of high enough estimates form candidate groups, so texts that only have a template in common stay
    apart. Within a group, such pairs are confirmed on the full sets. A large band or group is cut
    into blocks, each pair of which is a task of its own, so every pair is looked at and no task
    holds more than two blocks. Tasks return a spanning forest, never all pairs.
    """
    spark = texts.sparkSession
    work = fs.new_run_dir(spark, "near-duplicates")
    texts.mapInArrow(_sketch_rows, "doc_id long, n_shingles long, set_key long, sketch binary").write.parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    # One document stands for each distinct set.
    usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                  F.first("sketch").alias("sketch")).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    bands = sets.select("set_key", "sketch").mapInArrow(_band_rows, "band long, set_key long")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("set_key").alias("first"), F.bit_xor(F.xxhash64("set_key")).alias("all"))
    # Copies share many bands; of those with the same members one is enough.
    telling = shared.filter("n > 1").groupBy("n", "first", "all").agg(F.min("band").alias("band")).select("band")
    near = bands.join(telling, "band").join(sets.select("set_key", "n_shingles", "sketch"), "set_key")
    near.write.parquet(f"{work}/near")
    compared = _in_pairs_of_blocks(spark.read.parquet(f"{work}/near"), "band", F.ceil(F.count("*") / BLOCK_SETS))
    groups = connected_components(compared.groupBy("band", "i", "j").applyInArrow(_estimated, "a long, b long"))

    members = sets.join(groups.withColumnRenamed("node", "set_key"), "set_key")
    members.write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    tasks = _in_pairs_of_blocks(members, "root", blocks).join(texts, "doc_id")
    links = tasks.groupBy("root", "i", "j").applyInArrow(_confirm, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "set_key")

    return sketches.join(linked, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"), (F.col("n_shingles") > 0).alias("full"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by a similarity of 0.75 or more between their runs of five words.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and
    ``kept`` (whether it is this document), one row for each row of ``docs``. A text of one to four
    words is one run; texts that are null, empty or blank are linked with nothing, and neither are
    rows with a null ``doc_id``, whose ``component_id`` is null and which are kept. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = _grouped(texts)
    smallest = labelled.filter("full and doc_id is not null").groupBy("root").agg(F.min("doc_id").alias("least_id"))
    joined = labelled.join(smallest, "root", "left")
    component = F.when(F.col("full") & F.col("doc_id").isNotNull(), F.col("least_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every group of near copies, the one with the smallest ``doc_id``, and all rows that are in none.

    Rows are judged by their texts, so a repeated ``doc_id`` keeps each text that is unlike the others, and of
    equal rows one stays. Texts without words stay. The rows are numbered in a copy in the shared folder.
    """
    path = f"{fs.new_run_dir(docs.sparkSession, 'numbered')}"
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    docs.select(F.monotonically_increasing_id().alias("number"), row).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    groups = _grouped(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").cast("string").alias("text"))).filter("full")
    members = groups.select("root", F.col("doc_id").alias("number")).join(numbered.select("number", F.col("row.doc_id").alias("id")), "number")
    place = F.struct(F.col("id").isNull(), "id", "number")
    first = members.groupBy("root").agg(F.min(place)["number"].alias("first"), F.count("*").alias("n")).filter("n > 1")
    dropped = members.join(first, "root").filter("number != first").select("number")
    return numbered.join(dropped, "number", "left_anti").select("row.*")
