"""Exact search for the vectors with the highest inner products, by a join of Voronoi cells.

Every vector belongs to the cell of its nearest pivot. A summary of each cell (its size, its radius and
the members closest to its pivot) gives a score that the best matches of a cell's queries reach in any
case. Vectors that can't reach it aren't sent to those queries. What is left is compared in blocks of
bounded size, so neither a full cell nor vectors without any structure end in one large task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.sources import fs

PIVOTS = 128
BLOCK_ROWS = 8192
BLOCK_NUMBERS = 1 << 22
_SCORES_AT_ONCE = 1 << 21
_ASSIGNED = "vec_id long, vec array<double>, is_query boolean, cell int, distance double"
_DEALT = "queries int, data int, is_query boolean, vec_id long, vec array<double>"


class Blocks(NamedTuple):
    """Cells packed into blocks: the first block of each cell, and over how many it is spread."""

    first: np.ndarray
    parts: np.ndarray
    count: int

    def of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The block of each row; rows of a spread cell are dealt out by their ids."""
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        return self.first[cells] + spread % self.parts[cells]

    def members(self) -> np.ndarray:
        """Whether a block (line) holds rows of a cell (column)."""
        own = np.arange(self.count)[:, None]
        return (own >= self.first) & (own < self.first + self.parts)


def pack(sizes: np.ndarray, order: np.ndarray, most: int) -> Blocks:
    """Put neighbouring cells together while they have ``most`` rows at most, and spread larger ones."""
    first, parts = np.zeros(len(sizes), dtype=np.int64), np.ones(len(sizes), dtype=np.int64)
    block, filled = 0, 0
    for cell in order:
        n = int(sizes[cell])
        if filled and filled + n > most:
            block, filled = block + 1, 0
        first[cell], parts[cell] = block, max(1, -(-n // most))
        if n > most:
            block, filled = block + int(parts[cell]), 0
        else:
            filled += n
    return Blocks(first, parts, block + (filled > 0 or block == 0))


def chain(pivots: np.ndarray) -> np.ndarray:
    """An order in which each pivot is followed by the nearest one that is left."""
    left, order = np.ones(len(pivots), dtype=bool), [0]
    left[0] = False
    while left.any():
        away = ((pivots - pivots[order[-1]]) ** 2).sum(axis=1)
        order.append(int(np.where(left, away, np.inf).argmin()))
        left[order[-1]] = False
    return np.array(order)


def score_floor(pivots: np.ndarray, radius: np.ndarray, closest: list[np.ndarray], k: int) -> np.ndarray:
    """For each cell of queries, a score that the best ``k`` matches of all its queries reach.

    With q = p + dq and x = r + dx for their pivots p and r, the inner product is at least
    p·r - |p||dx| - |dq||r| - |dq||dx|. ``closest`` has the distances |dx| of some members of each cell; one
    more than ``k`` of them must reach the floor, as a query may be among them.
    """
    norms = np.linalg.norm(pivots, axis=1)
    floors = np.full(len(pivots), -np.inf)
    for cell, pivot in enumerate(pivots):
        found = np.concatenate([
            pivot @ other - norms[cell] * near - radius[cell] * (norms[o] + near) for o, (other, near) in enumerate(zip(pivots, closest, strict=True))])
        if len(found) > k:
            floors[cell] = np.partition(found, len(found) - k - 1)[len(found) - k - 1]
    return floors


def best_matches(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the best ``k`` for each query; of equal scores the smaller ids.

    ``ids`` must ascend. Vectors with the query's own id are left out. Products are taken in the smallest
    type that holds them exactly.
    """
    largest = np.sqrt((queries ** 2).sum(axis=1).max(initial=0) * (data ** 2).sum(axis=1).max(initial=0))
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    data, queries = data.astype(kind).T, queries.astype(kind)
    found = []
    for start in range(0, len(queries), step := max(1, _SCORES_AT_ONCE // max(1, len(ids)))):
        own = query_ids[start:start + step]
        scores = queries[start:start + step] @ data
        allowed = own[:, None] != ids
        if len(ids) > k:
            lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
            ranked = np.where(allowed, scores, lowest)
            least = np.partition(ranked, len(ids) - k, axis=1)[:, len(ids) - k][:, None]
            above = ranked > least
            ties = (ranked == least) & allowed
            allowed = above | (ties & (np.cumsum(ties, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)))
        row, at = np.nonzero(allowed)
        found.append((own[row], ids[at], scores[row, at].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """List entries as the lines of a matrix, with zeros behind the shorter ones."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_components(vector: str, scale: int) -> Column:
    """floor(``scale`` * x) of each component x, or null for a vector with a null or non-finite one."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(F.col(vector).cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, scaled)


def nearest(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id``, ``vec`` (an array of whole numbers) and ``is_query``; other columns are
    ignored. All rows are searched. Equal scores are ranked by ``vec_id``, and a query with fewer than ``k``
    other vectors gets all of them. Shorter vectors count as if they ended in zeros. Rows with a null
    ``vec_id`` or ``vec`` take no part. A repeated ``vec_id`` isn't merged: each of its rows can be found, none
    of them by its own id, and the best of all its query rows are ranked together.
    """
    spark = vectors.sparkSession
    work = fs.new_run_dir(spark, "nearest")
    usable = vectors.filter("vec_id is not null and vec is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vec").cast("array<double>").alias("vec"), F.coalesce("is_query", F.lit(False)).alias("is_query"))
    width = usable.agg(F.max(F.size("vec"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = usable.orderBy(F.xxhash64("vec_id", "vec")).limit(2 * PIVOTS).select("vec").toArrow()["vec"].combine_chunks()
    pivots = np.unique(_vectors(chosen, width), axis=0)[:PIVOTS]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (pivots ** 2).sum(axis=1)
        for batch in batches:
            rows = _vectors(batch.column("vec"), width)
            away = norms - 2 * rows @ pivots.T
            cells = away.argmin(axis=1)
            distance = np.linalg.norm(rows - pivots[cells], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32)), pa.array(distance)],
                                             names=[*batch.schema.names, "cell", "distance"])

    usable.mapInArrow(assign, _ASSIGNED).write.parquet(f"{work}/cells")
    assigned = spark.read.parquet(f"{work}/cells")

    # Everything the driver gets has at most one row for each pivot and place.
    summary = assigned.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"),
                                           F.max(F.when(F.col("is_query"), F.col("distance"))).alias("radius"),
                                           F.max("distance").alias("extent")).toPandas()
    place = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    close = assigned.select("cell", "distance").withColumn("place", place).filter(F.col("place") <= k + 1).toPandas()
    sizes, queries, radius, extent = np.zeros((4, len(pivots)))
    for values, name in ((sizes, "n"), (queries, "queries"), (radius, "radius"), (extent, "extent")):
        values[summary["cell"]] = summary[name].fillna(0)
    closest = [close["distance"].to_numpy()[close["cell"] == c] for c in range(len(pivots))]
    # A little room for the rounding of distances.
    floors = score_floor(pivots, radius, closest, k)
    floors -= 1e-6 * np.abs(np.where(np.isfinite(floors), floors, 0)) + 1e-3
    order, most = chain(pivots), max(1, min(BLOCK_ROWS, BLOCK_NUMBERS // max(width, 1)))
    query_blocks, data_blocks = pack(queries, order, most), pack(sizes, order, most)
    asks = query_blocks.members() & (queries > 0)
    # The highest score that a query of one cell (line) can have with a vector of another, and who meets whom.
    norms = np.linalg.norm(pivots, axis=1)
    highest = pivots @ pivots.T + norms[:, None] * extent + radius[:, None] * (norms + extent)
    meets = (asks.astype(int) @ ((highest >= floors[:, None]) & (sizes > 0)).astype(int) @ data_blocks.members().T.astype(int)) > 0

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(part: pa.RecordBatch, to_queries: np.ndarray, to_data: np.ndarray, query: bool) -> pa.RecordBatch:
            columns = [pa.array(to_queries.astype(np.int32)), pa.array(to_data.astype(np.int32)), pa.array(np.full(len(part), query)), *part.columns[:2]]
            return pa.RecordBatch.from_arrays(columns, names=["queries", "data", "is_query", "vec_id", "vec"])

        for batch in batches:
            rows, cells, ids = _vectors(batch.column("vec"), width), batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy()
            reach = rows @ pivots.T + np.linalg.norm(rows, axis=1)[:, None] * radius
            block = data_blocks.of(cells, ids)
            for b in range(query_blocks.count):
                at = np.flatnonzero((reach >= floors)[:, asks[b]].any(axis=1))
                yield sent(batch.take(pa.array(at)), np.full(len(at), b), block[at], False)
            at = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
            own, asking = query_blocks.of(cells, ids)[at], batch.take(pa.array(at))
            for b in range(data_blocks.count):
                some = np.flatnonzero(meets[own, b])
                yield sent(asking.take(pa.array(some)), own[some], np.full(len(some), b), True)

    def solve(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        asking = group["is_query"].to_numpy()
        rows, ids = _vectors(group["vec"].combine_chunks(), width), group["vec_id"].to_numpy()
        found = best_matches(rows[asking], ids[asking], rows[~asking], ids[~asking], k) if asking.any() and not asking.all() else ([], [], [])
        return pa.table({name: pa.array(c, type=pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), found, strict=True)})

    best = assigned.mapInArrow(deal, _DEALT).groupBy("queries", "data").applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
