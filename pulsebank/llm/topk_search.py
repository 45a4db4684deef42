"""Exact inner-product search over integer vectors with an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components are scaled by this and rounded down.
SCALE = 256
#: Vectors in one block of the index, and queries that visit a block together.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 256
#: Cells that a group of queries is copied to at least; each visits its own share of the blocks.
CELLS = 32
#: Quantised impact levels of a posting list.
LEVELS = 8


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and v, the components as integers; vectors that are null, empty or not finite are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    return rows.where((F.size("embedding") > 0) & ~bad).select("vec_id", whole.alias("v"))


def _pack(table: pa.Table) -> Iterator[tuple[int, bytes, bytes]]:
    """Vectors of one length at a time, in blocks: length, ids and components."""
    ids = table.column("vec_id").combine_chunks().to_numpy()
    lists = table.column("v").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), BLOCK_VECTORS):
            own = rows[at : at + BLOCK_VECTORS]
            yield int(size), ids[own].tobytes(), values[starts[own][:, None] + np.arange(size)].tobytes()


def _block_rows(blocks: Iterator[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    for size, ids, values in blocks:
        parts = [pa.array([size], pa.int32()), pa.array([ids], pa.binary()), pa.array([values], pa.binary())]
        yield pa.RecordBatch.from_arrays(parts, ["size", "ids", "vectors"])


class ImpactIndex:
    """Postings of a block of vectors, one per component, in segments of equal quantised impact.

    A component x counts by how far it lies above the least value of its dimension, for queries
    with a positive weight there, and by how far below the largest, for the others.  So impacts
    and weights are never negative, and postings that aren't read yet can only add to a score.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.impacts = np.concatenate([vectors - self.low, self.high - vectors], 1).astype(np.float64)
        self.step = max(1.0, float(self.impacts.max())) / LEVELS
        self.levels = np.minimum(self.impacts // self.step, LEVELS - 1)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and exact scores of all vectors that may be among its best `k`.

        own: which vectors (columns) are no candidates of which query (rows).
        """
        weights = np.concatenate([np.maximum(queries, 0), np.maximum(-queries, 0)], 1).astype(np.float64)
        least = np.zeros((len(queries), len(self.vectors)))
        least[own] = -np.inf
        k = min(k, len(self.vectors))
        for level in range(LEVELS - 1, -1, -1):
            least += weights @ np.where(self.levels == level, self.impacts, 0).T
            unread = self.levels < level
            most = least + weights @ np.where(unread, level * self.step, 0).T
            bar = np.partition(least, -k, 1)[:, -k, None]
            members = (most * (1 + 1e-12) + 1e-6 >= bar) & ~own
            if members.sum() <= 4 * k * len(queries) or not unread.any():
                break  # proof: every other vector's score stays below the k-th best
        for query, row in zip(queries, members):
            at = np.flatnonzero(row)
            yield at, self.vectors[at] @ query


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, ids, vectors, query_ids, queries = (c[row].as_py() for c in batch.columns)
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                index = ImpactIndex(np.frombuffer(vectors, np.int64).reshape(-1, size))
                queries = np.frombuffer(queries, np.int64).reshape(-1, size)
                found = []
                for at in range(0, len(queries), BLOCK_QUERIES):
                    names = query_ids[at : at + BLOCK_QUERIES]
                    for name, (where, scores) in zip(names, index.search(queries[at : at + BLOCK_QUERIES], names[:, None] == ids, k)):
                        best = np.lexsort((ids[where], -scores))[:k]
                        found.append(np.stack([np.full(len(best), name), ids[where[best]], scores[best]]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` vectors of highest inner product for each query, exactly: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; components are taken as floor(`SCALE` * x).  Equal
    scores rank by the smaller vec_id.  A query finds every vector of its own length but those
    with its own vec_id, and fewer than `k` rows if there are fewer.  Vectors that are null,
    empty or hold a null or non-finite component take no part.  A repeated row is found as often
    as it is there; a query id that repeats is searched once, with its smallest vector.

    The table is cut into blocks, each with an index of its own.  Queries visit all blocks in
    groups, so a task holds one block and one group, and each block returns `k` rows per query.
    The blocks that a group visits are dealt to cells, whose number grows with the table, so
    few queries on a large table still use many tasks.
    """
    rows = valid_vectors(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    groups = rows.count() // BLOCK_VECTORS + 1
    cells = vectors.count() // (8 * BLOCK_VECTORS) + CELLS

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        parts = pa.Table.from_batches(_block_rows(_pack(table)), pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))
        return parts.add_column(0, "visit", pa.array([key[0].as_py()] * len(parts), pa.int32()))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _block_rows(_pack(pa.Table.from_batches([batch])))

    asked = (
        rows.withColumn("visit", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
        .groupBy("visit")
        .applyInArrow(pack_group, "visit int, size int, ids binary, vectors binary")
        .withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    )
    blocks = valid_vectors(vectors).mapInArrow(pack_blocks, "size int, ids binary, vectors binary")
    dealt = blocks.withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int"))
    visits = dealt.withColumn("visit", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = (
        visits.join(asked, ["visit", "cell", "size"])
        .select("size", "ids", "vectors", "query_ids", "queries")
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
