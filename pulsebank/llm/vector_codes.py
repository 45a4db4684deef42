"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by ball k-means.  The vectors assigned to an entry form a ball around it.
By the triangle inequality another entry can be as near to a member only if it lies within twice
the member's distance, so

* the radius of the ball, the distance of its farthest member, names the neighbour entries;
* members nearer than half the way to the nearest neighbour are the stable core and stay;
* the others lie in rings, each with its own number of nearest neighbours to be compared with.

All components are whole numbers and all distances are exact, so the result doesn't depend on how
Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.storage import remove, stored, workspace

#: Members of a ball that are compared with the same neighbours.
RING_ROWS = 64
#: Components stay below this, so that squared distances are exact in 64-bit floats.
LARGEST = 1 << 22
#: Rows with the same label that are summed up apart from each other.
LABEL_SHARES = 32

_STATE = "vec_id long, label string, parts array<int>, codes binary"


class Compressed(NamedTuple):
    """vec_id, label, code and error of every vector, and the codebooks (part, entry, component)."""

    codes: DataFrame
    codebooks: np.ndarray


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and `parts`, the components times `scale`, rounded down.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), whole.alias("parts"))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as an array of part, row and component."""
    values = column.flatten().to_numpy().reshape(len(column), parts, -1)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST} after scaling")
    return values.transpose(1, 0, 2).astype(np.float64)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries."""
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Number of the nearest entry for each point; of equally near ones the lowest."""
    blocks = (points[at : at + 4096] for at in range(0, len(points), 4096))
    return np.concatenate([np.zeros(0, np.int64), *(_squares(b, entries).argmin(1) for b in blocks)])


class Balls:
    """The entries of one codebook with their neighbours by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = _squares(entries, entries)
        np.fill_diagonal(gaps, np.inf)
        self.neighbours = gaps.argsort(1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1)

    def reassign(self, points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance, given the entry it had before."""
        codes = codes.astype(np.int64)
        away = ((points - self.entries[codes]) ** 2).sum(1)
        order = np.lexsort((away, codes))
        edges = np.searchsorted(codes[order], np.arange(len(self.entries) + 1))
        found = codes.copy()
        for entry in np.flatnonzero(np.diff(edges)):
            ball = order[edges[entry] : edges[entry + 1]]
            rings = np.searchsorted(self.gaps[entry], 4 * away[ball], side="right")
            for at in range(int(np.searchsorted(rings, 1)), len(ball), RING_ROWS):
                ring = ball[at : at + RING_ROWS]
                rivals = np.sort(np.append(self.neighbours[entry, : rings[at + len(ring) - 1]], entry))
                squares = _squares(points[ring], self.entries[rivals])
                best = squares.argmin(1)
                found[ring] = rivals[best]
                away[ring] = squares[np.arange(len(ring)), best]
        return found, away


def _assign(codebooks: np.ndarray):
    """Give every part its nearest entry; a row without codes compares all entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(entries) for entries in codebooks.astype(np.float64)]
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("parts"), len(balls))
            if batch.column("codes").null_count:
                before = [nearest(p, b.entries) for p, b in zip(points, balls)]
            else:
                before = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(len(batch), -1).T
            codes, away = zip(*(b.reassign(p, c) for p, b, c in zip(points, balls, before)))
            packed = [row.tobytes() for row in np.stack(codes, 1).astype(np.uint8)]
            errors = pa.array(sum(away).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary()), errors], [*batch.schema.names[:4], "error"])

    return run


def _totals(shape: tuple[int, int, int]):
    """Sums of the components, and the number, of the parts at each entry: one set a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for part, points in enumerate(_matrix(batch.column("parts"), parts)):
                order = codes[:, part].argsort(kind="stable")
                used, first = np.unique(codes[order, part], return_index=True)
                if len(used):
                    total[part, used, :width] += np.add.reduceat(points[order], first).astype(np.int64)
                    total[part, used, width] += np.diff(np.append(first, len(order)))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    return run


def _moved(codebooks: np.ndarray, rows: DataFrame) -> np.ndarray:
    """Each entry in the middle of its parts, rounded down; an entry without parts stays."""
    parts, entries, width = codebooks.shape
    sums = rows.select("parts", "codes").mapInArrow(_totals(codebooks.shape), "cell long, total long")
    cells = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Compressed:
    """Train one codebook for each of `parts` equal parts of the vectors, and encode all vectors.

    `vectors` has vec_id, embedding and label; other columns are not read.  Rows whose embedding is
    null or has a null or non-finite component are left out; the others have one length, which
    `parts` divides.  Components are multiplied by `scale` and rounded down.  A codebook starts as
    the parts of the `entries` (256 at most) least vec_ids, of equal ones the lesser vectors; there
    are fewer entries if there are fewer rows.  Each round assigns all parts and moves the entries.

    Returns the codes (vec_id, label as text, code in hexadecimal, error: the squared distance to
    what the code stands for) and the codebooks.  A repeated row is encoded, and counts, each time.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale)
    first = whole.orderBy("vec_id", "parts").limit(entries).select("parts").toArrow().column(0).combine_chunks()
    codebooks = _matrix(first, parts).astype(np.int64) if len(first) else np.zeros((parts, 0, 0), np.int64)
    with workspace(spark, "vector-codes") as folder:
        rows = whole.withColumn("codes", F.lit(None).cast("binary"))
        for turn in range(rounds if len(first) else 0):
            rows = stored(rows.mapInArrow(_assign(codebooks), f"{_STATE}, error long").drop("error"), "codes", f"{folder}/{turn}")
            if turn:
                remove(spark, f"{folder}/{turn - 1}")
            codebooks = _moved(codebooks, rows)
        coded = rows.mapInArrow(_assign(codebooks), f"{_STATE}, error long")
        return Compressed(stored(coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"), "vector-codes"), codebooks)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Encoded vectors with `label_error`, the error of all rows with the same label; null is a label.

    A frequent label is dealt out in shares, for the sums and for the join back.
    """
    share = F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_SHARES))
    dealt = codes.withColumn("_share", share)
    sums = dealt.groupBy("label", "_share").agg(F.sum("error").alias("error")).groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.select(F.col("label").alias("_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))).alias("_of"))
    found = dealt.join(sums, dealt["label"].eqNullSafe(sums["_label"]) & (dealt["_share"] == sums["_of"]))
    return found.select(*codes.columns, "label_error")


def decode(codes: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """vec_id and the embedding that each code stands for."""
    parts = codebooks.shape[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = np.frombuffer(bytes.fromhex("".join(batch.column(1).to_pylist())), np.uint8).reshape(-1, parts)
            values = codebooks[np.arange(parts), picked].reshape(len(batch), -1) / scale
            ends = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values.ravel())], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(run, "vec_id long, embedding array<double>")
