"""Line deduplication over an index that takes documents in and lets them go again.

The index has two parts, both in one folder and both split by the hash of a line's key:
exact reference counts (which document holds which key, as a log of changes) decide; a cuckoo
filter per shard answers for lines that the index has never seen without reading the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebank.llm.cuckoo import CuckooFilter
from pulsebank.llm.storage import stored, workspace, written
from pulsebank.llm.text import BYTE_BASE, FOLD, SPACE, Texts, WORD_BASE, mix, powers, raw_texts, text_slices

#: Shorter keys (in code points) are never taken out.
LEAST_CHARS = 20
#: A key is repeated if so many documents hold it.
LEAST_DOCS = 3
SHARDS = 256

_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def line_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line of a slice: its text, its key as two 64-bit hashes, and its key's code points.

    A key is the line without outer ASCII white space, with A-Z in lower case.
    """
    data, offsets = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 10)
    # every text ends a line as well; a break belongs to the text that it stands in
    stops = np.concatenate([breaks, offsets[1:]])
    owner = np.concatenate([np.searchsorted(offsets, breaks, "right") - 1, np.arange(len(offsets) - 1)])
    order = np.lexsort((np.arange(len(stops)) >= len(breaks), stops, owner))
    stops, owner = stops[order], owner[order]
    starts = np.empty_like(stops)
    starts[1:] = stops[:-1] + 1
    first = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
    starts[first] = offsets[:-1]
    solid = np.flatnonzero(~SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, stops)
    full = low < high
    starts, stops = starts.copy(), stops.copy()
    starts[full], stops[full] = solid[low[full]], solid[high[full] - 1] + 1
    stops[~full] = starts[~full]
    codes = _CODES[FOLD[data]]
    hashes = []
    for base in (BYTE_BASE, WORD_BASE):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * powers(base, len(data)), dtype=np.uint64, out=sums[1:])
        hashes.append(mix((sums[stops] - sums[starts]) * powers(base, len(data) + 1, inverse=True)[starts]))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return owner, np.stack(hashes, 1).view(np.int64), chars[stops] - chars[starts]


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for texts in text_slices(batch.column(1)):
            owner, keys, chars = line_keys(texts)
            long = chars >= LEAST_CHARS
            rows = np.unique(np.column_stack([ids[texts.first + owner[long]], keys[long]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows[:, 1], rows[:, 2], rows[:, 0])], ["key", "check", "doc_id"])


_FILTERS = "shard int, size int, tables binary"


def _filter(rows: pa.Table) -> CuckooFilter | None:
    return CuckooFilter.from_bytes(rows.column("size")[0].as_py(), rows.column("tables")[0].as_py()) if len(rows) else None


def _screen(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The keys of one shard that its filter may hold."""
    known = _filter(filters)
    own = keys.column("key").to_numpy().view(np.uint64)
    return keys.select(["key"]).filter(pa.array(known.may_hold(own) if known else np.zeros(len(own), bool)))


def _update(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Add to one shard's filter the keys with n = 1, and take out those with n = -1."""
    known = _filter(filters) or CuckooFilter(2 * len(keys))
    shard = (keys if len(keys) else filters).column("shard")[0]
    own, n = keys.column("key").to_numpy().view(np.uint64), keys.column("n").to_numpy()
    known.remove(own[n < 0])
    known.add(own[n > 0])
    values = ([shard.as_py()], [known.size], [known.to_bytes()])
    return pa.table([pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.int32(), pa.binary()))], ["shard", "size", "tables"])


class LineIndex:
    """Which documents hold which lines; documents come and go by `add` and `remove`.

    Documents are named by doc_id, and rows with the same one are one document.  Rows without a
    doc_id are left out.  A document must be removed with the text that it was added with.

    The index lives in its folder and can be opened there again.  A change counts once both its
    parts are written; one that broke off is written anew by the next change.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.changes = spark, path, 0
        while written(spark, f"{path}/filters/{self.changes}"):
            self.changes += 1

    def references(self, changes: int | None = None) -> DataFrame:
        """The exact table after so many changes: a row for each key and document in the index."""
        logs = [f"{self.path}/references/{i}" for i in range(self.changes if changes is None else changes)]
        log = self.spark.read.schema("key long, check long, doc_id long, n int").parquet(*logs)
        return log.groupBy("key", "check", "doc_id").agg(F.sum("n").alias("n")).where("n > 0").drop("n")

    def _by_shard(self, keys: DataFrame):
        return keys.withColumn("shard", F.pmod("key", F.lit(SHARDS)).cast("int")).groupBy("shard")

    def _filters(self, changes: int):
        if changes:
            rows = self.spark.read.schema(_FILTERS).parquet(f"{self.path}/filters/{changes - 1}")
        else:
            rows = self.spark.createDataFrame([], _FILTERS)
        return rows.groupBy("shard")

    def known_keys(self, keys: DataFrame, changes: int | None = None) -> DataFrame:
        """Those of the different keys that a document in the index holds.

        Only keys that pass their shard's filter are looked up in the exact table.
        """
        changes = self.changes if changes is None else changes
        if not changes:
            return keys.limit(0)
        passed = self._by_shard(keys).cogroup(self._filters(changes)).applyInArrow(_screen, "key long")
        return passed.join(self.references(changes).select("key"), "key", "left_semi")

    def _change(self, docs: DataFrame, n: int) -> None:
        before = self.changes
        log = f"{self.path}/references/{before}"
        rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
        rows.mapInArrow(_references, "key long, check long, doc_id long").distinct().withColumn("n", F.lit(n)).write.mode("overwrite").parquet(log)
        keys = self.spark.read.parquet(log).select("key").distinct()
        self.changes += 1
        # a filter holds a key once, from its first document's arrival to its last one's removal
        held = self.known_keys(keys, before) if n > 0 else keys.join(self.references().select("key"), "key", "left_semi")
        turned = keys.join(held, "key", "left_anti") if before else keys
        filters = self._by_shard(turned.withColumn("n", F.lit(n))).cogroup(self._filters(before)).applyInArrow(_update, _FILTERS)
        filters.write.mode("overwrite").parquet(f"{self.path}/filters/{before}")

    def add(self, docs: DataFrame) -> None:
        """Take in documents that aren't in the index."""
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Let go of documents that are in the index: it is then as if they had never been added."""
        self._change(docs, -1)

    def repeated_lines(self, least: int = LEAST_DOCS) -> DataFrame:
        """What each document has to give up: doc_id and keys, the hashes of its repeated lines.

        A key that `least` documents hold stays in the one with the largest doc_id.
        """
        held = self.references()
        common = held.groupBy("key", "check").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= least)
        # read from a table, this side doesn't keep Spark from splitting the documents of a frequent line
        common = stored(common, "common-lines", self.path)
        return held.join(common, ["key", "check"]).where(F.col("doc_id") < F.col("keeper")).groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _drop(texts: pa.Array, keys: pa.Array) -> pa.Array:
    total, gone, kept = [], [], []
    for part in text_slices(texts):
        size = len(part.offsets) - 1
        owner, hashes, chars = line_keys(part)
        cuts = np.searchsorted(owner, np.arange(size + 1))
        lists = keys.slice(part.first, size).to_pylist()
        for k, text in enumerate(raw_texts(texts.slice(part.first, size))):
            own = slice(cuts[k], cuts[k + 1])
            total.append(cuts[k + 1] - cuts[k])
            drop = (chars[own] >= LEAST_CHARS) & np.isin(hashes[own, 0], lists[k]) if lists[k] else np.zeros(0, bool)
            gone.append(int(drop.sum()))
            kept.append(b"\n".join(line for line, d in zip(text.split(b"\n"), drop) if not d) if drop.any() else text)
    parts = [pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(parts, ["n_lines", "n_dropped", "kept_text"])


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add n_lines, n_dropped and kept_text, the text without the lines that `repeated` names.

    Other lines stay as they are, joined by a line feed; a null text is one empty line.  All
    columns are kept, but earlier ones with these names are replaced.
    """
    rows = docs.drop("n_lines", "n_dropped", "kept_text").select(F.struct("*").alias("row"), "doc_id")
    # one plan at any size: what is repeated grows with the corpus
    joined = rows.join(repeated.select("doc_id", "keys").hint("merge"), "doc_id", "left")
    # so marked, it isn't run once more for a later filter
    drop = F.arrow_udf(_drop, "n_lines long, n_dropped long, kept_text string").asNondeterministic()
    return joined.select("row", drop("row.text", "keys").alias("cut")).select("row.*", "cut.*")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """`drop_lines` for a corpus that is indexed for this purpose, below the checkpoint folder."""
    with workspace(docs.sparkSession, "lines") as folder:
        index = LineIndex(docs.sparkSession, folder)
        index.add(docs)
        repeated = stored(index.repeated_lines(), "repeated-lines")
    return drop_lines(docs, repeated)
