"""Near-duplicate documents: an exact Jaccard self-join of word n-gram sets.

1. N-grams are counted in hashed cells over all texts.  The count orders them globally, rare
   ones first; it is the top of a 64-bit element, its hash the rest.
2. Equal sets become one.  By the prefix filter, two similar sets share one of their first few
   elements, so each set is dealt out by those, and sets that share one form a block.  Short
   sketches then show of most sets that share no more than a passage that nothing there is
   similar to them.
3. A prefix tree joins the whole sets of each block, in slices of bounded size (see `blocks`).
4. Connected components of what the slices found give each document its class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.blocks import SLICE_SETS, document_classes, exact_edges
from pulsebank.llm.storage import stored, workspace
from pulsebank.llm.text import Texts, ngram_hashes, text_slices

#: N-grams are counted in 2**22 cells, whatever the input.
CELL_BITS = 22
#: Cells whose counts are summed up in one group.
GROUP_CELLS = 1 << 17
#: Elements of set prefixes that are compared in one group.
GROUP_ELEMENTS = 500_000
#: An element that surely lies in so many sets is joined by plain grouping, which can be split.
HOT_SETS = 50_000

#: Bits of the sketch that shows for most pairs of sets that they differ too much.
SKETCH_BITS = 2048
#: Sets whose sketches are compared in one group.
GROUP_SETS = 20_000

_RANK = 1024  # ranks for each doubling of the count


def _rank(count: np.ndarray | float) -> np.ndarray:
    return np.floor(np.log2(np.asarray(count, np.float64) + 1) * _RANK).astype(np.int64)


def _sets(texts: Texts, n: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """The set of each text: different elements in global order."""
    hashes, first = ngram_hashes(texts, n)
    cells = ranks[(hashes & np.uint64(len(ranks) - 1)).astype(np.int64)]
    elements = (cells.astype(np.int64) << 48) | (hashes >> np.uint64(16)).astype(np.int64)
    for a, b in zip(first[:-1], first[1:]):
        own = np.sort(elements[a:b])
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _cell_ranks(docs: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """The rank of each counting cell, and the least element that is sure to be a hot one.

    Each task sends one array of counts for each group of cells.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                np.add.at(total, (ngram_hashes(texts, n)[0] & np.uint64(len(total) - 1)).astype(np.int64), np.uint32(1))
        groups = total.reshape(-1, GROUP_CELLS)
        used = np.flatnonzero(groups.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([groups[i].tobytes() for i in used], pa.binary())], ["part", "counts"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = 0, np.zeros(GROUP_CELLS, np.float64)
        for batch in parts:
            part = batch.column(0)[0].as_py()
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([_rank(total).astype(np.uint16).tobytes()]), pa.array([total.sum()])], ["part", "ranks", "total"])

    counted = docs.select("text").mapInArrow(count, "part long, counts binary")
    ranked = counted.groupBy("part").applyInArrow(add, "part long, ranks binary, total double").collect()
    ranks = np.zeros((1 << CELL_BITS) // GROUP_CELLS * GROUP_CELLS, np.uint16).reshape(-1, GROUP_CELLS)
    for part, own, _ in ranked:
        ranks[part] = np.frombuffer(own, np.uint16)
    mean = sum(r.total for r in ranked) / ranks.size
    return ranks.ravel(), int(_rank(4 * mean + HOT_SETS)) << 48


_SIGNATURES = "doc_id long, key long, size long, print binary, sketch binary, prefix array<long>"


def _signatures(docs: DataFrame, n: int, percent: int, ranks: np.ndarray, folder: str) -> DataFrame:
    """For each document the size of its set, a fingerprint and a sketch of it, and its prefix.

    A similar set shares at least `percent` / 100 of the elements, so it has one of the prefix.
    A bit of the sketch is the parity of the elements that fall on it.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                sizes, prints, sketches, prefixes = [], [], [], []
                for own in _sets(texts, n, table.value):
                    sizes.append(len(own))
                    prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    sketches.append(np.packbits(np.bincount(own & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1).tobytes())
                    prefixes.append(own[: len(own) - -(-percent * len(own) // 100) + 1])
                rows = batch.slice(texts.first, len(sizes))
                ends = np.cumsum([0, *map(len, prefixes)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(sketches, pa.binary()), lists],
                    ["doc_id", "key", "size", "print", "sketch", "prefix"],
                )

    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    return stored(rows.mapInArrow(run, _SIGNATURES), "signatures", folder)


def _deal(parts: int, hot: int):
    """Send each prefix element with its set's name and size to the element's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = (batch.column(i).to_numpy() for i in (0, 1))
            lists = batch.column(2)
            each = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            elements = lists.flatten().to_numpy()
            each, elements = each[elements < hot], elements[elements < hot]
            part = elements % parts
            order = np.argsort(part, kind="stable")
            part, each, elements = part[order], each[order], elements[order]
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(cuts[1:], len(part))
            blobs = ([c[a:b].tobytes() for a, b in zip(cuts, ends)] for c in (elements, names[each], sizes[each].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts]), *(pa.array(b, pa.binary()) for b in blobs)], ["part", "elements", "nodes", "sizes"])

    return run


def _meet(percent: int):
    """Sets of one group that share an element and may be similar by size, under the least name."""

    def run(table: pa.Table) -> pa.Table:
        columns = zip(("elements", "nodes", "sizes"), (np.int64, np.int64, np.int32))
        elements, nodes, sizes = (np.concatenate([np.frombuffer(x, kind) for x in table.column(c).to_pylist()]) for c, kind in columns)
        order = np.lexsort((sizes, elements))
        elements, nodes, sizes = elements[order], nodes[order], sizes[order].astype(np.int64)
        new = np.ones(len(order), bool)
        new[1:] = (elements[1:] != elements[:-1]) | (sizes[1:] * percent > sizes[:-1] * 100)
        cuts = np.flatnonzero(new)
        counts = np.diff(np.append(cuts, len(order)))
        blocks = np.repeat(np.minimum.reduceat(nodes, cuts), counts)
        pairs = np.unique(np.stack([nodes, blocks], 1)[np.repeat(counts, counts) > 1], axis=0)
        return pa.table({"node": pa.array(pairs[:, 0]), "block": pa.array(pairs[:, 1])})

    return run


def _blocks(nodes: DataFrame, percent: int, hot: int) -> DataFrame:
    """node and block: sets that share a prefix element are together in a block."""
    total = nodes.agg(F.sum(F.size("prefix"))).first()[0] or 0
    dealt = nodes.select("node", "size", "prefix").mapInArrow(
        _deal(total // GROUP_ELEMENTS + 1, hot), "part long, elements binary, nodes binary, sizes binary"
    )
    met = dealt.groupBy("part").applyInArrow(_meet(percent), "node long, block long")
    common = nodes.select("node", F.explode(F.filter("prefix", lambda x: x >= hot)).alias("element"))
    first = common.groupBy("element").agg(F.min("node").alias("block"))
    return met.union(common.join(first, "element").select("node", "block")).distinct()


def _alike(percent: int):
    """Of whole blocks, the sets with a partner in their block from which their sketch may not differ too much."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, nodes, sizes = (table.column(c).to_numpy() for c in ("block", "node", "size"))
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)
        kept = np.zeros(len(nodes), bool)
        near = np.arange(len(nodes) - 1)
        lag = 1
        while len(near := near[(near + lag < len(nodes))]) and len(near := near[blocks[near] == blocks[near + lag]]):
            # sketches differ in no more bits than the sets differ in elements
            differ = np.bitwise_count(bits[near] ^ bits[near + lag]).sum(1, dtype=np.int64)
            close = near[differ * (100 + percent) <= (100 - percent) * (sizes[near] + sizes[near + lag])]
            kept[close] = kept[close + lag] = True
            lag += 1
        return pa.table({"node": pa.array(nodes[kept]), "block": pa.array(blocks[kept])})

    return run


def _screened(blocks: DataFrame, nodes: DataFrame, percent: int, folder: str) -> DataFrame:
    """Blocks without the sets that only share a common passage; blocks of many slices stay as they are."""
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    sized = stored(blocks.join(sizes, "block"), "blocks", folder)
    parts = sized.count() // GROUP_SETS + 1
    small = sized.where(F.col("n") <= SLICE_SETS).select("block", "node", F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"))
    compared = small.join(nodes.select("node", "size", "sketch"), "node").groupBy("part").applyInArrow(_alike(percent), "node long, block long")
    return compared.union(sized.where(F.col("n") > SLICE_SETS).select("node", "block"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document: doc_id, n_shingles and component_id.

    A document's set holds its different n-grams of words, A-Z in lower case; words are separated
    by ASCII white space.  A text of fewer words has one n-gram, all its words.  Two documents
    are linked if their sets' Jaccard similarity is at least `percent` / 100, exactly; the
    component_id is the least doc_id reachable by links.  A document without words (or text) is
    linked with nothing.  Rows with the same doc_id are one document, with the links of each.
    A row without doc_id has no component_id.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    ranks, hot = _cell_ranks(docs, n)
    with workspace(docs.sparkSession, "ngram-join") as folder:
        signatures = _signatures(docs, n, percent, ranks, folder)
        sets = signatures.where("size > 0 and doc_id is not null").groupBy("print")
        nodes = sets.agg(F.min(F.struct("doc_id", "key", "size", "sketch", "prefix")).alias("first")).select("print", F.col("first.doc_id").alias("node"), "first.*")
        nodes = stored(nodes.drop("doc_id"), "nodes", folder)
        blocks = _screened(_blocks(nodes, percent, hot), nodes, percent, folder)
        table = docs.sparkSession.sparkContext.broadcast(ranks)
        edges = exact_edges(docs, nodes, blocks, lambda texts: _sets(texts, n, table.value), percent, folder)
        return stored(document_classes(signatures, nodes, edges), "classes")


def keep_one(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each class of `near_duplicates`, the one with the least doc_id.

    Of rows with the same doc_id one stays.  Rows without a doc_id belong to no class and stay.
    All columns are kept.
    """
    kept = near_duplicates(docs, n, percent).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))
