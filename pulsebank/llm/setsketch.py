"""Near-duplicate documents by SetSketch registers (Ertl, 2021), verified on whole sets.

1. A sketch has 256 registers.  For each register an element of the set draws an exponentially
   distributed number; the register keeps the least one, truncated to a power of a base close
   to 1.  Registers of a union are the greatest of its parts', so sketches can be merged, and two
   sets agree in a register about as often as their Jaccard similarity says.
2. Runs of six registers are bands.  Sets that agree in a band form a block.
3. For two sets of a block, the numbers of registers that are greater in one, greater in the other
   and equal give a joint likelihood of the similarity.  A set stays in its block if there is a
   partner with which a sufficient similarity isn't all but ruled out.
4. Whole sets are compared in the blocks that are left, so every link is exact.

A pair at the least similarity agrees in some band but for three cases in a million, with 80
percent as that similarity; more similar ones are missed less often.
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
from pulsebank.llm.text import Texts, mix, ngram_hashes, text_slices

REGISTERS = 256
BAND = 6
#: Register values are minima in powers of this base, from `SPREAD` down.
BASE = 1.001
SPREAD = 20.0
#: A pair is ruled out if another similarity explains its registers e**16 times better.
RULED_OUT = 16.0
#: Sets whose sketches are compared in one group.
GROUP_SETS = 20_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _flat_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of all texts of a slice, sorted within each text, and each text's first."""
    hashes, first = ngram_hashes(texts, n)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def shingle_sets(texts: Texts, n: int) -> Iterator[np.ndarray]:
    """The set of each text: its different n-grams as sorted 64-bit elements."""
    hashes, first = _flat_sets(texts, n)
    for a, b in zip(first[:-1], first[1:]):
        yield np.sort(hashes[a:b].view(np.int64))


def _level(x: np.ndarray | float) -> np.ndarray:
    """Register value of a minimum: the number of its power of the base."""
    return np.floor(1 - np.log(np.maximum(x, 1e-300) / SPREAD) / np.log(BASE)).clip(0, 65535).astype(np.int64)


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of several sets, given their elements one set after the other.

    An element's draws for all registers are one from each of 256 equally likely intervals, least
    interval first, in an order of registers of its own.  So an element is done as soon as its next
    interval can't change any register of its set, after a few draws if the set is large.
    """
    n = len(first) - 1
    registers = np.zeros(n * REGISTERS, np.int64)
    owner = np.repeat(np.arange(n), np.diff(first))
    start = hashes & np.uint64(REGISTERS - 1)
    stride = (hashes >> np.uint64(8)) | np.uint64(1)
    state = hashes.copy()
    for turn in range(REGISTERS):
        state = state + _STEP
        drawn = (mix(state) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        level = _level(-np.log1p(-(turn + drawn) / REGISTERS))
        register = ((start + np.uint64(turn) * stride) & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.maximum.at(registers, owner * REGISTERS + register, level)
        if turn % 4 == 3 and turn + 1 < REGISTERS:
            ceiling = _level(-np.log1p(-(turn + 1) / REGISTERS))
            going = (registers.reshape(n, REGISTERS).min(1) < ceiling)[owner]
            owner, start, stride, state = owner[going], start[going], stride[going], state[going]
            if not len(owner):
                break
    return registers.reshape(n, REGISTERS).astype(np.uint16)


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    """For each document the size of its set, a fingerprint of it, and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                hashes, first = _flat_sets(texts, n)
                sizes = np.diff(first)
                prints = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(first[:-1], first[1:])]
                registers = pa.array([r.tobytes() for r in sketches(hashes, first)], pa.binary())
                rows = batch.slice(texts.first, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(sizes), pa.array(prints, pa.binary()), registers],
                    ["doc_id", "key", "size", "print", "registers"],
                )

    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    return rows.mapInArrow(run, "doc_id long, key long, size long, print binary, registers binary")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and a hash of each of its bands."""
    count = REGISTERS // BAND
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(len(batch), REGISTERS)
        parts = registers[:, : count * BAND].reshape(len(batch), count, BAND).astype(np.uint64)
        hashes = np.arange(count, dtype=np.uint64)[None].repeat(len(batch), 0)
        for i in range(BAND):
            hashes = mix(hashes * _STEP + parts[:, :, i])
        nodes = np.repeat(batch.column(0).to_numpy(), count)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(hashes.ravel().view(np.int64))], ["node", "band"])


def _blocks(nodes: DataFrame) -> DataFrame:
    """node and block: sets that agree in a band are together in a block, named by the least."""
    bands = nodes.select("node", "registers").mapInArrow(_bands, "node long, band long")
    shared = bands.groupBy("band").agg(F.min("node").alias("block"), F.count("*").alias("n")).where("n > 1")
    return bands.join(shared, "band").select("node", "block").distinct()


def _share(x: np.ndarray) -> np.ndarray:
    """Probability that the elements that only one set has, a share `x` of the union, raise a register."""
    return -np.log1p(-x.clip(1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)


def possible(more: np.ndarray, less: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sets may have the given similarity, by the likelihood of their registers.

    `more` and `less` count the registers that are greater in the first and in the second set.
    """
    u = sizes / (sizes + others)
    v = 1 - u
    least = percent / 100

    def likelihood(similarity: np.ndarray | float) -> np.ndarray:
        up, down = _share(u - v * similarity), _share(v - u * similarity)
        return more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log1p(-np.minimum(up + down, 1 - 1e-12))

    at_least = likelihood(least)
    best = np.max([likelihood(least * i / 16) for i in range(16)], axis=0)
    fits = np.minimum(sizes, others) * 100 >= percent * np.maximum(sizes, others)
    return fits & (best - at_least <= RULED_OUT)


def _likely(percent: int):
    """Of whole blocks, the sets that may have a similar partner in their block."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, nodes, sizes = (table.column(c).to_numpy() for c in ("block", "node", "size"))
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(len(nodes), REGISTERS)
        kept = np.zeros(len(nodes), bool)
        near = np.arange(len(nodes) - 1)
        lag = 1
        while len(near := near[near + lag < len(nodes)]) and len(near := near[blocks[near] == blocks[near + lag]]):
            one, two = registers[near], registers[near + lag]
            likely = near[possible((one > two).sum(1), (one < two).sum(1), sizes[near], sizes[near + lag], percent)]
            kept[likely] = kept[likely + lag] = True
            lag += 1
        return pa.table({"node": pa.array(nodes[kept]), "block": pa.array(blocks[kept])})

    return run


def _screened(blocks: DataFrame, nodes: DataFrame, percent: int, folder: str) -> DataFrame:
    """Blocks without the sets that are like nothing there; blocks of many slices stay as they are."""
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    sized = stored(blocks.join(sizes, "block"), "blocks", folder)
    parts = sized.count() // GROUP_SETS + 1
    small = sized.where(F.col("n") <= SLICE_SETS).select("block", "node", F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"))
    compared = small.join(nodes.select("node", "size", "registers"), "node").groupBy("part").applyInArrow(_likely(percent), "node long, block long")
    return compared.union(sized.where(F.col("n") > SLICE_SETS).select("node", "block"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document: doc_id, n_shingles, component_id and kept.

    A document's set holds its different n-grams of words, A-Z in lower case; words are separated
    by ASCII white space.  A text of fewer words has one n-gram, all its words.  Two documents are
    linked if their sets' Jaccard similarity is at least `percent` / 100; the component_id is the
    least doc_id reachable by links, and only that document is kept.  A document without words (or
    text) is linked with nothing.  Rows with the same doc_id are one document, with the links of
    each.  A row without doc_id has no component_id and is kept.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    with workspace(docs.sparkSession, "setsketch") as folder:
        signatures = stored(_signatures(docs, n), "signatures", folder)
        sets = signatures.where("size > 0 and doc_id is not null").groupBy("print")
        nodes = sets.agg(F.min(F.struct("doc_id", "key", "size", "registers")).alias("first"))
        nodes = stored(nodes.select("print", F.col("first.doc_id").alias("node"), "first.key", "first.size", "first.registers"), "nodes", folder)
        blocks = _screened(_blocks(nodes), nodes, percent, folder)
        edges = exact_edges(docs, nodes, blocks, lambda texts: shingle_sets(texts, n), percent, folder)
        classes = document_classes(signatures, nodes, edges)
        kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
        return stored(classes.withColumn("kept", kept), "classes")
