"""Exact links between the sets of documents that a candidate search has put into common blocks.

Blocks are cut into slices of bounded size, and whole sets are compared slice by slice.  All
slices of a block hold its first set.  Sets that aren't connected to it there visit the block's
other slices, in slices of their own.  So no pair is missed, no group holds more than two slices,
and sets that are known to be connected aren't compared in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.components import connected_components
from pulsebank.llm.prefix_tree import PrefixTree
from pulsebank.llm.storage import stored
from pulsebank.llm.text import Texts, text_slices

#: Sets in a slice of a block.
SLICE_SETS = 256

#: Makes the sets of a slice of texts: sorted arrays of 64-bit elements.
SetMaker = Callable[[Texts], Iterator[np.ndarray]]

_LINKS = "block long, slices int, slice int, a long, b long, alone boolean"


def _places(blocks: DataFrame) -> DataFrame:
    """Deal each block's sets to slices; its first set goes to all of them."""
    slices = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    slices = slices.select("block", F.ceil(F.col("n") / SLICE_SETS).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("slices") - 1)
    placed = blocks.join(slices, "block").withColumn("slice", F.when(F.col("node") == F.col("block"), everywhere).otherwise(F.array(own)))
    return placed.groupBy("node").agg(F.collect_list(F.struct("block", "slices", "slice")).alias("places"))


def _ship(docs: DataFrame, places: DataFrame, sets: SetMaker) -> DataFrame:
    """The sets of all slices: block, slices, slice, node and elements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                rows = batch.slice(texts.first, len(texts.offsets) - 1)
                packed = [own.tobytes() for own in sets(texts)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(packed, pa.binary())], ["node", "places", "elements"])

    texts = docs.select(F.col("doc_id").alias("node"), F.xxhash64("text").alias("key"), "text")
    rows = texts.join(places, ["node", "key"]).select("node", "places", "text")
    shipped = rows.mapInArrow(run, "node long, places array<struct<block:long,slices:int,slice:array<int>>>, elements binary")
    each = shipped.select("node", "elements", F.explode("places").alias("place"))
    return each.select("place.block", "place.slices", F.explode("place.slice").alias("slice"), "node", "elements")


def _link(percent: int):
    """Join the sets of one slice: each with the least one that it is connected to."""

    def run(table: pa.Table) -> pa.Table:
        block, slices, part = (table.column(c)[0].as_py() for c in ("block", "slices", "slice"))
        nodes = table.column("node").to_numpy()
        order = np.lexsort((nodes, nodes != block))
        nodes = nodes[order]
        sets = table.column("elements").take(pa.array(order)).to_pylist()
        labels = PrefixTree([np.frombuffer(s, np.int64) for s in sets], percent).components()
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, labels, nodes)
        alone = (labels != labels[0]) & (slices > 1)
        n = len(nodes)
        columns = {"block": [block] * n, "slices": [slices] * n, "slice": [part] * n, "a": nodes, "b": least[labels], "alone": alone}
        return pa.table({name: pa.array(c) for name, c in columns.items()}).cast(pa.schema([("block", pa.int64()), ("slices", pa.int32()), ("slice", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("alone", pa.bool_())]))

    return run


def _visits(sets: DataFrame, guests: DataFrame) -> DataFrame:
    """Each slice of a block once for each slice of guests, with the guests from its other slices."""
    groups = guests.groupBy("block").agg(F.ceil(F.count("*") / SLICE_SETS).cast("int").alias("parties"))
    party = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parties")).cast("int")
    each_party = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    columns = ["block", "slices", "slice", "party", "node", "elements"]
    hosts = sets.join(groups, "block").withColumn("party", each_party).select(*columns)
    known = sets.join(guests.join(groups, "block"), ["block", "node"]).withColumn("party", party)
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s != F.col("slice"))
    return hosts.unionByName(known.withColumn("slice", F.explode(others)).select(*columns))


def exact_edges(docs: DataFrame, nodes: DataFrame, blocks: DataFrame, sets: SetMaker, percent: int, folder: str) -> DataFrame:
    """Edges a, b that connect the sets of every block as their similar pairs do.

    `nodes` names each different set by a doc_id (`node`) and the hash of that row's text (`key`);
    `blocks` lists node and block, the block being its least node.  Two sets are similar if their
    Jaccard similarity is at least `percent` / 100.
    """
    places = _places(blocks).join(nodes.select("node", "key"), "node")
    shipped = stored(_ship(docs, places, sets), "sets", folder)
    linked = stored(shipped.groupBy("block", "slice").applyInArrow(_link(percent), _LINKS), "links", folder)
    guests = linked.where("alone").select("block", F.col("a").alias("node")).distinct()
    if guests.isEmpty():
        return linked.select("a", "b")
    visits = _visits(shipped.where("slices > 1"), guests)
    met = visits.groupBy("block", "slice", "party").applyInArrow(_link(percent), _LINKS)
    return linked.select("a", "b").union(met.select("a", "b"))


def document_classes(signatures: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `signatures` (doc_id, size, print).

    `nodes` holds print and node of each different set.  A row without a doc_id has no component_id.
    """
    classes = connected_components(edges)
    labels = nodes.select("print", "node").join(classes, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    known = signatures.select("doc_id", "size", "print").join(labels, "print", "left")
    return known.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
