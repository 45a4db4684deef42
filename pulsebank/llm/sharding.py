"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each shard is numbered in so many independent parts.
SLOT_PARTS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to `shards` - 1) of each 64-bit key.

    Going from n to n + 1 shards moves a key only if it moves to the new shard, which happens
    to one key in n + 1.  No table of shards is needed.
    """
    state = keys.astype(np.uint64)
    found = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    todo = np.arange(len(state))
    while len(todo):
        found[todo] = jump[todo]
        state[todo] = state[todo] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[todo] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[todo] = ((found[todo] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        todo = todo[jump[todo] < shards]
    return found


def shard_of(key: Column, shards: int) -> Column:
    """Column form of `jump_hash` over any key; equal keys get equal shards, null is a key of its own."""

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in a shard and give it a gapless slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard, slot and
    grown_shard, the shard if there were one more.  Documents without an id share one key.  A
    repeated row gets a slot of its own.  Other columns of `docs` are not read.

    Slots are numbered inside `SLOT_PARTS` parts of each shard and then shifted by the rows of
    the earlier parts, so no task holds a whole shard.  A text's checksum takes part in the
    choice of the part: a repeated id with different texts is spread out.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    )
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("slot", F.row_number().over(inside).cast("long") - 1)
        .join(shifts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("shift")).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write all columns of `docs` as one Parquet folder per shard (`shard=0`, ...), keyed by doc_id.

    A column of `docs` named shard is replaced.
    """
    docs.withColumn("shard", shard_of(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)
