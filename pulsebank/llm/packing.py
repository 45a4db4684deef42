"""Packing of documents into training sequences without padding and without mixing documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.wordbpe import id_lists, merged_words

LONGEST = 4096
#: Rows that are encoded and sent back to Spark together.
ROWS = 1024
#: Sequence ids hold the exponent of the sequence's length from this bit on.
BUCKET_BIT = 59


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Cut a length into pieces of `longest`, a power of two, and then its rest's binary digits."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = LONGEST) -> DataFrame:
    """Cut every document into pieces whose lengths are powers of two; each piece is a sequence.

    A document is the ids of its whole text, then `end_id`; a null or empty text is `end_id`
    alone.  No sequence holds two documents, none needs padding, and none is longer than
    `longest`, a power of two.  Returns doc_id, start (the document's ids before the piece),
    length, ids array<int>, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (always 0).

    Sequences of one length form a bucket, from which a trainer draws its batches.  The bucket
    is the top of the sequence id (see `bucket_length`), so packing needs no shuffle.  Rows are
    independent: a repeated row is packed again, a null doc_id stays null, and other columns of
    `docs` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = merged_words(tokenizer)
        end = np.array([end_id], np.int32)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                names, texts = batch.slice(at, ROWS).columns
                lists = id_lists(texts, codes)
                offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
                rows: list[tuple] = []
                parts = []
                for k, name in enumerate(names.to_pylist()):
                    own = np.concatenate([values[offsets[k] : offsets[k + 1]], end])
                    parts.append(own)
                    start = 0
                    for n in piece_lengths(len(own), longest):
                        rows.append((name, start, n, zlib.crc32(own[start : start + n]), len(own)))
                        start += n
                doc, start, length, crc, total = zip(*rows)
                ends = np.cumsum([0, *length])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(c, pa.int64()) for c in (doc, start, length, crc, total)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts))),
                    ],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    exponent = F.log2("length").cast("long")
    return (
        docs.select("doc_id", "text")
        .mapInArrow(run, schema)
        .withColumn("sequence_id", F.shiftleft(exponent, BUCKET_BIT).bitwiseOR(F.monotonically_increasing_id()))
        .withColumn("offset", F.lit(0).cast("long"))
    )


def bucket_length(sequence_id: str = "sequence_id") -> F.Column:
    """The length shared by all sequences of the bucket that a sequence id belongs to."""
    return F.pow(F.lit(2), F.shiftright(sequence_id, BUCKET_BIT)).cast("long")


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as one Parquet folder for each length (`bucket=4096`, ...)."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
