"""Byte-pair encoding and decoding of text columns through a compiled lexicon."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from pulsebank.llm.transducer import compile_transducer
from pulsebank.llm.wordbpe import Memo, frequent_words, id_lists, load, merged, share_file, shared_transducer

#: Rows that are encoded and sent back to Spark together.
ROWS = 1024


@lru_cache(maxsize=2)
def _codes(tokenizer: str, ranks: str, ids: str) -> Memo:
    """Codes of words: from the lexicon, else merged."""
    words = shared_transducer(ranks)
    table = np.memmap(SparkFiles.get(ids), np.int32, "r")
    count = int(table[0])
    ends, values = table[1 : count + 2], table[count + 2 :]

    def code(word: bytes) -> bytes:
        rank = words.get(word)
        return merged(tokenizer, word) if rank < 0 else values[ends[rank] : ends[rank + 1]].tobytes()

    return Memo(code)


@lru_cache(maxsize=2)
def _token_texts(tokenizer: str) -> list[str] | None:
    """The token of each id, if decoding only joins tokens by a space."""
    known = load(tokenizer)
    return None if known.decoder else [known.id_to_token(i) or "" for i in range(known.get_vocab_size())]


def decode_ids(tokenizer: str, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids, special tokens included; no ids give an empty text."""
    tokens = _token_texts(tokenizer)
    if tokens is None:
        known = load(tokenizer)
        return pa.array([known.decode(x or [], skip_special_tokens=False) for x in ids.to_pylist()], pa.string())
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    return pa.array([" ".join([tokens[i] for i in values[a:b].tolist()]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them: doc_id, ids array<int>, decoded.

    The ids equal `encode(text, add_special_tokens=False).ids` of the `tokenizers` library for a
    tokenizer that drops white space, and decoded equals `decode(ids, skip_special_tokens=False)`.
    The corpus' frequent words are compiled into a minimal acyclic transducer (word to rank)
    beside a table of their ids; both files are of bounded size, are sent to every executor and
    mapped into memory there.  Other words are merged.

    A null or empty text has no ids.  Rows are independent: repeated rows give repeated results,
    null ids stay null, and other columns of `docs` are not read.
    """
    words = frequent_words(docs)
    codes = [np.frombuffer(merged(tokenizer, w), np.int32) for w in words]
    ends = np.cumsum([0, *map(len, codes)])
    table = np.concatenate([[len(words)], ends, *codes]).astype(np.int32).tobytes()
    ranks = share_file(docs.sparkSession, compile_transducer((w, i) for i, w in enumerate(words)))
    ids = share_file(docs.sparkSession, table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _codes(tokenizer, ranks, ids)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                lists = id_lists(part.column(1), own)
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decode_ids(tokenizer, lists)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
