"""Token counts of whole texts from a tokenizer compiled into a finite-state transducer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pulsebank.llm.text import raw_texts
from pulsebank.llm.transducer import compile_transducer
from pulsebank.llm.wordbpe import Memo, frequent_words, merge, share_file, shared_transducer

#: Longer texts are counted in chunks of so many bytes.
CHUNK_BYTES = 1 << 16
_SPACES = b" \t\n\v\f\r"


class StateMap(NamedTuple):
    """What a chunk does to the state that the text before it ends in.

    White space takes the transducer back to its first state, so the map is settled by the
    bytes before the chunk's first space (they go on from the incoming state), the tokens of the
    whole words after it, and the bytes after its last space (they lead to the outgoing state).
    A chunk without spaces has no count: it only extends the incoming state.
    """

    head: bytes
    count: int | None = None
    tail: bytes = b""


def chunk_map(chunk: bytes, count: Callable[[bytes], int]) -> StateMap:
    """The state map of one chunk; it depends on no other chunk."""
    words = chunk.split()
    if len(words) == 1 and len(words[0]) == len(chunk):
        return StateMap(chunk)
    head = words.pop(0) if words and chunk[0] not in _SPACES else b""
    tail = words.pop() if words and chunk[-1] not in _SPACES else b""
    return StateMap(head, sum(map(count, words)), tail)


def compose(a: StateMap, b: StateMap, count: Callable[[bytes], int]) -> StateMap:
    """The map of two adjacent chunks; composition is associative."""
    if a.count is None:
        return StateMap(a.head + b.head, b.count, b.tail)
    if b.count is None:
        return StateMap(a.head, a.count, a.tail + b.head)
    word = a.tail + b.head
    return StateMap(a.head, a.count + b.count + (count(word) if word else 0), b.tail)


def count_text(text: bytes, count: Callable[[bytes], int], size: int = CHUNK_BYTES) -> int:
    """Tokens of a whole text: chunk maps, composed pairwise as in a parallel scan."""
    if len(text) <= size:
        return sum(map(count, text.split()))
    maps = [chunk_map(text[at : at + size], count) for at in range(0, len(text), size)]
    while len(maps) > 1:
        maps = [compose(*maps[i : i + 2], count) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    head, total, tail = maps[0]
    return (total or 0) + sum(count(word) for word in (head, tail) if word)


@lru_cache(maxsize=2)
def _counts(tokenizer: str, transducer: str) -> Memo:
    """Tokens of a word: from the compiled transducer, else by merging it."""
    words = shared_transducer(transducer)

    def count(word: bytes) -> int:
        found = words.get(word)
        return len(merge(tokenizer, word)) if found < 0 else found

    return Memo(count)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Size and token count of every whole text: doc_id, n_bytes (UTF-8), n_tokens.

    Counts equal those of the `tokenizers` library without added special tokens, for a tokenizer
    that drops white space.  Frequent words are compiled into a deterministic transducer whose
    transitions carry the tokens emitted on them; other words are merged once and remembered.

    A null or empty text has no bytes and no tokens.  Rows are independent: repeated rows give
    repeated results, null ids stay null, and other columns of `docs` are not read.
    """
    words = frequent_words(docs)
    content = compile_transducer((w, len(merge(tokenizer, w))) for w in words)
    transducer = share_file(docs.sparkSession, content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counts(tokenizer, transducer).__getitem__
        for batch in batches:
            sizes, tokens = [], []
            for text in raw_texts(batch.column(1)):
                sizes.append(len(text))
                tokens.append(count_text(text, count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
