"""Byte-pair encoding word by word, for tokenizers that drop the white space between words.

With such a tokenizer a text's ids are those of its words, one after the other.  Frequent words
are compiled into a lexicon; a word outside it is merged by the tokenizer's own rules, so every
result equals that of the `tokenizers` library on the whole text.  `tokenizer` is always the path
of a `tokenizers` JSON file that is readable on every executor.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebank.llm.text import raw_texts, split_words, text_slices
from pulsebank.llm.transducer import Transducer

#: A worker remembers the codes of at most twice so many words.
MEMO_WORDS = 400_000
#: Words compiled into a lexicon, at most, and their longest length in bytes.
LEXICON_WORDS = 100_000
LEXICON_BYTES = 64


class Memo(dict):
    """Remembers `code(word)` for the last words: when `MEMO_WORDS` are there, they become the old ones."""

    def __init__(self, code: Callable[[bytes], object]) -> None:
        super().__init__()
        self._code = code
        self._old: dict = {}

    def __missing__(self, word: bytes) -> object:
        if len(self) >= MEMO_WORDS:
            self._old = dict(self)
            self.clear()
        found = self._old.get(word)
        found = self[word] = self._code(word) if found is None else found
        return found


@lru_cache(maxsize=4)
def load(tokenizer: str):
    """The tokenizer, once in each worker, without truncation or padding."""
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer)
    found.no_truncation()
    found.no_padding()
    return found


#: How such tokenizers split a text, and the same for lower-case Latin-1 text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")
_PLAIN = re.compile("[!-~À-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def merger(tokenizer: str) -> Callable[[bytes], list[int]]:
    """A function that gives the ids of one word by the tokenizer's own merge rules.

    The library spends most of its time on a single word outside its merges.  Words of printable
    ASCII and Latin-1 letters are therefore split here, if the tokenizer splits by `SPLIT`, and
    only their pieces are merged by the library; other words go through all of it.
    """
    known = load(tokenizer)
    steps = json.loads(known.to_str())
    splits = [step.get("pattern", {}).get("Regex") for step in (steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
    lowers = {"type": "Lowercase"} in (steps["normalizer"] or {}).get("normalizers", [])
    special = {token["content"][0] for token in steps["added_tokens"]}
    letters, merges = _byte_letters(), known.model.tokenize

    def whole(word: bytes) -> list[int]:
        return known.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids

    def plain(word: bytes) -> list[int]:
        if word.isalpha():  # ASCII letters only
            return [t.id for t in merges(word.lower().decode())]
        text = word.decode("utf-8", "replace")
        if not _PLAIN.fullmatch(text) or not special.isdisjoint(text):
            return whole(word)
        pieces = _PLAIN_PIECES.findall(text.lower())
        return [t.id for p in pieces for t in merges(p if p.isascii() else p.encode().decode("latin-1").translate(letters))]

    return plain if lowers and splits == [SPLIT, None] else whole


def merge(tokenizer: str, word: bytes) -> list[int]:
    """The ids of one word by the tokenizer's own merge rules."""
    return merger(tokenizer)(word)


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """Up to `limit` frequent words of all texts, sorted by their bytes.

    A word that makes up one in 2 * `limit` of all words does so in at least one batch too, so
    only words that are frequent in their batch are shuffled and summed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t.data, split_words(t)) for t in text_slices(batch.column(0))]
            hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for _, w in parts)])
            ranked = np.sort(hashes)
            cuts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
            times = np.diff(np.append(cuts, len(ranked)))
            often = times >= max(2, len(hashes) / (2 * limit))
            left = dict(zip(ranked[cuts[often]].tolist(), times[often].tolist()))
            rows = []
            for data, words in parts:
                own, first = np.unique(words.hashes, return_index=True)
                for key, i in zip(own.tolist(), first.tolist()):
                    if n := left.pop(key, 0):
                        rows.append((data[words.starts[i] : words.stops[i]].tobytes(), n))
                if not left:
                    break
            rows = [r for r in rows if len(r[0]) <= LEXICON_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["word", "n"]
            )

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(limit)
    return sorted(bytes(r["word"]) for r in top.select("word").collect())


@lru_cache(maxsize=1)
def _outbox() -> str:
    """The driver's folder of files that it serves to executors."""
    return os.path.realpath(tempfile.mkdtemp(prefix="shared-files-"))


def share_file(spark: SparkSession, content: bytes) -> str:
    """Hand a file of bounded size to all executors, later ones too; returns its name there.

    Its name is derived from its content, so sharing it again changes nothing.
    """
    name = hashlib.sha256(content).hexdigest()[:32] + ".fst"
    path = os.path.join(_outbox(), name)
    with open(path, "wb") as file:
        file.write(content)
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=4)
def shared_transducer(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))


def id_lists(column: pa.Array, codes: Memo) -> pa.ListArray:
    """The ids of each text, from the codes of its words (ids as 32-bit integers in bytes)."""
    code = codes.__getitem__
    parts = [b"".join(map(code, text.split())) for text in raw_texts(column)]
    offsets = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def merged(tokenizer: str, word: bytes) -> bytes:
    """The ids of one word by the tokenizer's merge rules, as 32-bit integers in bytes."""
    return np.array(merge(tokenizer, word), np.int32).tobytes()


@lru_cache(maxsize=4)
def merged_words(tokenizer: str) -> Memo:
    """This worker's memo of `merged`."""
    return Memo(partial(merged, tokenizer))


