"""Removal of passages that repeat anywhere in a corpus, found by hashes of all word windows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.text import raw_texts, split_words, text_slices, window_hashes

WIDTH = 35
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Text bytes whose windows are compared in one group.
GROUP_BYTES = 2 << 20
#: A second base: it deals windows to groups, so a group and a hash have more than 64 bits.
GROUP_BASE = 0xF1357AEA2E62A9C5


def _squeeze(numbers: np.ndarray) -> bytes:
    """Rising numbers below 2**32 as steps, all low bytes first, which compresses well."""
    return np.diff(numbers, prepend=0).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _expand(content: bytes) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.int64)


_EXCHANGE = "part long, slice long, at binary, hashes binary, docs binary"


def _windows(width: int, parts: int):
    """Hash all windows of a slice of texts and deal them to `parts` groups.

    A window is sent as its hash and its number in the slice, doubled.  One that repeats inside
    the slice is settled there: its positions go with the slice's own row, and one entry, plus
    one, tells the other slices.  So a window sends each group one entry per
    slice at most, however many documents hold it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, column = batch.columns
            ids = ids.fill_null(0).to_numpy()
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            keys = keys.to_numpy()
            for texts in text_slices(column):
                words = split_words(texts)
                hashes, at = window_hashes(words, width)
                groups = window_hashes(words, width, GROUP_BASE)[0] % np.uint64(parts)
                own = slice(texts.first, texts.first + len(texts.offsets) - 1)
                docs = np.stack([ids[own], missing[own].astype(np.int64), keys[own], words.first[:-1], words.first[1:]])
                name = int(np.bitwise_xor.reduce(docs[2] * 31 + docs[0] + np.arange(docs.shape[1]) * 0x9E3779B97F4A7C1) ^ texts.first)

                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                new = np.ones(len(ranked), bool)
                new[1:] = ranked[1:] != ranked[:-1]
                twin = np.zeros(len(ranked), bool)
                twin[:-1] = ~new[1:]
                settled = np.sort(at[order[twin | ~new]])
                send = order[new]
                marks = at[send] * 2 + twin[new]
                by = np.lexsort((at[send], groups[send]))
                send, marks = send[by], marks[by]
                cuts = np.flatnonzero(np.diff(groups[send], prepend=np.uint64(parts)))
                ends = np.append(cuts[1:], len(send))
                rows = [(name % parts, name, _squeeze(settled), None, docs.tobytes())]
                rows += [
                    (int(groups[send[a]]), name, _squeeze(marks[a:b]), hashes[send[a:b]].tobytes(), None) for a, b in zip(cuts, ends)
                ]
                part, names, where, what, table = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int64()), pa.array(names, pa.int64()), *(pa.array(c, pa.binary()) for c in (where, what, table))],
                    ["part", "slice", "at", "hashes", "docs"],
                )

    return run


def _repeats(table: pa.Table) -> pa.Table:
    """Keep the positions of windows that more than one entry of the group has."""
    rows = table.to_pydict()
    hashes = [np.frombuffer(x or b"", np.uint64) for x in rows["hashes"]]
    every = np.concatenate(hashes)
    marks = np.concatenate([_expand(a) if h is not None else np.zeros(0, np.int64) for a, h in zip(rows["at"], rows["hashes"])])
    order = np.argsort(every)
    ranked = every[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(every), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    found &= marks % 2 == 0  # the others are settled already
    out, start = [], 0
    for name, at, own, docs in zip(rows["slice"], rows["at"], hashes, rows["docs"]):
        hit = found[start : start + len(own)]
        if docs is not None:
            out.append((name, at, docs))
        elif hit.any():
            out.append((name, _squeeze(marks[start : start + len(own)][hit] // 2), None))
        start += len(own)
    names, where, docs = zip(*out) if out else ((), (), ())
    return pa.table({"slice": pa.array(names, pa.int64()), "at": pa.array(where, pa.binary()), "docs": pa.array(docs, pa.binary())})


def _intervals(width: int):
    """Merge a slice's repeated windows into maximal runs of words, for each of its documents."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        ids, missing, keys, first, last = np.frombuffer(next(x for x in rows["docs"] if x is not None), np.int64).reshape(5, -1)
        steps = np.zeros(int(last[-1]) + 1, np.int32)
        at = np.concatenate([_expand(x) for x in rows["at"]])
        np.add.at(steps, at, 1)
        np.add.at(steps, at + width, -1)
        covered = np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]])
        # a run ends with its document, as no window goes beyond it
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        starts, stops = edges[::2], edges[1::2]
        inner = np.unique(first[(first > 0) & (first < last[-1])])
        inner = inner[covered[inner] & covered[inner + 1]]
        starts, stops = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([stops, inner]))
        doc = np.searchsorted(last, starts, "right")
        cuts = np.flatnonzero(np.diff(doc, prepend=-1))
        own = doc[cuts]
        runs = np.stack([starts - first[doc], stops - first[doc]], 1).reshape(-1).astype(np.int32)
        offsets = np.append(cuts, len(doc)) * 2
        return pa.table(
            {
                "id": pa.array(ids[own], pa.int64(), mask=missing[own].astype(bool)),
                "key": pa.array(keys[own], pa.int64()),
                "removed": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(runs)),
            }
        )

    return run


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add `removed`: the words covered by a `width`-word window that also starts anywhere else.

    `removed` holds word numbers from 0, as start and end (exclusive) of each maximal run in
    turn; it is null where nothing repeats.  Every window of every whole text is compared, in
    the same document too, all on the texts as they come in.  Words are separated by ASCII white
    space and compared exactly.  Null texts and texts of fewer words have no windows.  Rows that
    repeat, doc_id and text alike, repeat each other's passages.  All columns are kept; an
    earlier column `removed` is replaced.

    Only hashes (some 12 bytes a word) and once the texts are shuffled.
    """
    rows = docs.drop("removed").select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // GROUP_BYTES + 1
    found = (
        rows.select("id", "key", "row.text")
        .mapInArrow(_windows(width, parts), _EXCHANGE)
        .groupBy("part")
        .applyInArrow(_repeats, "slice long, at binary, docs binary")
        .groupBy("slice")
        .applyInArrow(_intervals(width), "id long, key long, removed array<int>")
        .dropDuplicates(["id", "key"])
    )
    joined = rows.alias("a").join(found.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.key") == F.col("b.key")), "left")
    return joined.select("a.row.*", "b.removed")


def keep_words(text: bytes, removed: list[int] | None) -> tuple[list[bytes], int]:
    """The words of a text outside its removed runs, and the number of all its words."""
    words = text.split()
    kept, at = [], 0
    for start, stop in zip(removed[::2], removed[1::2]) if removed else ():
        kept += words[at:start]
        at = stop
    return kept + words[at:], len(words)


def cut_passages(marked: DataFrame) -> DataFrame:
    """Add n_words, n_removed and kept_text, the words outside `removed` joined by one space.

    Takes rows with `text` and `removed`; columns of these names are replaced.
    """

    def cut_texts(texts: pa.Array, removed: pa.Array) -> pa.Array:
        total, gone, kept = [], [], []
        for at in range(0, len(texts), 256):
            for text, runs in zip(raw_texts(texts.slice(at, 256)), removed.slice(at, 256).to_pylist()):
                left, n = keep_words(text, runs)
                total.append(n)
                gone.append(n - len(left))
                kept.append(b" ".join(left))
        parts = [pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(parts, ["n_words", "n_removed", "kept_text"])

    # so marked, it isn't run once more for a later filter
    cut = F.arrow_udf(cut_texts, "n_words long, n_removed long, kept_text string").asNondeterministic()
    return marked.drop("n_words", "n_removed", "kept_text").select("*", cut("text", "removed").alias("cut")).select("*", "cut.*").drop("cut")


def _outside(text: bytes, removed: list[int]) -> bytes:
    spans = [word.span() for word in _WORD.finditer(text)]
    kept, at = [], 0
    for start, stop in zip(removed[::2], removed[1::2]):
        kept.append(text[at : spans[start][0]])
        at = spans[stop - 1][1]
    return b"".join(kept) + text[at:]


def cut_text(marked: DataFrame) -> DataFrame:
    """Replace `text` by what lies outside the passages in `removed`, with its line breaks and spaces.

    A passage goes from its first word's first byte to its last word's last one.  Texts without
    passages, null ones too, stay as they are.
    """

    def cut_texts(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for at in range(0, len(texts), 256):
            for text, runs in zip(raw_texts(texts.slice(at, 256)), removed.slice(at, 256).to_pylist()):
                kept.append(_outside(text, runs) if runs else None)
        return pa.array(kept, pa.binary()).cast(pa.string())

    cut = F.arrow_udf(cut_texts, "string").asNondeterministic()
    return marked.withColumn("text", F.coalesce(cut("text", "removed"), F.col("text")))
