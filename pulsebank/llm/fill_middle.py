"""Fill-in-the-middle training texts, cut from a store of compressed frames.

`frame_texts` packs each text once (see `frames`).  Every epoch can then draw other cuts with
another seed: `fill_in_middle` unpacks the frames that hold the two cuts, finds them, and puts the
parts into their new order frame by frame, so a task never holds a long text unpacked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsebank.llm.frames import FRAMES, Frame, FramedText
from pulsebank.llm.text import raw_texts

#: Rows that are packed and sent back to Spark together.
ROWS = 256


class Markers(NamedTuple):
    """What stands before each part; a text that contains one is left as it is."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"


def _fields(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _rows(rows: Iterable[tuple], fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)


def _framed(column: pa.Array) -> Iterator[FramedText]:
    for at in range(0, len(column), ROWS):
        for frames in column.slice(at, ROWS).to_pylist():
            yield FramedText(Frame(**f) for f in frames or ())


def frame_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the text as `frames`; a null or empty text has none.  Other columns are not read."""
    schema = f"doc_id long, frames {FRAMES}"
    fields = _fields(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (FramedText.pack([text]).frames for text in raw_texts(batch.column(1)))
            yield from _rows(zip(batch.column(0).to_pylist(), texts), fields)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _draws(seed: int, doc_id: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(framed: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, markers: Markers = Markers()) -> DataFrame:
    """Cut framed texts at two random units and move the middle to the end.

    Of all documents, `percent` in a hundred are cut, of those `suffix_first` in a hundred in the
    form `spm` (suffix, prefix, middle), the others as `psm`.  The rest are `plain` and keep their
    text, as do empty texts, texts that contain a marker, and rows without a doc_id.

    Returns doc_id, n (units of the text), form, prefix_chars and middle_chars (null if plain) and
    the new text as `frames`.  Rows are independent: a repeated row gives the same text again.
    """
    schema = f"doc_id long, n long, form string, prefix_chars long, middle_chars long, frames {FRAMES}"
    fields = _fields(schema)

    def fill(doc_id: int | None, text: FramedText) -> tuple:
        plain = (doc_id, text.units, "plain", None, None, text.frames)
        if doc_id is None or not text.units:
            return plain
        one, two, chosen, order = _draws(seed, doc_id)
        if chosen % 100 >= percent or any(text.find(m) >= 0 for m in markers):
            return plain
        cuts = sorted(draw % (text.units + 1) for draw in (one, two))
        (a, before), (b, until) = (text.place(cut) for cut in cuts)
        prefix, suffix = ([markers.prefix], text.read(0, a)), ([markers.suffix], text.read(b))
        form, parts = ("spm", suffix + prefix) if order % 100 < suffix_first else ("psm", prefix + suffix)
        output = FramedText.pack(chain(*parts, [markers.middle], text.read(a, b)))
        return doc_id, text.units, form, before, until - before, output.frames

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows(map(fill, batch.column(0).to_pylist(), _framed(batch.column(1))), fields)

    return framed.select("doc_id", "frames").mapInArrow(run, schema)


def original(text: FramedText, form: str, markers: Markers = Markers()) -> Iterator[bytes]:
    """The text that a training text of this form was cut from."""
    if form == "plain":
        return text.read()
    inner = markers.suffix if form == "psm" else markers.prefix
    second = text.find(inner, len(markers.prefix if form == "psm" else markers.suffix))
    middle = text.find(markers.middle, second)
    first_part = text.read(len(markers.prefix if form == "psm" else markers.suffix), second)
    second_part = text.read(second + len(inner), middle)
    middle_part = text.read(middle + len(markers.middle))
    return chain(first_part, middle_part, second_part) if form == "psm" else chain(second_part, middle_part, first_part)


def _digest(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def digests(filled: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """The rows of `fill_in_middle` with SHA-256 digests of the new text and of the restored original."""
    head = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
    schema = f"{head}, output_sha256 string, restored_sha256 string"
    fields = _fields(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:5]]
            both = ((_digest(t.read()), _digest(original(t, form, markers))) for t, form in zip(_framed(batch.column(5)), columns[2]))
            yield from _rows(((*row, *two) for *row, two in zip(*columns, both)), fields)

    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "frames").mapInArrow(run, schema)


def unpack_texts(framed: DataFrame) -> DataFrame:
    """doc_id and the framed text as a `text` column, for trainers that read plain text."""
    schema = "doc_id long, text string"
    fields = _fields(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (b"".join(text.read()).decode() for text in _framed(batch.column(1)))
            yield from _rows(zip(batch.column(0).to_pylist(), texts), fields)

    return framed.select("doc_id", "frames").mapInArrow(run, schema)
