"""Text as independent zstandard frames, which can be cut and read without unpacking the rest.

A unit is a run of ASCII letters or any other single character.  Each frame carries the bytes,
characters and units up to its end, so the place of a unit is found by unpacking one frame, and
a long text is read frame by frame.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard

FRAME_BYTES = 1 << 16

#: Spark type of a framed text; a null or empty text has no frames.
FRAMES = "array<struct<data:binary,bytes:long,chars:long,units:long,joined:boolean>>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Frame(NamedTuple):
    """A packed piece, the bytes, characters and units up to its end, and whether it begins inside a unit."""

    data: bytes
    bytes: int
    chars: int
    units: int
    joined: bool


def _pieces(chunks: Iterable[bytes], limit: int) -> Iterator[bytes]:
    """The same text in pieces of whole characters, `limit` bytes at most."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while len(held) > limit:
            end = limit
            while held[end] & 0xC0 == 0x80:
                end -= 1
            yield bytes(held[:end])
            del held[:end]
    if held:
        yield bytes(held)


def _marks(piece: bytes, joined: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a character, and which begin a unit."""
    data = np.frombuffer(piece, np.uint8)
    chars = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[0] &= joined
    return chars, chars & ~inner


class FramedText:
    """A text in frames."""

    def __init__(self, frames: Iterable[Frame]) -> None:
        self.frames = list(frames)
        self.bytes, self.chars, self.units = self.frames[-1][1:4] if self.frames else (0, 0, 0)

    @classmethod
    def pack(cls, chunks: Iterable[bytes], limit: int = FRAME_BYTES) -> FramedText:
        """Pack UTF-8 text that arrives in chunks."""
        packer = zstandard.ZstdCompressor(level=1)
        frames, size, chars, units, joined = [], 0, 0, 0, False
        for piece in _pieces(chunks, limit):
            first, begins = _marks(piece, joined)
            size, chars, units = size + len(piece), chars + int(first.sum()), units + int(begins.sum())
            frames.append(Frame(packer.compress(piece), size, chars, units, joined))
            joined = bool(_LETTER[piece[-1]])
        return cls(frames)

    def _before(self, i: int) -> tuple[int, int, int]:
        return self.frames[i - 1][1:4] if i else (0, 0, 0)

    def place(self, unit: int) -> tuple[int, int]:
        """The bytes and characters before a unit; the whole text if it has no more units."""
        i = bisect_right(self.frames, unit, key=lambda f: f.units)
        if i == len(self.frames):
            return self.bytes, self.chars
        size, chars, units = self._before(i)
        first, begins = _marks(zstandard.decompress(self.frames[i].data), self.frames[i].joined)
        at = int(np.flatnonzero(begins)[unit - units])
        return size + at, chars + int(first[:at].sum())

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
        """The bytes from `start` to `stop`, one frame at a time."""
        stop = self.bytes if stop is None else stop
        i = bisect_right(self.frames, start, key=lambda f: f.bytes)
        while i < len(self.frames) and (before := self._before(i)[0]) < stop:
            yield zstandard.decompress(self.frames[i].data)[max(start - before, 0) : stop - before]
            i += 1

    def find(self, part: bytes, start: int = 0) -> int:
        """The first place of `part` from `start` on, or -1."""
        held = b""
        for piece in self.read(start):
            held += piece
            if (at := held.find(part)) >= 0:
                return start + at
            cut = max(len(held) - len(part) + 1, 0)
            held, start = held[cut:], start + cut
        return -1
