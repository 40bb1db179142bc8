"""Token ids of whole texts, encoding each different word only once per worker.

Byte-level BPE never merges across the border between a character that is not
white space and one that is. A text can therefore be cut at those borders, each
piece encoded alone and the ids joined. The pieces are mostly single words, so a
bounded dictionary answers nearly all of them.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import regex

# Optional ASCII white space and the characters up to the next one.
_PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_BORDER = re.compile(r"[^ \t-\r](?=[ \t-\r])")
# White space outside ASCII can join a run that continues in the next piece.
_OTHER_SPACE = regex.compile(r"[^\S \t-\r]")
_LONG_TEXT = 1 << 20
_MAX_PIECE_KEPT = 64

# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_kept: dict = {}


def once_per_worker(key: tuple, build: Callable[[], object]) -> object:
    """Build something once in a worker process and reuse it in the tasks that follow there."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


class _WholeTextNeeded(Exception):
    pass


class PieceEncoder(dict):
    """Encodes texts with ``encode`` (text -> ids as little-endian 32-bit bytes), piece by piece."""

    def __init__(self, encode: Callable[[str], bytes], max_pieces: int = 800_000):
        self.encode = encode
        self.max_pieces = max_pieces

    def __missing__(self, piece: str) -> bytes:
        if not piece.isascii() and _OTHER_SPACE.search(piece):
            raise _WholeTextNeeded
        ids = self.encode(piece)
        if len(piece) <= _MAX_PIECE_KEPT:
            if len(self) >= self.max_pieces:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        try:
            return b"".join(b"".join(map(self.__getitem__, _PIECE.findall(part))) for part in text_parts(text))
        except _WholeTextNeeded:
            return self.encode(text)


def text_parts(text: str, border: re.Pattern = _BORDER) -> Iterator[str]:
    """The text in parts of about a million characters, cut only behind a match of ``border``."""
    start = 0
    while len(text) - start > _LONG_TEXT and (cut := border.search(text, start + _LONG_TEXT)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_names() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabulary files.

    Bytes that are visible Latin-1 characters stand for themselves; the others
    take the characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(others)}
