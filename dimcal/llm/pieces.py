"""Split texts for byte-level BPE and remember the ids of what was split off.

The split pattern starts a new piece at every space that stands before other text, whatever
surrounds it. A text is therefore cut at its spaces first, and the chunks between them, which
repeat far more often than whole texts, are looked up. Only chunks not seen before are split by
the pattern and encoded. Texts in which a space stands between other white space go through the
pattern whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import regex

#: The split pattern published with the byte-level vocabularies.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FIND_PIECES = regex.compile(SPLIT).findall
SPACE_AMID_SPACE = regex.compile(r"\s (?:\s|\Z)").search

#: Chunks, and pieces, in one generation of a task's memory; two generations are kept.
REMEMBERED = 150_000


class _Memory(dict):
    """A dictionary that computes what it lacks and forgets what was not used for long.

    When it is full, its entries move to an older generation, from which they return on use.
    """

    def __init__(self, compute: Callable[[str], bytes], size: int):
        super().__init__()
        self._size = size
        self._compute = compute
        self._older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceEncoder:
    """Encode texts into packed ids, given a function that encodes one piece.

    ``encode_piece`` returns the ids of a piece as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], remembered: int = REMEMBERED):
        self._encode_piece = encode_piece
        self._pieces = _Memory(encode_piece, remembered)
        # Every chunk but the first of a text has a space before it.
        self._chunks = _Memory(self._encode_chunk, remembered)

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isalpha() and chunk.isascii():  # one piece, which the chunk's own entry remembers
            return self._encode_piece(" " + chunk)
        return self._join(FIND_PIECES(" " + chunk))

    def _join(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self._pieces.__getitem__, pieces))

    def __call__(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if SPACE_AMID_SPACE(text):
            return self._join(FIND_PIECES(text))
        first, *rest = text.split(" ")
        return self._join(FIND_PIECES(first)) + b"".join(map(self._chunks.__getitem__, rest))
