"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Unicode white space. No token of the supported tokenizers spans from other text into white space.
_SPACE = "\t-\r \x85\xa0  -     　"
# Latin letters that stay single letters in every normal form, and digits. A token never spans from one
# of them into ASCII punctuation.
_WORD = "0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_MARK = r"!-/:-@\[-`{-~"
_PIECE = re.compile(f"[{_SPACE}]*[{_WORD}]+(?=[{_SPACE}{_MARK}]|\\Z)"
                    f"|[{_SPACE}]*[^{_SPACE}]+?(?:(?<=[{_WORD}])(?=[{_MARK}])|(?=[{_SPACE}])|\\Z)"
                    f"|[{_SPACE}]+")

#: Pieces remembered by a task, and the longest piece worth remembering.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_LENGTH = 64


class TextEncoder(dict):
    """Encodes texts to ids, remembering the ids of recent pieces.

    A piece is a word with the white space before it, or the punctuation after
    it. Both byte-level and word-end BPE split a text there before merging
    anything, so the ids of a text are the ids of its pieces in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._older: dict[str, bytes] = {}
        # Strings that the tokenizer takes out of a text before anything else, such as an end mark.
        added = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = np.array(self._tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_PIECES // 2:
            self._older = dict(self)
            self.clear()
        if self._added and self._added.search(text):
            parts = self._added.split(text)
            return b"".join(self[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@cache
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encoded(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text, NULL as an empty one, with ``end_id`` appended."""
    encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
    for text in texts:
        yield np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
