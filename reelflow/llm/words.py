"""Hashes of words and of five-word shingles, computed for whole Arrow batches.

A word is a run of letters and digits, compared without case; punctuation and
white space only separate words. Hashing works on the UTF-8 bytes of many
texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# Bytes hashed at a time: the working arrays stay near the processor caches.
_BLOCK = 1 << 19

_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 2**64))

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)] = True
_WORD_BYTE[0x80:] = True


def folded(text: Column) -> Column:
    """The text in lower case, NULL as an empty text: the form that is hashed."""
    return F.lower(F.coalesce(text.cast("string"), F.lit("")))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _is_word(data: np.ndarray) -> np.ndarray:
    word = _WORD_BYTE[data]
    # Punctuation beyond ASCII: U+0080-U+00BF (two bytes), U+2000-U+207F and U+3000-U+303F (three).
    for lead, low, high, length in ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at[(data[at + 1] >= low) & (data[at + 1] <= high)]
        for i in range(length):
            word[np.minimum(at + i, len(word) - 1)] = False
    return word


def _hash_block(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjacent texts, and how many words lie before each bound."""
    word = _is_word(data)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    before = np.concatenate(([False], word[:-1])) & ~first[:-1]
    after = np.concatenate((word[1:], [False])) & ~first[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + _ONE) * _POWER[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSE[starts]), np.searchsorted(starts, bounds)


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text beyond the block size, cut between words."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_WORD_BYTE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
        piece = data[at:end]
        parts.append(_hash_block(piece, np.array([0, len(piece)]))[0])
        at = end
    return np.concatenate(parts)


def word_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of folded texts, as ``(first text, hashes, bounds)``.

    The words of text ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    Only the word hashes of a block are held, whatever the texts' length.
    """
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK, side="right")) - 1)
        block = data[offsets[row]: offsets[end]]
        if len(block) > _BLOCK:
            hashes = _long_text(block)
            yield row, hashes, np.array([0, len(hashes)])
        elif len(block):
            yield row, *_hash_block(block, offsets[row: end + 1] - offsets[row])
        else:
            yield row, np.zeros(0, np.uint64), np.zeros(end - row + 1, np.int64)
        row = end


def shingle_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``word_blocks``, with shingles: ``(first, shingles, bounds, words)``.

    A text of one to four words has one shingle of all its words; a text
    without words has none.
    """
    for first, words, bounds in word_blocks(texts):
        counts = np.diff(bounds)
        text_end = np.repeat(bounds[1:], counts)
        at = np.arange(len(words))
        total = words * np.uint64(0xD6E8FEB86659FD93)
        padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
        for j in range(1, SHINGLE_WORDS):
            factor = np.uint64(pow(0xD6E8FEB86659FD93, j + 1, 2**64))
            total += np.where(at + j < text_end, padded[j: j + len(words)], np.uint64(0)) * factor
        n = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
        keep = at - np.repeat(bounds[:-1], counts) < np.repeat(n, counts)
        yield first, mixed(total[keep]), np.concatenate(([0], np.cumsum(n))), counts


def text_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Per text: its position, distinct shingles in order, their counts and its number of words."""
    for first, shingles, bounds, words in shingle_blocks(texts):
        for i in range(len(words)):
            values, counts = np.unique(shingles[bounds[i]: bounds[i + 1]], return_counts=True)
            yield first + i, values, counts, int(words[i])
