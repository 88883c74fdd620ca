"""Short fingerprints that tell how much text two documents share.

One permutation MinHash: every shingle of five words is hashed once, its high
bits choose one of 256 bins, and each bin keeps its smallest hash. A bin
without a shingle borrows from a bin that has one. Which one is drawn per bin
by hashes that all documents share (optimal densification), so likeness stays
unbiased for short texts. Four low bits per bin are kept, written as one
hexadecimal digit.

Everything is one SQL expression per text, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WORD = r"[\p{L}\p{N}]+"
#: Bins, as a power of two, and how many of them an empty bin asks by turns before it compares all.
BIN_BITS = 8
DRAWS = 6
#: Bits kept per bin: one hexadecimal digit.
KEPT_BITS = 4

_VALUE_BITS = 64 - BIN_BITS
_LARGEST = (1 << _VALUE_BITS) - 1
_HALF = 1 << (BIN_BITS - 1)
# The largest value of each bin. It sorts behind the bin's shingles and stands for an empty bin.
_EMPTY = [(b << _VALUE_BITS) + _LARGEST for b in range(-_HALF, _HALF)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(value: Column) -> Column:
    return F.shiftright(value, _VALUE_BITS)


def _is_full(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LARGEST)) != F.lit(_LARGEST)


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run, a text without words counts as a word."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.when(
        F.size(w) == 0, F.array(F.xxhash64(text))).otherwise(F.slice(
            F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE_WORDS)])),
            F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1)))))


def _borrowed(bins: Column, full: Column, i: Column) -> Column:
    """The value of the first full bin among those drawn for bin ``i``; if none is, of the one that ranks first."""
    draws = [F.get(bins, F.shiftrightunsigned(F.hash(i, F.lit(n)), 32 - BIN_BITS)) for n in range(DRAWS)]
    ranked = F.transform(full, lambda v: F.struct(F.hash(_bin(v), i).alias("rank"), v.alias("value")))
    return F.coalesce(*[F.when(_is_full(v), v) for v in draws], F.array_min(ranked)["value"])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: 256 hexadecimal digits. NULL counts as an empty text.

    Case and what lies between words make no difference. Equal texts have
    equal fingerprints.
    """
    hashes = F.sort_array(F.concat(_shingles(F.coalesce(text.cast("string"), F.lit(""))), F.lit(_EMPTY)))
    smallest = _let(hashes, lambda h: F.filter(h, lambda v, i: ~_bin(v).eqNullSafe(_bin(F.get(h, i - 1)))))
    filled = _let(smallest, lambda bins: _let(F.filter(bins, _is_full), lambda full: F.transform(
        bins, lambda v, i: F.when(_is_full(v), v).otherwise(_borrowed(bins, full, i)))))
    digits = F.transform(filled, lambda v, i: F.hex(F.xxhash64(v, i).bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two texts have in common, 0 to 1, from their fingerprints.

    Four bits agree by chance once in 16 bins, which is taken off again. The
    standard error is about 0.03, and larger between texts of a few words.
    """
    chance = 2.0 ** -KEPT_BITS
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda equal: equal))
    return F.greatest((same / F.length(a) - chance) / (1 - chance), F.lit(0.0))
