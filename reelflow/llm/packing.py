"""Packing of tokenised documents into training sequences of equal length and cost.

Training cost grows with a document's length and, through attention, with its
square. A pool of documents is packed longest first, each into the sequence of
the lowest cost so far that still has room for it. What fits nowhere whole is
cut, so that sequences are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.tokens import encoded

#: Tokens packed together: a task holds one such pool at a time.
POOL_TOKENS = 2_000_000

#: Cost of a token relative to one pair of tokens in attention, for a model 4096 wide.
TOKEN_COST = 6 * 4096

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


def capacities(tokens: int, length: int) -> np.ndarray:
    """Sequence lengths that hold exactly ``tokens``: full ones, then falling powers of two."""
    rest = tokens % length
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([length] * (tokens // length) + tail, dtype=np.int64)


def assign(lengths: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Place documents in sequences with ``room`` for all of their tokens.

    Yields ``(document, start, length, sequence)``, a document's pieces in order.
    """
    room, cost = room.copy(), np.zeros(len(room))
    for doc in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= left
            sequence = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            take = min(left, int(room[sequence]))
            yield int(doc), start, take, sequence
            room[sequence] -= take
            cost[sequence] += TOKEN_COST * take + take * take
            start, left = start + take, left - take


def _packed_pool(pool: list[tuple[int, np.ndarray]], length: int, first_id: int) -> pa.RecordBatch:
    """The pieces of a pool. Whole sequences cut off the front of long documents need no search."""
    rows, next_id = [], first_id
    for doc, (_, ids) in enumerate(pool):
        for start in range(0, len(ids) - length + 1, length):
            rows.append((doc, start, length, next_id, 0, length))
            next_id += 1
    cut = np.array([len(ids) - len(ids) % length for _, ids in pool])
    rest = np.array([len(ids) % length for _, ids in pool])
    room = capacities(int(rest.sum()), length)
    used = np.zeros(len(room), dtype=np.int64)
    for doc, start, taken, sequence in assign(rest, room):
        rows.append((doc, int(cut[doc]) + start, taken, next_id + sequence, int(used[sequence]), int(room[sequence])))
        used[sequence] += taken
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([pool[r[0]][0] for r in rows], pa.int64()),
        "start": pa.array([r[1] for r in rows], pa.int64()),
        "length": pa.array([r[2] for r in rows], pa.int64()),
        "ids": pa.array([pool[r[0]][1][r[1]: r[1] + r[2]].tobytes() for r in rows], pa.binary()),
        "doc_tokens": pa.array([len(pool[r[0]][1]) for r in rows], pa.int64()),
        "sequence_id": pa.array([r[3] for r in rows], pa.int64()),
        "offset": pa.array([r[4] for r in rows], pa.int64()),
        "sequence_length": pa.array([r[5] for r in rows], pa.int64()),
    })


def packed(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, a power of two.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text
    is encoded whole by the tokenizer file and followed by ``end_id``. One row
    per piece: ``ids`` are its tokens as little-endian 32-bit integers,
    ``start`` its place in the document, ``offset`` its place in the sequence.

    Each task packs its own documents in pools of ``POOL_TOKENS``, so no text
    is shuffled. What a pool leaves over goes to shorter sequences, whose
    lengths are powers of two: nothing is padded.

    An empty or NULL text is one end token. Repeated rows are packed each. A
    NULL id stays NULL. An empty table gives no rows.
    """
    def run(batches):
        next_id = TaskContext.get().partitionId() << 40
        pool, tokens = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), encoded(batch.column(1), tokenizer, end_id)):
                pool.append((doc_id.as_py(), ids))
                tokens += len(ids)
                if tokens >= POOL_TOKENS:
                    out = _packed_pool(pool, length, next_id)
                    yield out
                    next_id += tokens
                    pool, tokens = [], 0
        if pool:
            yield _packed_pool(pool, length, next_id)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
