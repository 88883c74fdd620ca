"""Token ids in Arrow files that a training job reads at random without copying.

A file holds the ids of adjacent documents as one stream, cut into sequences
of equal length: a fixed-size list of ids and one of mask bits per row, with
the last sequence padded and masked. The footer locates every batch, so a
memory-mapped file serves any sequence as a view. A second file beside it
holds the place of each document in the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tokens import encoded

#: Sequences per Arrow batch.
BATCH_ROWS = 256

MANIFEST = "part int, path string, documents long, tokens long"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path: a local one, or any that Arrow knows by its URI."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenFile:
    """Random access to a file of equal-length token sequences."""

    def __init__(self, path: str):
        store, name = _filesystem(path)
        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self._file = pa.ipc.open_file(source)
        self.length = self._file.schema.field("ids").type.list_size
        self._batch = lru_cache(2)(self._file.get_batch)

    def _row(self, column: str, i: int) -> pa.Array:
        lists = self._batch(i // BATCH_ROWS).column(column)
        at = lists.offset + i % BATCH_ROWS
        return lists.values.slice(at * self.length, self.length)

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``: a view of the file, not a copy."""
        return self._row("ids", i).to_numpy()

    def mask(self, i: int) -> pa.BooleanArray:
        """True where sequence ``i`` has a token, false where it is padded."""
        return self._row("mask", i)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` of the stream."""
        first, last = start // self.length, (stop - 1) // self.length
        joined = np.concatenate([self.sequence(i) for i in range(first, last + 1)])
        return joined[start - first * self.length: stop - first * self.length]


def _sequences(ids: np.ndarray, tokens: int, length: int) -> pa.RecordBatch:
    mask = np.arange(len(ids)) < tokens
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
         pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], ["ids", "mask"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = 2048, id_type: str = "uint16") -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending ``doc_id`` order.

    Returns the manifest, one row per file: its place in the order, its path,
    and how many documents and tokens it holds. ``id_type`` must hold the
    tokenizer's ids. An attempt that fails or is repeated writes files of its
    own, which no manifest names.

    An empty or NULL text is just the end token. A NULL id comes first;
    repeated rows are each written. An empty table gives an empty manifest.
    """
    def run(batches):
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}"
        store, name = _filesystem(path)
        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                            ("mask", pa.list_(pa.bool_(), length))])
        places = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        block, documents, tokens = BATCH_ROWS * length, 0, 0
        waiting, held = [], 0
        batches = (b for b in batches if b.num_rows)
        head = next(batches, None)
        if head is None:
            return
        store.create_dir(name.rpartition("/")[0])
        with (store.open_output_stream(f"{name}.arrow") as sink, pa.ipc.new_file(sink, schema) as out,
              store.open_output_stream(f"{name}.docs") as docs_sink, pa.ipc.new_file(docs_sink, places) as docs_out):
            batch = head
            while batch is not None:
                sizes = []
                for ids in encoded(batch.column(1), tokenizer, end_id):
                    if ids.max() > np.iinfo(id_type).max:
                        raise ValueError(f"{id_type} does not hold the id {ids.max()} of {tokenizer}")
                    sizes.append(len(ids))
                    waiting.append(ids.astype(id_type))
                    held += len(ids)
                    if held >= block:
                        joined = np.concatenate(waiting)
                        for at in range(0, held - block + 1, block):
                            out.write_batch(_sequences(joined[at: at + block], block, length))
                        waiting = [joined[held - held % block:]]
                        held %= block
                ends = tokens + np.cumsum(sizes)
                docs_out.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ends - sizes), pa.array(np.array(sizes, np.int64))], schema=places))
                documents, tokens = documents + len(sizes), int(ends[-1])
                batch = next(batches, None)
            if held:
                padded = np.zeros(-(-held // length) * length, id_type)
                padded[:held] = np.concatenate(waiting)
                out.write_batch(_sequences(padded, held, length))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [path], "documents": [documents], "tokens": [tokens]})

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(run, MANIFEST).collect())
    return docs.sparkSession.createDataFrame(sorted(rows), MANIFEST)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Each document's ids as its file holds them.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens``, and ``ids`` as little-endian 32-bit integers. The manifest
    has one row per file and is read on the driver, which adds up the files.
    """
    starts, total = [], 0
    for row in sorted(manifest.collect()):
        starts.append((row.path, total))
        total += row.tokens

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from _documents(path, start)

    files = spark.createDataFrame(starts, "path string, start long").repartition(max(1, len(starts)))
    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _documents(path: str, base: int) -> Iterator[pa.RecordBatch]:
    tokens = TokenFile(f"{path}.arrow")
    store, name = _filesystem(f"{path}.docs")
    with store.open_input_file(name) as source:
        places = pa.ipc.open_file(source)
        for i in range(places.num_record_batches):
            whole = places.get_batch(i)
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                start, size = batch.column("start").to_numpy(), batch.column("n_tokens")
                ids = [tokens.ids(int(a), int(a + n)).astype("<u4").tobytes() for a, n in zip(start, size.to_numpy())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(start + base), size, pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
