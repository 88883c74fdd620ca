"""Benchmark contamination: short test items found inside long documents.

A document is contaminated by an item when it holds at least 80% of the
item's distinct five-word shingles. Jaccard similarity cannot show this, as a
long document dwarfs the item, so the search is one-sided: an item keeps its
min-hash shingles (one per hash function), and each lies in a contaminated
document with a probability equal to the containment. Items are partitioned
by size: small ones keep all their shingles, larger ones a fixed number, and an item
is only looked up in documents large enough to contain it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored
from reelflow.llm.words import folded, mixed, shingle_blocks, text_shingles

#: Hash functions per item. Containment 0.8 goes unseen with probability 0.2 ** 16.
HASHES = 16

#: Bits of the two shingle filters sent to every task, whatever the benchmark's size.
FILTER_BITS = 24


def _item_shingles(items: DataFrame) -> DataFrame:
    seeds = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))

    def run(batches):
        for batch in batches:
            ids, shingles, sketches = [], [], []
            for row, values, _, _ in text_shingles(batch.column(1)):
                if len(values):
                    ids.append(batch.column(0)[row].as_py())
                    shingles.append(values.view(np.int64))
                    sketch = values if len(values) <= HASHES else np.unique(
                        values[mixed(values[:, None] ^ seeds).argmin(axis=0)])
                    sketches.append(sketch.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(shingles, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))], ["item_id", "shingles", "sketch"])

    return items.mapInArrow(run, "item_id long, shingles array<long>, sketch array<long>")


def _filter(items: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the shingles' leading bits: 2**FILTER_BITS bits come to the driver at most."""
    rows = (items.select(F.explode(column).alias("shingle"))
            .select((F.shiftrightunsigned("shingle", 64 - FILTER_BITS) + 1).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    out = np.zeros((1 << (FILTER_BITS - 15), 4096), np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _holds(bitmap: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    bit = shingles >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of documents and the test items they contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id, item_id,
    containment``, each pair once.

    Empty and NULL texts match nothing, and so do rows without an id. An item
    of fewer than five words matches only a document made of just those
    words. Repeated rows change nothing. Very long documents are searched
    whole. An empty table gives no pairs.
    """
    items = stored(_item_shingles(items.where("item_id is not null").select(
        F.col("item_id").cast("long"), folded(F.col("text")).alias("text")).distinct()), "benchmark-shingles")
    in_sketch, in_items = _filter(items, "sketch"), _filter(items, "shingles")

    def find(batches):
        for batch in batches:
            ids, sizes, hits = [], [], []
            for first, shingles, bounds, _ in shingle_blocks(batch.column(1)):
                at = np.flatnonzero(_holds(in_sketch, shingles))
                for row in np.unique(np.searchsorted(bounds, at, side="right") - 1):
                    own = np.unique(shingles[bounds[row]: bounds[row + 1]])
                    ids.append(batch.column(0)[first + int(row)].as_py())
                    sizes.append(len(own))
                    hits.append(own[_holds(in_items, own)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int64()))],
                ["doc_id", "size", "hits"])

    found = stored(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text"))
        .mapInArrow(find, "doc_id long, size long, hits array<long>"), "benchmark-hits")
    sketches = items.select("item_id", F.size("shingles").alias("n"), F.explode("sketch").alias("shingle"))
    pairs = (found.select("doc_id", "size", F.explode("hits").alias("shingle")).join(sketches, "shingle")
             .where(F.col("size") >= containment * F.col("n")).select("doc_id", "item_id").distinct())
    common = F.size(F.array_intersect("hits", "shingles")) / F.size("shingles")
    return (pairs.join(found, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", common.alias("containment"))
            .where(F.col("containment") >= containment).groupBy("doc_id", "item_id")
            .agg(F.max("containment").alias("containment")))
