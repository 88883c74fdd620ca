"""Groups of documents with nearly the same text, by weighted min-hashing.

A document is its five-word shingles, weighted by TF-IDF. Improved consistent
weighted sampling draws from each document shingles that two documents share
with a probability equal to their weighted Jaccard similarity. Documents that
agree on a band of samples are candidates, which are then compared exactly.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import components, star_labels
from reelflow.llm.storage import stored
from reelflow.llm.words import folded, mixed, shingle_blocks, text_shingles

BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS

#: Frequencies are counted in this many cells, whatever the number of shingles.
CELLS = 1 << 18

#: Idf runs from 1 for shingles in at most this share of all documents ...
RARE = 0.01
#: ... down to this for one in every document. It stays this high so that near
#: copies making up much of a corpus do not lose weight where they agree.
LEAST_IDF = 0.8

#: Bytes of shingles in a block of documents that a task compares with another block.
BLOCK_BYTES = 16_000_000

# Draws for the sampling, per sample and per shingle hash modulo the table's width.
_DRAWS = 1 << 14


class _Sampler:
    """Consistent weighted samples of a weighted set of shingles."""

    def __init__(self):
        random = np.random.default_rng(7)
        size = (SAMPLES, _DRAWS)
        self.r = random.gamma(2.0, 1.0, size).astype(np.float32)
        self.log_c = np.log(random.gamma(2.0, 1.0, size)).astype(np.float32)
        self.beta = random.random(size).astype(np.float32)
        # For weight 1, by far the most common: ln w = 0, so that t = 0.
        self.unit = self.log_c + self.r * self.beta - self.r

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        column = (shingles & np.uint64(_DRAWS - 1)).astype(np.int64)
        score = self.unit.take(column, axis=1)
        step = np.zeros(SAMPLES, np.int64)
        other = np.flatnonzero(weights != 1)
        t = None
        if len(other):
            at = column[other]
            r, beta = self.r[:, at], self.beta[:, at]
            t = np.floor(np.log(weights[other])[None, :] / r + beta)
            score[:, other] = self.log_c[:, at] - r * (t - beta) - r
        best = score.argmin(axis=1)
        if t is not None:
            place = np.full(len(shingles), -1)
            place[other] = np.arange(len(other))
            hit = place[best]
            step = np.where(hit >= 0, t[np.arange(SAMPLES), hit].astype(np.int64), 0)
        return mixed(shingles[best] + step.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@cache
def _sampler() -> _Sampler:
    """One table of draws for all tasks of a process."""
    return _Sampler()


def _idf(texts: DataFrame) -> np.ndarray:
    """Idf by cell of the shingle hash, from the document frequencies over all texts."""
    def count(batches):
        total, cells = 0, np.zeros(CELLS, np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, shingles, bounds, _ in shingle_blocks(batch.column(0)):
                cell = (shingles >> np.uint64(46)).astype(np.int64)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                pair = np.sort(row * CELLS + cell)
                first = np.concatenate(([True], pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, bool)
                cells += np.bincount(pair[first] % CELLS, minlength=CELLS)
        used = np.flatnonzero(cells)
        for at in range(0, len(used), 65536):
            part = used[at: at + 65536]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(cells[part])], ["cell", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([total])], ["cell", "n"])

    sums = stored(texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "frequencies")
    total = sums.where("cell < 0").agg(F.sum("n")).first()[0] or 1
    frequent = sums.where((F.col("cell") >= 0) & (F.col("n") > RARE * total)).toArrow()
    idf = np.ones(CELLS)
    share = np.minimum(frequent["n"].to_numpy() / total, 1)
    idf[frequent["cell"].to_numpy()] = LEAST_IDF + (1 - LEAST_IDF) * np.log(share) / np.log(RARE)
    return idf


def _weights(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf[(shingles >> np.uint64(46)).astype(np.int64)]


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per document: a digest of its words, its bands, and the samples' lowest four bits."""
    def run(batches):
        sampler = _sampler()
        factor = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            digests, bands, bits = [], [], []
            for _, shingles, counts, n in text_shingles(batch.column(1)):
                digests.append(hashlib.blake2b(shingles.tobytes() + counts.tobytes() + n.to_bytes(8), digest_size=16)
                               .digest())
                if not n:
                    bands.append([])
                    bits.append([])
                    continue
                samples = sampler.samples(shingles, _weights(shingles, counts, idf))
                keys = mixed((samples.reshape(BANDS, ROWS) * factor).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                bands.append(keys.view(np.int64))
                bits.append(np.packbits(samples.view(np.uint8).reshape(-1, 8)[:, :4] & 1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "digest", "bands", "bits"])

    return docs.mapInArrow(run, "doc_id long, digest binary, bands array<long>, bits array<long>")


def _shingle_sets(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets, weights = [], []
            for _, shingles, counts, _ in text_shingles(batch.column(1)):
                sets.append(shingles.tobytes())
                weights.append(_weights(shingles, counts, idf).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), pa.array(weights, pa.binary())],
                ["node", "shingles", "weights"])

    return docs.mapInArrow(run, "node long, shingles binary, weights binary")


def _jaccard(x: np.ndarray, x_weights: np.ndarray, y: np.ndarray, y_weights: np.ndarray) -> float:
    """Weighted Jaccard similarity: the sum of the lesser weights over that of the greater ones."""
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    both = y[at] == x
    shared = np.minimum(x_weights[both], y_weights[at[both]]).sum(dtype=np.float64)
    return shared / (x_weights.sum(dtype=np.float64) + y_weights.sum(dtype=np.float64) - shared)


def _read_sets(shingles: pa.Array, weights: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(w.as_buffer(), np.float32))
            for s, w in zip(shingles, weights)]


def _similarity(a: pa.Array, a_weights: pa.Array, b: pa.Array, b_weights: pa.Array) -> pa.Array:
    return pa.array([_jaccard(*one, *two) for one, two in zip(_read_sets(a, a_weights), _read_sets(b, b_weights))],
                    pa.float64())


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose documents are as similar as asked."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"), F.col("weights").alias("wa"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"), F.col("weights").alias("wb"))
    compare = F.arrow_udf(_similarity, "double")
    return (pairs.join(one, "a").join(two, "b").withColumn("similarity", compare("sa", "wa", "sb", "wb"))
            .where(F.col("similarity") >= similarity).select("a", "b"))


def _links_between(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that share a band but not yet a component.

    ``groups`` has ``band, node, component, bits, bands``. A band's documents
    are compared inside a task and only links leave it. A large band is cut
    into blocks of bounded size, and every two blocks meet once.
    """
    # Each sample that differs flips half of its four bits. Three standard deviations are allowed for.
    most_bits = (1 - similarity) * SAMPLES * 2 * 1.8

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        node, block = table["node"].to_numpy(), table["block"].to_numpy()
        bits, bands = (np.stack(table[name].to_numpy()) for name in ("bits", "bands"))
        bits = bits.view(np.uint64)
        sets_of = _read_sets(table["shingles"].combine_chunks(), table["weights"].combine_chunks())
        band, within = table["band"][0].as_py(), table["low"][0].as_py() == table["high"][0].as_py()
        component, found = table["component"].to_numpy().copy(), []
        for i in range(len(node) - 1):
            later = slice(i + 1, None)
            near = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1) <= most_bits
            near &= component[later] != component[i]
            if not within:
                near &= block[later] != block[i]
            near = np.flatnonzero(near)
            # A pair that shares several bands is compared in the first of them.
            first = (bands[i + 1 + near] == bands[i]).argmax(axis=1)
            for j in i + 1 + near[bands[i][first] == band]:
                if component[i] != component[j] and _jaccard(*sets_of[i], *sets_of[j]) >= similarity:
                    found.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()),
                         "b": pa.array([f[1] for f in found], pa.int64())})

    mixed = (groups.join(sets.select("node", F.octet_length("shingles").alias("size")), "node").groupBy("band")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.sum("size").alias("bytes"))
             .where("least <> most")
             .select("band", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks")))
    blocks = (groups.join(mixed, "band").join(sets, "node")
              .withColumn("block", F.pmod(F.hash("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return blocks.groupBy("band", "low", "high").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The group of every document: those linked by pairs of near copies.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per ``doc_id`` with ``group_id``, the smallest ``doc_id`` of its
    group, and ``copies``, the number of documents with exactly its words.

    Documents with the same shingles are one node from the start. In each band
    every document is compared with its most central one, the one that meets
    most others over all bands. That joins a large group of copies with one
    comparison each. Then only pairs still apart are left; those whose samples
    do not rule the similarity out are compared inside the tasks, whatever a
    band's size.

    Texts without words (empty, NULL, punctuation only) form one group. Texts
    of one to four words match only each other's exact words. Rows with a NULL
    id are ignored; rows that repeat an id count as one document, linked to
    all that any of its texts is linked to. An empty table gives no rows.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text"))
    idf = _idf(texts.select("text"))
    signed = stored(_signatures(texts, idf), "signatures")
    exact = stored(signed.groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands", "bits")).alias("first"), F.count_distinct("doc_id").alias("copies"))
        .select("digest", "copies", F.col("first.doc_id").alias("node"), "first.bands", "first.bits"), "exact-copies")

    members = exact.select("node", "bits", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "band"), "shared-bands")
    meets = shared.groupBy("node").agg(F.sum("n").alias("meets"))
    sets = stored(_shingle_sets(texts.join(meets, texts.doc_id == meets.node, "left_semi").dropDuplicates(["doc_id"]),
                                idf), "shingle-sets")

    central = (shared.select("band", "node").join(meets, "node").groupBy("band")
               .agg(F.max(F.struct("meets", -F.col("node"))).alias("top"))
               .select("band", (-F.col("top.col2")).alias("a")))
    first = shared.select("band", F.col("node").alias("b")).join(central, "band").where("a <> b").select("a", "b")
    links = stored(_linked(first.distinct(), sets, similarity), "links-to-centres")

    apart = (shared.join(star_labels(links), "node", "left").join(exact.select("node", "bands"), "node")
             .select("band", "node", F.coalesce("component", "node").alias("component"), "bits", "bands"))
    links = links.unionByName(_links_between(apart, sets, similarity))

    # A repeated id ties the nodes of all its texts together.
    own = signed.select("doc_id", "digest").distinct().join(exact.select("digest", "node", "copies"), "digest")
    ties = own.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = components(links.unionByName(ties))
    return (own.groupBy("doc_id").agg(F.max("copies").alias("copies"))
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"), "copies"))
