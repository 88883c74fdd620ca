"""Near-duplicate vectors, found with a forest of random-projection trees.

A tree splits the vectors again and again at the median of a random direction,
drawn through two of them. Vectors close to a split go to both sides, so that
near neighbours seldom part. Vectors are compared only within leaves. What one
tree parts, another keeps together. Where vectors lie too close to be split they
stay one leaf, however large, which is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import components
from reelflow.llm.storage import stored

TREES = 6

#: Vectors that the upper levels of the trees are grown on, at most.
SAMPLE_ROWS = 20_000

#: Vectors in a branch that one task splits further, about, and in a leaf that can be split, at most.
BRANCH_ROWS, LEAF_ROWS = 20_000, 1_000

#: Vectors in a block of a larger leaf, about.
BLOCK_ROWS = 1_500

#: A split parts too little if more than this share of the vectors goes to one side.
MOST_ON_A_SIDE = 0.65

#: Half the width of the zone around a split that goes to both sides, for vectors of length 1.
SPILL = 0.02


def _split(vectors: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float]:
    """A direction through two random vectors, and the median along it."""
    a, b = vectors[random.integers(len(vectors), size=2)]
    direction = a - b + 1e-9 * random.standard_normal(len(a))
    direction /= np.linalg.norm(direction)
    return direction, float(np.median(vectors @ direction))


def _sides(place: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Which vectors go to either side, by their place along a split; None if it parts too little."""
    left, right = place < SPILL, place >= -SPILL
    return None if max(left.sum(), right.sum()) > MOST_ON_A_SIDE * len(place) else (left, right)


def _grow(sample: np.ndarray, depth: int, random: np.random.Generator) -> list[tuple[np.ndarray, float] | None]:
    """The upper splits of a tree in level order: the children of split i are 2i + 1 and 2i + 2.

    None stands for a part that is not split further.
    """
    splits, parts = [], [sample]
    for _ in range(depth):
        below = []
        for part in parts:
            split = _split(part, random) if len(part) > 1 else None
            sides = _sides(part @ split[0] - split[1]) if split else None
            splits.append(split if sides else None)
            below += [part[side] for side in sides] if sides else [part[:0]] * 2
        parts = below
    return splits


def _branches(vectors: np.ndarray, splits: list[tuple[np.ndarray, float] | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of ``vectors`` in each lowest branch of a tree; a row may be in several."""
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if node >= len(splits) or splits[node] is None:
            yield node, rows
        elif len(rows):
            direction, cut = splits[node]
            place = vectors[rows] @ direction - cut
            waiting += [(2 * node + 1, rows[place < SPILL]), (2 * node + 2, rows[place >= -SPILL])]


def _leaves(vectors: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Split a branch down to its leaves."""
    random = np.random.default_rng(seed)
    waiting = [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        sides = None
        if len(rows) > LEAF_ROWS:
            direction, cut = _split(vectors[rows], random)
            sides = _sides(vectors[rows] @ direction - cut)
        if sides:
            waiting += [rows[side] for side in sides]
        else:
            yield rows


def _unit(lists: pa.Array) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    if not len(lists):
        return np.zeros((0, 1))
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _candidate_branches(nodes: DataFrame, trees: range) -> DataFrame:
    """Every node with its vector, once for each branch of each tree that it falls into. Trees are given by number.

    ``part`` is 0 in a branch to be split further. One that stays whole is dealt
    to several parts, as it may be of any size.
    """
    depth = max(0, int(np.ceil(np.log2(max(nodes.count(), 1) / BRANCH_ROWS))))
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    grown = _unit(sample.combine_chunks())
    splits = [_grow(grown, depth, np.random.default_rng(tree)) for tree in trees]

    def run(batches):
        for batch in batches:
            vectors = _unit(batch.column(1))
            for tree, upper in zip(trees, splits):
                for branch, rows in _branches(vectors, upper):
                    whole = branch < len(upper)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), (tree << 28) + branch)), pa.array(rows % 64 + 1 if whole else 0 * rows),
                         *batch.take(pa.array(rows)).columns], ["branch", "part", "node", "vector"])

    return nodes.mapInArrow(run, "branch long, part long, node long, vector array<float>")


def _leaf_members(branches: DataFrame) -> DataFrame:
    """The nodes of every leaf of every tree, as ``leaf, node``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, branch = table["node"].to_numpy(), table["branch"][0].as_py()
        if table["part"][0].as_py():
            return pa.table({"leaf": np.full(len(nodes), branch << 24), "node": nodes})
        leaves = list(_leaves(_unit(table["vector"].combine_chunks()), branch))
        numbers = np.repeat(np.arange(len(leaves)), [len(rows) for rows in leaves])
        return pa.table({"leaf": (branch << 24) + numbers, "node": nodes[np.concatenate(leaves)]})

    return branches.groupBy("branch", "part").applyInArrow(run, "leaf long, node long")


def _members(nodes: DataFrame, trees: int) -> DataFrame:
    """The nodes of all leaves. Vectors of different lengths are never in one leaf.

    Each length has trees of its own, but where all its vectors fit a leaf, they are one.
    """
    length = F.size("vector")
    many = [r.length for r in nodes.groupBy(length.alias("length")).count().where(F.col("count") > LEAF_ROWS)
            .orderBy("length").collect()]
    few = nodes.where(~length.isin(many)).select((-length).cast("long").alias("leaf"), "node")
    forests = [_leaf_members(_candidate_branches(nodes.where(length == n), range(i * trees, (i + 1) * trees)))
               for i, n in enumerate(many)]
    return reduce(DataFrame.unionByName, forests, few)


def _met_before(leaf: int, one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Which pairs of rows also share a leaf of a lower number, given the leaves of each row."""
    flat = [np.concatenate(rows) for rows in (one, two)]
    lower = np.intersect1d(*flat)
    lower = lower[lower < leaf]
    held = []
    for rows, leaves in zip((one, two), flat):
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        known = np.isin(leaves, lower)
        held.append(np.zeros((len(rows), len(lower)), np.float32))
        held[-1][row[known], np.searchsorted(lower, leaves[known])] = 1
    return held[0] @ held[1].T > 0


def _joined(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        reached = np.array([start]) if root[start] < 0 else np.zeros(0, int)
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(links[reached].any(axis=0) & (root < 0))
    return root


def _links(members: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Per node and place of comparison, the number of vectors linked and a node they lead to: ``node, others, root``.

    Every link is counted once, in the first leaf that its two vectors share.
    A large leaf is cut into blocks, and every two blocks meet once. Only
    counts and the links that join components leave a task.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("block", "ascending"), ("node", "ascending")])
        node, block, copies = (table[name].to_numpy() for name in ("node", "block", "copies"))
        leaf, within = table["leaf"][0].as_py(), table["low"][0].as_py() == table["high"][0].as_py()
        vectors, leaves = _unit(table["vector"].combine_chunks()), table["leaves"].to_numpy()
        half = len(node) if within else int((block == block[0]).sum())
        one, two = slice(0, half), slice(0 if within else half, None)
        near = vectors[one] @ vectors[two].T >= similarity
        if within:
            np.fill_diagonal(near, False)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if len(rows):
            near[np.ix_(rows, columns)] &= ~_met_before(leaf, list(leaves[one][rows]), list(leaves[two][columns]))
        links = np.zeros((len(node), len(node)), bool)
        links[one, two] = near
        links |= links.T
        linked = np.flatnonzero(links.any(axis=1))
        links = links[np.ix_(linked, linked)]
        return pa.table({"node": node[linked], "others": (links @ copies[linked].astype(np.float64)).astype(np.int64),
                         "root": node[linked][_joined(links)]})

    several = members.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1").select(
        "leaf", F.ceil(F.col("n") / max(BLOCK_ROWS, LEAF_ROWS)).cast("int").alias("blocks"))
    known = nodes.join(members.groupBy("node").agg(F.collect_set("leaf").alias("leaves")), "node")
    blocks = (members.join(several, "leaf").join(known, "node")
              .withColumn("block", F.pmod(F.hash("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return blocks.groupBy("leaf", "low", "high").applyInArrow(run, "node long, others long, root long")


def vector_duplicates(vectors: DataFrame, similarity: float = 0.9, trees: int = TREES) -> DataFrame:
    """Vectors linked by a cosine of at least ``similarity``, and their components.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by
    links) and ``kept``, true where that is the vector itself.

    Equal vectors are one node, so any number of copies costs one comparison.
    Every link reported is exact in double precision. A pair is missed when no
    tree keeps it together.

    A vector links only with vectors of its own length, and with nothing if it
    is NULL, empty or zero, or holds a NULL or a value that is not finite. Rows
    with a NULL id are ignored. An empty table gives no rows.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    nodes = stored(rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).select("node", "vector", "copies"), "vectors")
    members = stored(_members(nodes.select("node", "vector"), trees), "vector-leaves")
    links = stored(_links(members, nodes, similarity), "vector-links")
    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    joins = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = (nodes.join(linked, "node", "left").join(components(joins), "node", "left")
             .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
