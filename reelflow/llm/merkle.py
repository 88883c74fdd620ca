"""A Merkle manifest of a table: one digest vouches for every row.

The rows of a group are the leaves of a binary hash tree in the order of their
key, and the groups' roots are the leaves of one more tree. Built levels are
stored as rows that link to their parent. A recursive query then climbs from
every leaf to the root at once: it appends the siblings met on the way and
hashes them with the digest that the row has now, which shows whether the row
is still the one that was built in.

Siblings of ``STEP`` levels lie in one row, so a climb over a billion leaves
joins three times instead of thirty. Upper rows, which many leaves pass, are
stored in copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.places import placed
from reelflow.llm.storage import stored

#: Levels that one stored row spans: a block of 2**STEP nodes is hashed at once.
STEP = 10
#: Leaves that may climb through one copy of a row.
LEAVES_PER_COPY = 1 << 16

_GROUPS = ""


def _hashed(digests: str) -> str:
    """SQL for the digest of joined digests, which count as hexadecimal text."""
    return f"unhex(sha2(lower(hex({digests})), 256))"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values: each as its UTF-8 length, a colon and the text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _blocks(nodes: DataFrame, storey: int) -> DataFrame:
    """Hash each block of ``2**STEP`` neighbours up to one node.

    Every node gets its ``steps``, the siblings before and after it on each
    level, the block's ``top``, and the place of its parent row.
    """
    kept = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "total")])
    size = 1 << STEP
    last, parent = "element_at(done, -1)", _hashed(
        "concat(get(element_at(done, -1), 2 * i), coalesce(get(element_at(done, -1), 2 * i + 1), X''))")
    levels = f"""aggregate(slice(sequence(1, {STEP}), 1, rise), array(nodes.digest), (done, _) ->
        concat(done, array(transform(sequence(0, (size({last}) - 1) div 2), i -> {parent}))))"""
    steps = f"""transform(slice(sequence(0, {STEP - 1}), 1, rise), level -> struct(
        if(shiftright(i, level) % 2 = 1, get(get(levels, level), shiftright(i, level) - 1), X'') AS before,
        if(shiftright(i, level) % 2 = 0, coalesce(get(get(levels, level), shiftright(i, level) + 1), X''), X'') AS after))"""
    # The outer transform has one element. It binds the levels to a name, so that they are hashed once per block.
    hashed = f"""transform(array({levels}), levels ->
        transform(nodes, (node, i) -> struct(node, {steps} AS steps, get(element_at(levels, -1), 0) AS top)))[0]"""
    return (
        nodes.groupBy("tree", F.expr(f"place div {size}").alias("block"))
        .agg(F.sort_array(F.collect_list(kept)).alias("nodes"), F.first("total").alias("total"),
             F.sum("leaves").alias("leaves_above"))
        .withColumn("rise", F.expr(f"if(total = 1, 0, least({STEP}, length(bin(total - 1))))"))
        .select("tree", "block", F.expr(f"(total - 1) div {size} + 1").alias("total"), "leaves_above",
                F.explode(F.expr(hashed)).alias("n"))
        .select("tree", F.lit(storey).alias("storey"), "n.node.*", "n.steps", "n.top", "block", "total", "leaves_above")
    )


def _name(tree: Column | str, storey: Column | int, place: Column | str) -> Column:
    return F.concat_ws("/", F.lit(storey) if isinstance(storey, int) else storey, place, tree)


def _storeys(nodes: DataFrame) -> list[DataFrame]:
    """All storeys of the trees over placed nodes, the lowest first."""
    built = []
    while True:
        storey = stored(_blocks(nodes, len(built)), "merkle-nodes")
        built.append(storey)
        nodes = (storey.where("total > 1").groupBy("tree", F.col("block").alias("place"))
                 .agg(F.first("total").alias("total"), F.first("top").alias("digest"), F.first("leaves_above").alias("leaves")))
        if storey.where("total > 1").isEmpty():
            return built


def verified(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check each row against it.

    ``rows`` has ``key`` and ``group``, by which rows are ordered and grouped,
    ``leaf``, the digest built into the tree, and ``found``, the digest that the
    row has when it is checked (see ``leaf_digest``). Digests are binary.

    Returns per row, as hexadecimal text: ``leaf``; ``subroot`` of its group;
    ``root``; ``proof_sha256`` of all siblings on its way; ``folded_root``, which
    the found digest leads to; and ``verified``, whether that is the root.

    Groups and keys may be NULL, which sorts first. Rows that share a key are
    ordered by their digests. Without rows the result is empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), "key", F.col("leaf").alias("digest"), "found", F.lit(1).cast("long").alias("leaves"))
    storeys = _storeys(placed(leaves, "tree", "key", "digest", "found"))
    # Each group ends in one node, whose top is its subroot.
    ends = [s.where("total = 1").groupBy("tree").agg(F.first("top").alias("digest"), F.first("leaves_above").alias("leaves"))
            for s in storeys]
    subroots = ends[0]
    for more in ends[1:]:
        subroots = subroots.unionByName(more)
    groups = _storeys(placed(subroots.select(F.lit(_GROUPS).alias("tree"), F.col("tree").alias("group"), "digest", "leaves"),
                             "tree", "group"))
    nodes = None
    for storey in groups + storeys[1:]:
        is_group = "group" in storey.columns
        own = F.concat(F.lit("root of "), F.col("group")) if is_group else _name("tree", F.col("storey"), "place")
        part = _linked(storey).select(own.alias("node"), "steps", "top", "up", "leaves_above", "ends_group",
                                      F.explode(F.expr(f"sequence(0, leaves div {LEAVES_PER_COPY})")).alias("copy"))
        nodes = part if nodes is None else nodes.unionByName(part)
    return _climbed(_linked(storeys[0]), stored(nodes, "merkle-links"))


def _linked(storey: DataFrame) -> DataFrame:
    """Add ``up``, the name of the parent row: in the same tree, or that of the group in the tree of groups."""
    last = F.col("total") == 1
    up = (F.when(~last, _name("tree", F.col("storey") + 1, "block"))
          .when(F.col("tree") != _GROUPS, F.concat(F.lit("root of "), F.col("tree"))))
    return storey.withColumn("up", up).withColumn("ends_group", last & (F.col("tree") != _GROUPS))


def _climbed(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    fold = f"aggregate({{0}}.steps, {{1}}, (h, s) -> {_hashed('concat(s.before, h, s.after)')})"
    met = "aggregate({0}.steps, {1}, (all, s) -> concat(all, s.before, s.after))"
    spark = leaves.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    # Spark stops a recursion at a million rows by default; this one has a few rows per leaf.
    spark.conf.set(limit, "-1")
    try:
        climbed = stored(spark.sql(f"""
            WITH RECURSIVE climb AS (
                SELECT key, place, digest AS leaf, up, leaves_above, {met.format("l", "X''")} AS siblings,
                       {fold.format("l", "found")} AS folded, if(ends_group, top, NULL) AS subroot, top
                FROM {{leaves}} l
                UNION ALL
                SELECT c.key, c.place, c.leaf, n.up, n.leaves_above, {met.format("n", "c.siblings")},
                       {fold.format("n", "c.folded")}, coalesce(c.subroot, if(n.ends_group, n.top, NULL)), n.top
                FROM climb c JOIN {{nodes}} n
                  ON c.up = n.node AND c.place % (c.leaves_above div {LEAVES_PER_COPY} + 1) = n.copy)
            SELECT key, leaf, subroot, top AS root, siblings, folded FROM climb WHERE up IS NULL""",
            leaves=leaves, nodes=nodes), "merkle-proofs")
    finally:
        spark.conf.set(limit, before)
    text = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "siblings", "folded")}
    return climbed.select(
        "key", text["leaf"].alias("leaf"), text["subroot"].alias("subroot"), text["root"].alias("root"),
        F.sha2(text["siblings"], 256).alias("proof_sha256"), text["folded"].alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
