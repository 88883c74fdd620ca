"""The Merkle manifest against trees built in plain Python. All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelflow.llm import merkle


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _expected(rows):
    """Per row: leaf, subroot, root, proof, folded root and whether they agree."""
    leaf = {r: _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3])) for r in rows}
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], leaf[r])) for g in groups}
    trees = {g: _levels([leaf[r] for r in members[g]]) for g in groups}
    top = _levels([trees[g][-1][0] for g in groups])
    out = []
    for j, g in enumerate(groups):
        for i, r in enumerate(members[g]):
            digest, siblings = _hash("altered") if r[3] else leaf[r], ""
            for levels, place in ((trees[g], i), (top, j)):
                for level in levels[:-1]:
                    pair = level[place - place % 2: place - place % 2 + 2]
                    other = pair[1 - place % 2] if len(pair) > 1 else ""
                    siblings += other
                    digest = _hash(other + digest if place % 2 else digest + other)
                    place //= 2
            out.append((r[0], leaf[r], trees[g][-1][0], top[-1][0], _hash(siblings), digest, not r[3]))
    return out


@pytest.mark.parametrize("step, per_copy", [(2, 3), (10, 1 << 16)])
def test_climbs_equal_plain_trees(spark, monkeypatch, step, per_copy):
    monkeypatch.setattr(merkle, "STEP", step)
    monkeypatch.setattr(merkle, "LEAVES_PER_COPY", per_copy)
    rng = random.Random(5)
    rows = [(i, "en" if i < 37 else rng.choice(["de", None, "", "é", "one"]), rng.choice(["é ü", "", None, "x" * 900]),
             rng.random() < 0.2) for i in range(70)]
    rows += [(1000, "alone", "x", False), (None, "en", "no key", False), (5, "en", "second of its key", True)]
    table = spark.createDataFrame(rows, "key long, group string, text string, altered boolean")
    leaf = merkle.leaf_digest(F.col("key"), F.col("group"), F.col("text"))
    found = F.when(F.col("altered"), F.unhex(F.lit(_hash("altered")))).otherwise(leaf)
    got = merkle.verified(table.select("key", "group", leaf.alias("leaf"), found.alias("found"))).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows)))


def test_no_rows_and_one_row(spark):
    row = spark.createDataFrame([("a",)], "key string").select(
        "key", F.lit(None).cast("string").alias("group"), *[merkle.leaf_digest(F.col("key")).alias(c) for c in ("leaf", "found")])
    assert merkle.verified(row.limit(0)).count() == 0
    only = merkle.verified(row).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == _hash("1:a")
    assert only.proof_sha256 == _hash("") and only.verified
