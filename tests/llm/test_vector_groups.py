"""Links in groups of close vectors against brute force. The vectors are made up for the tests."""

import numpy as np
import pytest

from reelflow.llm import vector_duplicates as vectors


def _table(spark, rows):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")


@pytest.mark.parametrize("branch_rows", [20_000, 1_000])
def test_every_link_of_a_large_dense_group_counts(spark, monkeypatch, branch_rows):
    monkeypatch.setattr(vectors, "BRANCH_ROWS", branch_rows)
    random = np.random.default_rng(5)
    centre = random.standard_normal(32)
    centre /= np.linalg.norm(centre)
    dense = centre + 0.035 * random.standard_normal((4000, 32))
    rows = np.concatenate([dense, random.standard_normal((1000, 32)), dense[:50]]).astype(np.float32)
    unit = rows.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in vectors.vector_duplicates(_table(spark, rows), 0.95).collect()}
    assert len(got) == len(rows) and expected[:4000].mean() > 2000
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= expected).all() and found.sum() >= 0.999 * expected.sum()
    assert {got[i].component_id for i in range(4000) if expected[i]} == {0}


@pytest.mark.parametrize("leaf_rows", [1_000, 50])
def test_vectors_link_within_their_length(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(vectors, "LEAF_ROWS", leaf_rows)
    random = np.random.default_rng(6)
    rows = []
    for length, n in ((8, 200), (4, 120), (3, 6), (1, 2)):
        some = random.standard_normal((n, length))
        rows += [*some, *(some[: n // 2] * 3 + 0.05 * random.standard_normal((n // 2, length)))]
    # A vector that begins like one of another length.
    rows += [np.append(rows[0], 0.0)]
    rows = [row.astype(np.float32) for row in rows]
    unit = [row.astype(np.float64) / np.linalg.norm(row.astype(np.float64)) for row in rows]
    expected = [sum(len(a) == len(b) and a @ b >= 0.9 for b in unit) - 1 for a in unit]
    got = {r.vec_id: r.n_links for r in vectors.vector_duplicates(_table(spark, rows)).collect()}
    found = [got[i] for i in range(len(rows))]
    assert found[-1] == 0 and all(f <= e for f, e in zip(found, expected))
    assert sum(found) >= (1 if leaf_rows > len(rows) else 0.9) * sum(expected) > 0
