"""Drift between the stored table and a recompute."""

from reelflow.operators.reconcile import rollup_drift

SCHEMA = ("window_start long, movie_id string, title string, rating_count int, rating_sum int, "
          "unique_rating_count int")


def test_statuses(spark):
    # Made-up stored and recomputed rows.
    stored = spark.createDataFrame([
        (0, "1", "a", 5, 20, 5),      # same
        (0, "2", "b", 5, 20, 20),     # estimate within max(2, 15%) of 19: same
        (0, "3", "c", 5, 20, 5),      # count changed
        (0, "4", "d", 5, 20, 5),      # only stored
    ], SCHEMA)
    new = spark.createDataFrame([
        (0, "1", "a", 5, 20, 5),
        (0, "2", "b", 5, 20, 19),
        (0, "3", "c", 6, 20, 5),
        (30, "1", "a", 1, 4, 1),      # only recomputed
    ], SCHEMA)
    got = sorted((r.window_start, r.movie_id, r.status) for r in rollup_drift(stored, new).collect())
    assert got == [(0, "3", "changed"), (0, "4", "only_stored"), (30, "1", "only_recomputed")]
