"""The archive backfill: merged into the stored table, and repeatable."""
from reelflow.plans import batch

SCHEMA = ("window_start long, movie_id string, title string, rating_count int, rating_sum int, "
          "unique_rating_count int")


def test_backfill_at_scale_within_the_sketch_bound(spark, data_root):
    from reelflow.operators.contract import accepted, check_rollup
    from reelflow.operators.rollup import rating_rollup

    folder = f"{data_root}/sf0.01"
    stored = {(r.window_start, r.movie_id): r for r in batch.rollup_backfill(spark, folder).collect()}
    exact = accepted(check_rollup(rating_rollup(batch._file_ratings(spark, folder), batch._titles(spark, folder),
                                                exact=True)))
    prior = {(r.window_start, r.movie_id): tuple(r) for r in batch.rollup_store_read(spark, folder).collect()}
    expected = {(r.window_start, r.movie_id): r for r in exact.collect()}
    assert expected
    for key, exp in expected.items():
        got = stored[key]
        assert (got.rating_count, got.rating_sum, got.title) == (exp.rating_count, exp.rating_sum, exp.title)
        assert abs(got.unique_rating_count - exp.unique_rating_count) <= max(2, 0.15 * exp.unique_rating_count)
    for key, row in stored.items():
        if key not in expected:
            assert tuple(row) == prior[key]


def test_alert_backfill_publishes_every_alert_once(spark, data_root):
    from reelflow.operators.anomalies import detect

    folder = f"{data_root}/sf0.01"
    published = [tuple(r) for r in batch.anomaly_backfill(spark, folder).collect()]
    direct = [tuple(r) for r in detect(batch._file_ratings(spark, folder), batch._titles(spark, folder)).collect()]
    assert published and sorted(published, key=str) == sorted(direct, key=str)
