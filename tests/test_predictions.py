"""Predicted ratings. All ratings are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from reelflow.operators.predictions import RatingModel, earlier_and_later, numbered_users

SCHEMA = "user_id string, movie_id int, rating int"


def _error(rows, predicted):
    return (sum((r.rating - predicted(r)) ** 2 for r in rows) / len(rows)) ** 0.5


@pytest.mark.parametrize("taste", [True, False])
def test_taste_counts_where_there_is_any(spark, scratch, taste):
    rng = random.Random(4)
    rows = [(f"u{u}", m, (5 if u % 2 == m % 2 else 1) if taste else rng.randint(1, 5))
            for u in range(60) for m in range(60) if rng.random() < 0.6]
    rng.shuffle(rows)
    learned, held = rows[:-400], rows[-400:]
    model = RatingModel(f"{scratch}/model")
    model.learn(spark.createDataFrame(learned, SCHEMA), blocks=4)
    got = model.predict(spark.createDataFrame(held, SCHEMA)).collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in got) == sorted(held)
    by_movie = {m: [r for _, movie, r in learned if movie == m] for m in range(60)}
    comparison = _error(got, lambda r: sum(by_movie[r.movie_id]) / len(by_movie[r.movie_id]))
    assert _error(got, lambda r: r.prediction) <= comparison * (0.5 if taste else 1.02)

    unknown = model.predict(spark.createDataFrame([("nobody", 1), ("u1", 999), (None, None)], "user_id string, movie_id int"))
    found = {r.movie_id: r.prediction for r in unknown.collect()}
    assert len(found) == 3 and found[999] == found[None] == pytest.approx(sum(r for *_, r in learned) / len(learned))


def test_nothing_to_learn_from(spark, scratch):
    model = RatingModel(f"{scratch}/model")
    model.learn(spark.createDataFrame([], SCHEMA))
    assert model.predict(spark.createDataFrame([("a", 1, 5)], SCHEMA)).first().prediction == 3


def test_users_get_numbers_of_their_own(spark):
    users = spark.range(5000).select(F.concat(F.lit("u"), F.col("id") % 3000).alias("user_id"))
    assert sorted(r.user for r in numbered_users(users).collect()) == [*range(1, 3001)]


def test_the_last_days_are_held_out(spark):
    ratings = spark.range(400).select(F.timestamp_seconds(F.col("id") * 86400).alias("ts"))
    earlier, later = earlier_and_later(ratings)
    assert (earlier.count(), later.count()) == (220, 180)
