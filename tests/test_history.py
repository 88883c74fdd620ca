"""The stored rating history, current ratings, and the replay with its report. All ratings are made up for the tests."""

import os
import random

import numpy as np
import pytest
from reelflow.plans.batch import checked_rollup
from reelflow.streaming.current import CurrentRatings
from tests.builders import topic_records


def test_current_ratings_do_not_depend_on_order_or_cuts(spark, scratch):
    rng = random.Random(2)
    lines = [f"2024-01-{rng.randrange(1, 9):02},{rng.choice(['1', '2', 'x'])},{rng.choice(['a', 'A', ' a', 'b'])},"
             f"{rng.choice(['1', '2', '3', '4', '5', 'x'])}" for _ in range(150)] + ["not-a-date,1,a,5", ",,,", ""]
    expected = {}
    for place, line in enumerate(lines):
        date, movie, user, rating = (line.split(",") + [""] * 3)[:4]
        if movie in ("1", "2") and rating.isdigit() and date.startswith("2024"):
            expected[user, int(movie)] = max(expected.get((user, int(movie)), ("",)), (date, place, int(rating)))
    records = topic_records(spark, lines).collect()
    for run, size in enumerate((200, 40)):
        rng.shuffle(records)
        table = CurrentRatings(f"{scratch}/table{run}", buckets=3)
        for at in range(0, len(records), size):
            batch = spark.createDataFrame(records[at:at + size], topic_records(spark, ["x"]).schema)
            table.update(batch)
            if at:
                table.update(batch)
        got = {(r.user_id, r.movie_id): (str(r.ts.date()), r.rating) for r in table.read(spark).collect()}
        assert got == {k: (v[0], v[2]) for k, v in expected.items()}
        assert table.read(spark).count() == len(expected)


def test_rejected_rows_are_set_aside(spark, scratch):
    rows = spark.createDataFrame([(0, 1, "Alpha", 2, 7, 2), (0, 2, None, 1, 3, 1)],
                                 "window_start long, movie_id int, title string, rating_count long, rating_sum long, "
                                 "unique_rating_count long")
    checked = checked_rollup(rows, f"{scratch}/rejects")
    aside = spark.read.parquet(f"{scratch}/rejects").collect()
    assert [r.movie_id for r in aside] == ["2"] and aside[0].reason
    assert checked.count() == 2
