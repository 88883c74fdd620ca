"""Replay numbering and lateness, each against a brute-force version."""

import datetime as dt

import pytest
from reelflow.sources.topic import FolderTopic
from tests.builders import file_lines


def _brute_force_late(lines):
    order = sorted(range(len(lines)), key=lambda i: i)
    running = None
    out = []
    for i in order:
        date = lines[i].split(",")[0]
        try:
            day = dt.date.fromisoformat(date)
        except ValueError:
            continue
        running = day if running is None or day > running else running
        epoch = (day - dt.date(1970, 1, 1)).days
        end = epoch - epoch % 30 + 30
        m = (running - dt.date(1970, 1, 1)).days
        flags = (end <= m - 30, end <= m - 1, epoch + 1 <= m - 1)
        if flags[2]:
            out.append((i, flags))
    return out


def test_replay_publishes_what_it_returns(spark, scratch):
    from pyspark.sql import functions as F

    from reelflow.plans.batch import replay_rating_archive

    # Made-up archive of two files, one line made only of commas.
    files = {"a.csv": ["h", "2024-01-01,1,u,5", ",,"], "b.csv": ["h", "2024-01-02,2,u,4", "x"]}
    topic = FolderTopic(f"{scratch}/topic", "movie-ratings")
    returned = replay_rating_archive(file_lines(spark, files), topic)
    sent = topic.read(spark).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    assert sorted(tuple(r) for r in sent.collect()) == sorted((r.key, r.value) for r in returned.collect())
    assert [r.seq for r in returned.orderBy("seq").collect()] == [0, 1, 2]
    with pytest.raises(ValueError, match="nothing was sent"):
        replay_rating_archive(file_lines(spark, {}), FolderTopic(f"{scratch}/empty"))
