"""The command-line launcher, run on folder topics."""

import os

import pytest

from reelflow.operators.feed import decode_alert_records
from reelflow.sources.store import ParquetRollupStore
from reelflow.sources.topic import FolderTopic
from reelflow.streaming import main as launcher
from tests.builders import topic_records


def test_mode_is_checked_before_start():
    with pytest.raises(ValueError):
        launcher.parse_args(["--titles", "t", "--ratings", "r", "--alerts", "a", "--store", "s",
                             "--checkpoints", "c", "--mode", "B"])


def test_topic_specs():
    kafka = launcher.topic_from("kafka:b1:9092,b2:9092/movie-ratings")
    assert (kafka.servers, kafka.topic, kafka.starting_offsets) == ("b1:9092,b2:9092", "movie-ratings", "latest")
    assert isinstance(launcher.topic_from("/data/topic"), FolderTopic)


def test_whole_job_once(spark, scratch):
    titles = os.path.join(scratch, "titles.csv")
    with open(titles, "w", encoding="utf-8") as f:
        f.write("1,2000,Alpha\n")
    # Made-up ratings: a burst on Jan 5 and later dates that close its windows.
    lines = ["2024-01-05,1,u1,4", "2024-01-05,1,u2,5", "2024-03-20,1,u3,3"]
    FolderTopic(f"{scratch}/ratings").publish(topic_records(spark, lines).coalesce(1))
    launcher.main([
        "--titles", titles, "--ratings", f"{scratch}/ratings", "--alerts", f"{scratch}/alerts",
        "--store", f"{scratch}/store", "--checkpoints", f"{scratch}/ck", "--mode", "c", "--once",
    ], spark=spark)
    stored = [(r.window_start, r.rating_count, r.rating_sum) for r in ParquetRollupStore(f"{scratch}/store").read(spark).collect()]
    assert stored == [(1702944000, 2, 9)]
    alerts = [(r.movie_id, r.rating_count, r.avg_rating) for r in decode_alert_records(FolderTopic(f"{scratch}/alerts").read(spark)).collect()]
    assert alerts == [(1, 2, 4.5)]


def test_jdbc_store_without_driver_fails_before_start():
    with pytest.raises(SystemExit):
        launcher.store_from("jdbc:mysql://db/ratings")


def test_batch_query_command_writes_parquet(spark, scratch, data_root):
    from reelflow.plans import batch
    from reelflow.plans import main as batch_main

    folder = f"{data_root}/sf0.001"
    batch_main.main(["rollup", folder, "--output", f"{scratch}/rollup"], spark=spark)
    written = spark.read.parquet(f"{scratch}/rollup")
    assert written.exceptAll(batch.rollup(spark, folder)).count() == 0
    assert batch.rollup(spark, folder).exceptAll(written).count() == 0
