"""What is sent to a message broker and a database, without either."""

import duckdb

from reelflow.schemas import STORED_ROLLUP
from reelflow.sources.store import merge_statement
from reelflow.sources.topic import KafkaTopic


def test_kafka_source_options():
    topic = KafkaTopic("broker:9092", "movie-ratings")
    assert topic.stream_options("rollup") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "movie-ratings", "startingOffsets": "latest",
        "failOnDataLoss": "false", "groupIdPrefix": "reelflow-rollup"}
    topic = KafkaTopic("broker:9092", "movie-ratings", "earliest", True, "team", 12, {"maxOffsetsPerTrigger": "5"})
    assert topic.stream_options("alerts") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "movie-ratings", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "groupIdPrefix": "team-alerts", "minPartitions": "12", "maxOffsetsPerTrigger": "5"}


def test_kafka_sink_options():
    assert KafkaTopic("broker:9092", "alerts").sink_options() == {
        "kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all", "topic": "alerts"}


def test_the_merge_statement_replaces_rows_by_key():
    db = duckdb.connect()
    types = {"bigint": "BIGINT", "string": "VARCHAR", "int": "INTEGER"}
    columns = ", ".join(f"{f.name} {types[f.dataType.simpleString()]} NOT NULL" for f in STORED_ROLLUP.fields)
    db.execute(f"CREATE TABLE ratings ({columns}, PRIMARY KEY (window_start, movie_id))")
    db.execute(f"CREATE TABLE staged ({columns})")
    # Made-up totals: one stored row is replaced, one stays, one is new.
    db.execute("INSERT INTO ratings VALUES (0, '1', 'a', 1, 1, 1), (0, '2', 'b', 2, 2, 2)")
    db.execute("INSERT INTO staged VALUES (0, '1', 'c', 9, 8, 7), (30, '1', 'd', 1, 5, 1)")
    for _ in range(2):
        db.execute(merge_statement("ratings", "staged"))
        assert db.sql("SELECT * FROM ratings ORDER BY ALL").fetchall() == [
            (0, "1", "c", 9, 8, 7), (0, "2", "b", 2, 2, 2), (30, "1", "d", 1, 5, 1)]
