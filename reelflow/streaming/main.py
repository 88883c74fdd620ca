"""Command-line launcher of the whole rating job.

    python -m reelflow.streaming.main \\
        --titles s3://bucket/movie_titles.csv \\
        --ratings kafka:broker-1:9092,broker-2:9092/movie-ratings \\
        --alerts kafka:broker-1:9092/movie-rating-alerts \\
        --store s3://bucket/rollup --checkpoints s3://bucket/checkpoints/ratings \\
        --window-days 1 --min-count 2 --min-mean 2.0 --mode C

A topic is ``kafka:<servers>/<topic>`` or a folder of Parquet segments. The
store is a Parquet folder, or ``jdbc:...`` with the user and password taken
from ``REELFLOW_JDBC_USER`` and ``REELFLOW_JDBC_PASSWORD`` (never from the
command line). The mode is checked before anything starts. ``--once``
processes what is available and stops; otherwise the rollup is written every
20 seconds and alerts as soon as possible, until either output fails.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelflow.session import use_utc
from reelflow.sources.store import JdbcRollupStore, ParquetRollupStore
from reelflow.sources.titles import parse_title_lines, read_title_file, rest_of_line_catalogue
from reelflow.sources.topic import FolderTopic, KafkaTopic
from reelflow.streaming import jobs
from reelflow.streaming.history import run_on_topic


def topic_from(spec: str, starting_offsets: str = "latest"):
    """``kafka:<servers>/<topic>`` or a folder path."""
    if spec.startswith("kafka:"):
        servers, _, topic = spec[len("kafka:"):].rpartition("/")
        if not servers or not topic:
            raise ValueError(f"expected kafka:<servers>/<topic>, got {spec!r}")
        return KafkaTopic(servers, topic, starting_offsets=starting_offsets)
    return FolderTopic(spec)


def _postgres_connect(url: str, user: str, password: str):
    """A DB-API connection factory for a ``jdbc:postgresql://`` URL, or None
    when no PostgreSQL driver for Python is installed."""
    try:
        import psycopg2 as driver
    except ImportError:
        try:
            import psycopg as driver
        except ImportError:
            return None
    dsn = url[len("jdbc:"):]
    return lambda: driver.connect(dsn, user=user, password=password)


def store_from(spec: str):
    """A Parquet folder, or a JDBC URL with credentials from the environment."""
    if spec.startswith("jdbc:"):
        user = os.environ.get("REELFLOW_JDBC_USER", "")
        password = os.environ.get("REELFLOW_JDBC_PASSWORD", "")
        connect = _postgres_connect(spec, user, password) if spec.startswith("jdbc:postgresql:") else None
        if connect is None:
            raise SystemExit("a jdbc: store needs a PostgreSQL URL and psycopg2 or psycopg installed")
        return JdbcRollupStore(spec, properties={"user": user, "password": password}, connect=connect)
    return ParquetRollupStore(spec)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="reelflow.streaming.main", description=__doc__.split("\n\n")[0])
    p.add_argument("--titles", required=True, help="title catalogue file (headerless CSV)")
    p.add_argument("--ratings", required=True, help="rating topic: kafka:<servers>/<topic> or a folder")
    p.add_argument("--alerts", required=True, help="alert topic: kafka:<servers>/<topic> or a folder")
    p.add_argument("--store", required=True, help="stored rollup: a Parquet folder or a jdbc: URL")
    p.add_argument("--checkpoints", required=True, help="shared folder for the outputs' checkpoints")
    p.add_argument("--window-days", type=int, default=1)
    p.add_argument("--min-count", type=int, default=2)
    p.add_argument("--min-mean", type=float, default=2.0)
    p.add_argument("--mode", default="C", help="A (early results) or C (final results)")
    p.add_argument("--starting-offsets", default="latest", help="Kafka starting offsets on first start")
    p.add_argument("--exact", action="store_true", help="exact distinct raters instead of a sketch")
    p.add_argument("--titles-rest-of-line", action="store_true",
                   help="keep everything after the second comma as the title instead of reading CSV")
    p.add_argument("--rocksdb", action="store_true", help="keep streaming state in RocksDB")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = p.parse_args(argv)
    args.mode, _, _ = jobs.emission(args.mode)
    if args.window_days < 1:
        p.error("--window-days must be at least 1")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("reelflow-ratings").getOrCreate()
    use_utc(spark)
    if args.rocksdb:
        jobs.use_state_store(spark, "rocksdb")
    store = store_from(args.store)
    job = jobs.RatingJob(
        args.checkpoints,
        mode=args.mode,
        alerts=jobs.AlertSettings(args.window_days, args.min_count, args.min_mean),
        exact=args.exact,
    )
    titles = (rest_of_line_catalogue if args.titles_rest_of_line else parse_title_lines)(
        read_title_file(spark, args.titles))
    run_on_topic(job, spark, topic_from(args.ratings, args.starting_offsets), titles, store, topic_from(args.alerts),
                 bounded=args.once)


if __name__ == "__main__":
    main()
