"""Each user's current rating of each movie, kept in a stored table.

A later-dated rating replaces an earlier one. Every stored row carries the
version of its rating - date, then time of arrival and place in the topic - and
only a newer version replaces it. So the table comes out the same however the
stream is ordered, cut into batches or retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelflow.operators.parse import RATING_COLUMNS, parse_rating_records
from reelflow.schemas import RATING
from reelflow.sources.store import BucketedTable
from reelflow.streaming.jobs import guard_settings, triggered

KEY = ("user_id", "movie_id")
ARRIVAL = ["timestamp", "partition", "offset"]
STORED_RATING = T.StructType([*RATING.fields, T.StructField("timestamp", T.TimestampType()),
                              T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest-dated rating of every user and movie; of equal dates, the one that arrived last."""
    version = F.max(F.struct("ts", *ARRIVAL, "rating")).alias("latest")
    return ratings.groupBy(*KEY).agg(version).select("latest.*", *KEY).select(*STORED_RATING.names)


class CurrentRatings:
    """The stored table of current ratings, in a folder."""

    def __init__(self, path: str, buckets: int = 64):
        self._table = BucketedTable(path, STORED_RATING, KEY, latest_ratings, buckets)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).select("user_id", "movie_id", "ts", "rating")

    def update(self, records: DataFrame) -> None:
        """Take in topic records. Ratings without a date, movie, user or rating are ignored."""
        self._table.update(parse_rating_records(records, ARRIVAL).dropna(subset=RATING_COLUMNS))

    def start(self, records: DataFrame, checkpoint: str, bounded: bool = False) -> StreamingQuery:
        """Keep the table up to date with a stream of topic records."""
        guard_settings(records.sparkSession, checkpoint, {"query": "current ratings", "buckets": self._table.buckets})
        writer = (records.writeStream.queryName("current_ratings").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, _: self.update(batch)))
        return triggered(writer, bounded, "1 minute").start()


# Reference SQL (DuckDB): over parsed ratings with the arrival of their records.
def current_ratings_sql(ratings_sql: str) -> str:
    return f"""
SELECT user_id, movie_id, ts, rating FROM ({ratings_sql})
WHERE ts IS NOT NULL AND movie_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""
