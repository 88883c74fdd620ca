"""Each user's active periods: runs of ratings without a break of over 30 days, kept in a stored table.

A rating is never too late. The stored periods of its user are merged with the
new ones, so a rating that fills a gap turns two stored rows into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelflow.operators.parse import parse_rating_records
from reelflow.sources.store import PartedTable
from reelflow.streaming.jobs import guard_settings, triggered

#: Longest time between two ratings of one period.
LONGEST_BREAK = "INTERVAL '30' DAY"
PERIOD = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()), T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.LongType())])


def rated_days(ratings: DataFrame) -> DataFrame:
    """Ratings as periods of one date each. This combines before the shuffle, so a busy user sends few rows."""
    known = ratings.dropna(subset=["ts", "movie_id", "user_id"])
    totals = known.groupBy("user_id", F.col("ts").alias("first_ts")).agg(
        F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
    return totals.withColumn("last_ts", F.col("first_ts")).select(*PERIOD.names)


def joined_periods(periods: DataFrame) -> DataFrame:
    """Periods of which those of a user that lie at most 30 days apart, or overlap, are made one.

    A user has at most one row per date and stored period here, so a window holds few rows for any user.
    """
    earlier = Window.partitionBy("user_id").orderBy("first_ts", "last_ts").rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = Window.partitionBy("user_id").orderBy("first_ts", "last_ts").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max("last_ts").over(earlier) + F.expr(LONGEST_BREAK)
    opens = F.coalesce(F.col("first_ts") > reached, F.lit(True))
    numbered = periods.withColumn("opens", opens).withColumn("period", F.count_if("opens").over(up_to_here))
    return numbered.groupBy("user_id", "period").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum")).select(*PERIOD.names)


def active_periods(ratings: DataFrame) -> DataFrame:
    """The active periods of all users. Ratings without a date, movie or user are ignored."""
    return joined_periods(rated_days(ratings))


class ActivePeriods:
    """The stored table of active periods, in a folder, in hash buckets of the user.

    Counts add up, so a batch must count once. Each row names the batch that
    its bucket last took in. All buckets of a batch are replaced together (see
    ``PartedTable``), so one row with the name of a batch shows that it is in.
    """

    def __init__(self, path: str, buckets: int = 64):
        self.buckets = buckets
        extra = [T.StructField("batch", T.StringType()), T.StructField("bucket", T.IntegerType())]
        self._parts = PartedTable(path, T.StructType([*PERIOD.fields, *extra]), "bucket")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._parts.read(spark).select(*PERIOD.names)

    def update(self, records: DataFrame, batch: str) -> None:
        """Take in topic records. If the batch of this name was the last one taken in, nothing changes."""
        spark = records.sparkSession
        self._parts.finish(spark)
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        new = active_periods(parse_rating_records(records)).select("*", bucket).persist()
        try:
            touched = [r.bucket for r in new.select("bucket").distinct().collect()]
            stored = self._parts.settled(spark).where(F.col("bucket").isin(touched))
            if touched and stored.where(F.col("batch") == batch).isEmpty():
                merged = joined_periods(stored.select(*PERIOD.names).unionByName(new.drop("bucket")))
                self._parts.replace_parts(merged.select("*", F.lit(batch).alias("batch"), bucket))
        finally:
            new.unpersist()

    def start(self, records: DataFrame, checkpoint: str, bounded: bool = False) -> StreamingQuery:
        """Keep the table up to date with a stream of topic records, always from the same checkpoint folder."""
        guard_settings(records.sparkSession, checkpoint, {"query": "active periods", "buckets": self.buckets})
        writer = (records.writeStream.queryName("active_periods").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, number: self.update(batch, f"{checkpoint}#{number}")))
        return triggered(writer, bounded, "1 minute").start()


# Reference SQL (DuckDB): over parsed ratings.
def active_periods_sql(ratings_sql: str) -> str:
    return f"""
WITH dated AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 DAY, TRUE) AS opens
    FROM ({ratings_sql}) WHERE ts IS NOT NULL AND movie_id IS NOT NULL AND user_id IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS period FROM dated)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rating_count,
       CAST(sum(rating) AS BIGINT) AS rating_sum
FROM numbered GROUP BY user_id, period
"""
