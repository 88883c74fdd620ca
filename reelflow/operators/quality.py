"""Data-quality side output: rating records no rollup or alert can use.

A record is unusable when its date does not parse (``bad_date``), its movie
id does not parse (``bad_movie``) or no catalogue line carries that id
(``unknown_movie``); the first reason that applies is given. A bad rating or
user id does not make a record unusable - such a rating still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.time import utc_date_of_seconds
from reelflow.operators.enrich import MAX_BROADCAST_TITLES, bounded_broadcast
from reelflow.operators.parse import RATINGS_FROM_MESSAGES_SQL, decode_records, parse_rating_lines
from reelflow.sources.titles import TITLES_SQL


def known_movies(titles: DataFrame) -> DataFrame:
    """Distinct catalogue ids, flagged ``known``."""
    return (
        titles.where(F.col("movie_key").isNotNull())
        .select(F.col("movie_key").alias("movie_id"))
        .distinct()
        .withColumn("known", F.lit(True))
    )


def dropped_ratings(records: DataFrame, titles: DataFrame) -> DataFrame:
    """``partition, offset, csv, reason`` for every unusable record, repeats included."""
    lines = decode_records(records, keep=["partition", "offset"])
    parsed = parse_rating_lines(lines, "csv", keep=["partition", "offset", "csv"])
    known = bounded_broadcast(known_movies(titles), MAX_BROADCAST_TITLES)
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(F.col("movie_id").isNull(), F.lit("bad_movie"))
        .when(F.col("known").isNull(), F.lit("unknown_movie"))
    )
    return (
        parsed.join(known, "movie_id", "left")
        .select("partition", "offset", "csv", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def daily_quality(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Per UTC ingest day: records, usable ratings and each reason a record
    cannot be used, plus usable ratings whose rating did not parse.

    ``ingest_date, records, usable, bad_date, bad_movie, unknown_movie,
    null_rating``; the reasons are counted as in ``dropped_ratings`` (first
    reason only), so ``usable + bad_date + bad_movie + unknown_movie =
    records``. One aggregation with map-side combining; the catalogue ids
    are broadcast after a size check.
    """
    lines = decode_records(records, keep=["timestamp"])
    parsed = parse_rating_lines(lines, "csv", keep=["timestamp"])
    known = bounded_broadcast(known_movies(titles), MAX_BROADCAST_TITLES)
    flagged = parsed.join(known, "movie_id", "left")
    bad_date = F.col("ts").isNull()
    bad_movie = ~bad_date & F.col("movie_id").isNull()
    unknown = ~bad_date & ~bad_movie & F.col("known").isNull()
    usable_row = ~bad_date & ~bad_movie & ~unknown
    return flagged.groupBy(
        utc_date_of_seconds(F.unix_seconds("timestamp")).alias("ingest_date")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(usable_row).alias("usable"),
        F.count_if(bad_date).alias("bad_date"),
        F.count_if(bad_movie).alias("bad_movie"),
        F.count_if(unknown).alias("unknown_movie"),
        F.count_if(usable_row & F.col("rating").isNull()).alias("null_rating"),
    )


# Reference SQL (DuckDB): unusable records with their first reason.
DROPPED_RATINGS_SQL = f"""
SELECT "partition", "offset", csv,
       CASE WHEN ts IS NULL THEN 'bad_date'
            WHEN movie_id IS NULL THEN 'bad_movie'
            ELSE 'unknown_movie' END AS reason
FROM ({RATINGS_FROM_MESSAGES_SQL}) r
WHERE ts IS NULL OR movie_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({TITLES_SQL}) t WHERE t.movie_key = r.movie_id)
"""


# Reference SQL (DuckDB): record quality per UTC ingest day.
DAILY_QUALITY_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date,
       count(*) AS records,
       count(*) FILTER (WHERE ts IS NOT NULL AND movie_id IS NOT NULL AND known) AS usable,
       count(*) FILTER (WHERE ts IS NULL) AS bad_date,
       count(*) FILTER (WHERE ts IS NOT NULL AND movie_id IS NULL) AS bad_movie,
       count(*) FILTER (WHERE ts IS NOT NULL AND movie_id IS NOT NULL AND NOT known) AS unknown_movie,
       count(*) FILTER (WHERE ts IS NOT NULL AND movie_id IS NOT NULL AND known AND rating IS NULL) AS null_rating
FROM (SELECT r.*, EXISTS (SELECT 1 FROM ({TITLES_SQL}) t WHERE t.movie_key = r.movie_id) AS known
      FROM ({RATINGS_FROM_MESSAGES_SQL}) r)
GROUP BY 1
"""
