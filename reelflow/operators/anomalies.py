"""Threshold alerts over D-day windows sliding by one day.

A window is ``[s, s + D days)`` for every UTC midnight ``s``; a rating on day
``t`` belongs to the D windows starting on days ``t - D + 1 .. t``. Per
(window, movie) the alert compares the number of ratings (NULL ratings
included) and the mean of the non-NULL ratings with two inclusive minimums;
a NULL mean fails. Overlapping windows are not merged, so one burst can
raise up to D alerts.

Batch plan: ratings are first summed per (day, movie) - count, non-NULL
count and sum, all additive - and only those daily rows are copied into the
D windows that hold them. Copying D times each rating (what a sliding
``window`` expression does) would multiply the shuffled rows by D; copying
daily sums multiplies a far smaller table. The mean is ``sum / non-NULL
count`` in double precision, the same value as ``avg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.formats import alert_json
from reelflow.functions.time import day_start, epoch_day
from reelflow.operators.enrich import title_side, with_titles
from reelflow.operators.parse import RATINGS_FROM_MESSAGES_SQL, usable
from reelflow.sources.titles import TITLES_SQL

# Alert settings as the job ships them: one-day windows, at least two
# ratings and a mean of at least 2.0.
SHIPPED_DAYS = 1
SHIPPED_MIN_COUNT = 2
SHIPPED_MIN_MEAN = 2.0

ALERT_COLUMNS = ["period_start", "period_end", "title", "movie_id", "rating_count", "avg_rating"]
STATS_COLUMNS = [
    "period_start",
    "period_end",
    "movie_id",
    "rating_count",
    "rated_count",
    "rating_sum",
    "avg_rating",
]


def daily_sums(ratings: DataFrame) -> DataFrame:
    """Per (day, movie): ratings, non-NULL ratings and their sum."""
    return (
        usable(ratings)
        .groupBy(epoch_day(F.col("ts")).alias("day"), "movie_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.count("rating").alias("rated_count"),
            F.sum("rating").cast("long").alias("rating_sum"),
        )
    )


def window_stats(ratings: DataFrame, days: int) -> DataFrame:
    """Per (window, movie) with at least one rating: ``rating_count``,
    ``rated_count``, ``rating_sum`` and ``avg_rating``, before any threshold."""
    if days < 1:
        raise ValueError("window length must be at least one day")
    daily = daily_sums(ratings)
    if days == 1:
        windows = daily.withColumnRenamed("day", "start_day")
    else:
        windows = (
            daily.select(
                F.explode(F.sequence(F.col("day") - (days - 1), F.col("day"))).alias("start_day"),
                "movie_id",
                "rating_count",
                "rated_count",
                "rating_sum",
            )
            .groupBy("start_day", "movie_id")
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("rated_count").alias("rated_count"),
                F.sum("rating_sum").alias("rating_sum"),
            )
        )
    return windows.select(
        day_start(F.col("start_day")).alias("period_start"),
        day_start(F.col("start_day") + days).alias("period_end"),
        "movie_id",
        "rating_count",
        "rated_count",
        "rating_sum",
        (F.col("rating_sum").cast("double") / F.col("rated_count").cast("double")).alias("avg_rating"),
    )


def passes(min_count: int, min_mean: float):
    """Both thresholds inclusive; a NULL mean fails."""
    return (F.col("rating_count") >= F.lit(min_count)) & (F.col("avg_rating") >= F.lit(float(min_mean)))


def alerts_from_stats(stats: DataFrame, titles: DataFrame, min_count: int, min_mean: float) -> DataFrame:
    kept = stats.where(passes(min_count, min_mean))
    return with_titles(kept, title_side(titles)).select(*ALERT_COLUMNS)


def detect(
    ratings: DataFrame,
    titles: DataFrame,
    days: int = SHIPPED_DAYS,
    min_count: int = SHIPPED_MIN_COUNT,
    min_mean: float = SHIPPED_MIN_MEAN,
) -> DataFrame:
    """Alerts: ``period_start, period_end, title, movie_id, rating_count,
    avg_rating`` for every (window, movie) reaching both thresholds, one row
    per matching catalogue line."""
    return alerts_from_stats(window_stats(ratings, days), titles, min_count, min_mean)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alert rows to the ``value`` text published on the alert topic."""
    return alerts.select(alert_json(*[F.col(c) for c in ALERT_COLUMNS]).alias("value"))


def _window_stats_sql(days: int) -> str:
    return f"""
SELECT r.ts - to_days(CAST(g.i AS INTEGER)) AS period_start,
       r.ts - to_days(CAST(g.i AS INTEGER)) + to_days({days}) AS period_end,
       r.movie_id,
       count(*) AS rating_count,
       count(r.rating) AS rated_count,
       CAST(sum(r.rating) AS BIGINT) AS rating_sum,
       avg(r.rating) AS avg_rating
FROM ({RATINGS_FROM_MESSAGES_SQL}) r CROSS JOIN range({days}) g(i)
WHERE r.ts IS NOT NULL AND r.movie_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def _alerts_sql(days: int, min_count: int, min_mean: float) -> str:
    return f"""
SELECT s.period_start, s.period_end, t.title, s.movie_id, s.rating_count, s.avg_rating
FROM ({_window_stats_sql(days)}) s JOIN ({TITLES_SQL}) t ON s.movie_id = t.movie_key
WHERE s.rating_count >= {min_count} AND s.avg_rating >= {float(min_mean)}
"""


# Reference SQL (DuckDB), brute force: every rating copied into each of its
# windows, then grouped. Alerts with the shipped settings (1 day, 2, 2.0).
SHIPPED_ALERTS_SQL = _alerts_sql(SHIPPED_DAYS, SHIPPED_MIN_COUNT, SHIPPED_MIN_MEAN)
# Alerts over seven-day windows with count >= 3 and mean >= 3.25.
SEVEN_DAY_ALERTS_SQL = _alerts_sql(7, 3, 3.25)
# Unfiltered seven-day window measures.
SEVEN_DAY_STATS_SQL = _window_stats_sql(7)
# The JSON text of each shipped-settings alert.
SHIPPED_ALERT_JSON_SQL = f"""
SELECT '{{"period_start":"' || strftime(period_start, '%Y-%m-%dT%H:%M:%S.%gZ')
       || '","period_end":"' || strftime(period_end, '%Y-%m-%dT%H:%M:%S.%gZ') || '"'
       || CASE WHEN title IS NULL THEN '' ELSE ',"title":' || CAST(to_json(title) AS VARCHAR) END
       || ',"movie_id":' || CAST(movie_id AS VARCHAR)
       || ',"rating_count":' || CAST(rating_count AS VARCHAR)
       || ',"avg_rating":' || CAST(avg_rating AS VARCHAR) || '}}' AS value
FROM ({SHIPPED_ALERTS_SQL})
"""
