"""Bursts of ratings: alerts merged into episodes, and days far above a movie's usual.

Both work on sums per day and movie, so ratings are shuffled once, after being
combined, and later steps grow with days and movies only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.time import day_start, epoch_day
from reelflow.operators.anomalies import SEVEN_DAY_STATS_SQL, SHIPPED_MIN_COUNT, daily_sums, passes, window_stats
from reelflow.operators.enrich import title_side, with_titles
from reelflow.operators.parse import RATINGS_FROM_MESSAGES_SQL
from reelflow.sources.titles import TITLES_SQL

#: Days before a day that show a movie's usual number of ratings.
BASELINE_DAYS = 28
#: Standard deviations above the usual number that make a surge.
SURGE_DEVIATIONS = 3


def alert_episodes(ratings: DataFrame, titles: DataFrame, days: int, min_count: int, min_mean: float) -> DataFrame:
    """One row per movie and run of alert windows that overlap or touch.

    ``alert_count`` windows of ``days`` days reached both thresholds and
    ``peak_count`` is the most ratings in one of them. ``rating_count`` and
    ``avg_rating`` describe the episode as a whole, each rating counted once.
    """
    windows = window_stats(ratings, days).where(passes(min_count, min_mean)).select(
        "movie_id", "rating_count", epoch_day(F.col("period_start")).alias("first_day"))
    by_start = Window.partitionBy("movie_id").orderBy("first_day")
    apart = F.coalesce(F.col("first_day") - F.lag("first_day").over(by_start) > days, F.lit(False))
    episodes = (windows.withColumn("apart", apart)
                .withColumn("episode", F.count_if("apart").over(by_start))
                .groupBy("movie_id", "episode")
                .agg(F.min("first_day").alias("first_day"), (F.max("first_day") + days).alias("end_day"),
                     F.count("*").alias("alert_count"), F.max("rating_count").alias("peak_count")))
    # An episode's days join the daily sums by equality; a range join would pair all days with all episodes.
    covered = episodes.withColumn("day", F.explode(F.sequence("first_day", F.col("end_day") - 1)))
    whole = (covered.join(daily_sums(ratings), ["movie_id", "day"])
             .groupBy("movie_id", "first_day", "end_day", "alert_count", "peak_count")
             .agg(F.sum("rating_count").alias("rating_count"),
                  (F.sum("rating_sum").cast("double") / F.sum("rated_count")).alias("avg_rating")))
    return with_titles(whole, title_side(titles)).select(
        "movie_id", "title", day_start(F.col("first_day")).alias("episode_start"),
        day_start(F.col("end_day")).alias("episode_end"), "alert_count", "peak_count", "rating_count", "avg_rating")


def rating_surges(ratings: DataFrame, titles: DataFrame, min_count: int = SHIPPED_MIN_COUNT) -> DataFrame:
    """Days on which a movie has more ratings than its usual number explains.

    A surge exceeds the mean of the ``BASELINE_DAYS`` days before by more than
    ``SURGE_DEVIATIONS`` standard deviations; days without ratings count as 0.
    The first ``BASELINE_DAYS`` days of a movie are not judged. The comparison
    is squared and made on whole numbers, so a tie is never a surge.
    """
    by_day = Window.partitionBy("movie_id").orderBy("day")
    before = by_day.rangeBetween(-BASELINE_DAYS, -1)
    n = F.col("rating_count").cast("decimal(18,0)")
    excess = BASELINE_DAYS * n - F.col("total")
    spread = BASELINE_DAYS * F.col("squares") - F.col("total") * F.col("total")
    surges = (daily_sums(ratings).select("movie_id", "day", "rating_count")
              .withColumn("first_day", F.first("day").over(by_day))
              .withColumn("total", F.coalesce(F.sum("rating_count").over(before), F.lit(0)).cast("decimal(18,0)"))
              .withColumn("squares", F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(36,0)"))
              .where((F.col("day") - F.col("first_day") >= BASELINE_DAYS) & (F.col("rating_count") >= min_count)
                     & (excess > 0) & (excess * excess > SURGE_DEVIATIONS**2 * spread))
              .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "movie_id", "rating_count",
                      (F.col("total").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
                      (F.sqrt(spread.cast("double")) / BASELINE_DAYS).alias("baseline_stddev")))
    return with_titles(surges, title_side(titles)).select(
        "day", "movie_id", "title", "rating_count", "baseline_mean", "baseline_stddev")


# Reference SQL (DuckDB): episodes of seven-day alerts with count >= 3 and mean
# >= 3.25, their ratings found by comparing every rating's time.
SEVEN_DAY_EPISODES_SQL = f"""
WITH alerts AS (SELECT * FROM ({SEVEN_DAY_STATS_SQL}) WHERE rating_count >= 3 AND avg_rating >= 3.25),
starts AS (SELECT a.movie_id, a.period_start FROM alerts a WHERE NOT EXISTS (
    SELECT 1 FROM alerts b WHERE b.movie_id = a.movie_id AND b.period_start < a.period_start
                             AND b.period_end >= a.period_start)),
episodes AS (
    SELECT a.movie_id, s.period_start AS episode_start, max(a.period_end) AS episode_end,
           count(*) AS alert_count, max(a.rating_count) AS peak_count
    FROM alerts a ASOF JOIN starts s ON a.movie_id = s.movie_id AND a.period_start >= s.period_start
    GROUP BY 1, 2),
whole AS (
    SELECT e.*, count(*) AS rating_count, avg(r.rating) AS avg_rating
    FROM episodes e JOIN ({RATINGS_FROM_MESSAGES_SQL}) r
      ON r.movie_id = e.movie_id AND r.ts >= e.episode_start AND r.ts < e.episode_end
    GROUP BY ALL)
SELECT w.movie_id, t.title, episode_start, episode_end, alert_count, peak_count, rating_count, avg_rating
FROM whole w JOIN ({TITLES_SQL}) t ON w.movie_id = t.movie_key
"""

# Reference SQL (DuckDB): surges, with every one of the 28 days before looked up.
RATING_SURGES_SQL = f"""
WITH daily AS (
    SELECT movie_id, CAST(ts AS DATE) AS day, count(*) AS n FROM ({RATINGS_FROM_MESSAGES_SQL})
    WHERE ts IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT * FROM daily d
    WHERE n >= 2 AND day - (SELECT min(day) FROM daily f WHERE f.movie_id = d.movie_id) >= 28),
baseline AS (
    SELECT j.movie_id, j.day, j.n, CAST(sum(coalesce(b.n, 0)) AS HUGEINT) AS s,
           CAST(sum(coalesce(b.n, 0) * coalesce(b.n, 0)) AS HUGEINT) AS q
    FROM judged j CROSS JOIN range(1, 29) g(i)
    LEFT JOIN daily b ON b.movie_id = j.movie_id AND b.day = j.day - CAST(g.i AS INTEGER)
    GROUP BY ALL)
SELECT day, b.movie_id, title, n AS rating_count, s / 28 AS baseline_mean, sqrt(28 * q - s * s) / 28 AS baseline_stddev
FROM baseline b JOIN ({TITLES_SQL}) t ON b.movie_id = t.movie_key
WHERE 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
"""
