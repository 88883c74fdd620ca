"""The 30-day rollup with subtotals by release year, by window and overall.

Distinct raters can't be added up from level to level. So each level is counted
from rows that hold every rater once per group, and those rows are merged from
the rows of the level below. No task has to hold the raters of several levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.time import window_start_seconds
from reelflow.operators.enrich import MAX_BROADCAST_TITLES, bounded_broadcast
from reelflow.operators.parse import RATINGS_FROM_MESSAGES_SQL, usable
from reelflow.sources.titles import TITLES_SQL

# Grouping columns of each level, from the lowest to the highest.
LEVELS = {"movie": ["window_start", "year", "movie_id"], "year": ["window_start", "year"], "window": ["window_start"], "all": []}


def release_years(titles: DataFrame) -> DataFrame:
    """``movie_id, year`` by the first catalogue line of each movie, so that a rating counts once."""
    first = F.min(F.struct("line_no", "year")).alias("first")
    return (titles.where("movie_key is not null").groupBy(F.col("movie_key").alias("movie_id")).agg(first)
            .select("movie_id", F.col("first.year").alias("year")))


def rollup_subtotals(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating count, sum and distinct raters per ``level``: movie, year, window and all.

    Columns that a level does not group by are NULL; a movie without a release
    year has a NULL year at the level of years as well.
    """
    raters = (usable(ratings).groupBy(window_start_seconds(F.col("ts")).alias("window_start"), "movie_id", "user_id")
              .agg(F.count("*").alias("ratings"), F.sum("rating").alias("total")))
    raters = raters.join(bounded_broadcast(release_years(titles), MAX_BROADCAST_TITLES), "movie_id")
    levels = []
    for level, keys in LEVELS.items():
        if levels:
            raters = raters.groupBy(*keys, "user_id").agg(F.sum("ratings").alias("ratings"), F.sum("total").alias("total"))
        groups = raters.groupBy(*keys).agg(F.sum("ratings").alias("rating_count"), F.sum("total").alias("rating_sum"),
                                           F.count("user_id").alias("unique_rating_count"))
        levels.append(groups.where("rating_count is not null").withColumn("level", F.lit(level)))
    return reduce(lambda lower, higher: lower.unionByName(higher, allowMissingColumns=True), levels).select(
        "level", "window_start", "year", "movie_id", "rating_count", "rating_sum", "unique_rating_count")


# Reference SQL (DuckDB): each level aggregated on its own.
def _level_sql(name: str, keys: list[str]) -> str:
    columns = [key if key in keys else f"NULL AS {key}" for key in ("window_start", "year", "movie_id")]
    return f"""
SELECT '{name}' AS level, {', '.join(columns)}, count(*) AS rating_count, CAST(sum(rating) AS BIGINT) AS rating_sum,
       count(DISTINCT user_id) AS unique_rating_count
FROM dated {'GROUP BY ' + ', '.join(keys) if keys else 'HAVING count(*) > 0'}"""


ROLLUP_SUBTOTALS_SQL = f"""
WITH years AS (SELECT movie_key, year FROM ({TITLES_SQL})
               QUALIFY row_number() OVER (PARTITION BY movie_key ORDER BY line_no) = 1),
     dated AS (SELECT CAST(floor(epoch(ts) / 2592000) AS BIGINT) * 2592000 AS window_start, year, movie_id, user_id, rating
               FROM ({RATINGS_FROM_MESSAGES_SQL}) JOIN years ON movie_id = movie_key WHERE ts IS NOT NULL)
{_level_sql("movie", ["window_start", "year", "movie_id"])} UNION ALL {_level_sql("year", ["window_start", "year"])}
UNION ALL {_level_sql("window", ["window_start"])} UNION ALL {_level_sql("all", [])}
"""
