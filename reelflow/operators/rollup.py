"""The 30-day rollup: per movie and window, count, sum and distinct raters.

Windows are 30 days long, aligned to 1970-01-01 UTC and half-open - not
calendar months. ``rating_count`` counts every rating, NULL ratings
included; ``rating_sum`` adds the non-NULL ratings (NULL if none); the
distinct count is over non-NULL ``user_id`` strings, either exact or a
HyperLogLog++ estimate (the streaming job's default, since its state per
group stays fixed in size).

The estimate must lie within max(2, 15%) of the exact count in every group.
At 5% relative standard error that is a 3-sigma bound, which millions of
groups break thousands of times (and small groups break through register
collisions: 11 for 14 raters in the test data). The default asks for 2.5%,
which Spark serves with 2048 registers (about 1.5 KB per group): a 6-sigma
bound.

Aggregation runs before the title join, so the catalogue never enters the
aggregation and the join sees one row per group. Partial aggregation runs
map-side, so a movie that draws a large share of all ratings adds one
partial row per input partition to the shuffle, not its ratings. The exact
distinct count first groups by (window, movie, user), which spreads a hot
movie over its raters before the final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.time import window_start_seconds
from reelflow.operators.enrich import title_side, with_titles
from reelflow.operators.parse import RATINGS_FROM_MESSAGES_SQL, usable
from reelflow.sources.titles import TITLES_SQL

DEFAULT_RSD = 0.025
ROLLUP_COLUMNS = [
    "window_start",
    "movie_id",
    "title",
    "rating_count",
    "rating_sum",
    "unique_rating_count",
]


def distinct_raters(exact: bool, rsd: float = DEFAULT_RSD) -> Column:
    if exact:
        return F.count_distinct("user_id")
    return F.approx_count_distinct("user_id", rsd)


def rollup_measures(exact: bool, rsd: float = DEFAULT_RSD) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").cast("long").alias("rating_sum"),
        distinct_raters(exact, rsd).cast("long").alias("unique_rating_count"),
    ]


def rollup_groups(ratings: DataFrame, exact: bool = False, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per (window_start, movie_id) measures, before the title join."""
    return (
        usable(ratings)
        .groupBy(window_start_seconds(F.col("ts")).alias("window_start"), "movie_id")
        .agg(*rollup_measures(exact, rsd))
    )


def rating_rollup(
    ratings: DataFrame,
    titles: DataFrame,
    exact: bool = False,
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """The rollup with titles: ``window_start`` (epoch seconds), ``movie_id``,
    ``title``, ``rating_count``, ``rating_sum``, ``unique_rating_count``."""
    groups = rollup_groups(ratings, exact, rsd)
    return with_titles(groups, title_side(titles)).select(*ROLLUP_COLUMNS)


def _rollup_sql(ratings_sql: str, titles_sql: str) -> str:
    return f"""
WITH ratings AS ({ratings_sql}), titles AS ({titles_sql})
SELECT CAST(floor(epoch(r.ts) / 2592000) AS BIGINT) * 2592000 AS window_start,
       r.movie_id, t.title,
       count(*) AS rating_count,
       CAST(sum(r.rating) AS BIGINT) AS rating_sum,
       count(DISTINCT r.user_id) AS unique_rating_count
FROM ratings r JOIN titles t ON r.movie_id = t.movie_key
WHERE r.ts IS NOT NULL AND r.movie_id IS NOT NULL
GROUP BY 1, r.movie_id, t.line_no, t.title
"""


# Reference SQL (DuckDB): the exact 30-day rollup of the rating topic.
ROLLUP_EXACT_SQL = _rollup_sql(RATINGS_FROM_MESSAGES_SQL, TITLES_SQL)
