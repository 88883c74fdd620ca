"""Joining aggregates to the title catalogue.

The catalogue is a dimension bounded by the number of movies, so it is
normally broadcast and the aggregate side never shuffles for the join. The
broadcast is only requested after counting at most ``max_broadcast_rows + 1``
catalogue rows; a larger catalogue falls back to a shuffled join that Spark
plans (and adaptive execution may still turn into a broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.sources.titles import matching_titles

# Catalogue lines allowed on the broadcast side of a join.
MAX_BROADCAST_TITLES = 2_000_000


# Bytes allowed on the broadcast side: text as UTF-8, other values as 8 bytes.
MAX_BROADCAST_BYTES = 100_000_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` (reads at most one row more)."""
    size = sum((F.coalesce(F.octet_length(name), F.lit(0)) if kind == "string" else F.lit(8)
                for name, kind in df.dtypes), F.lit(0))
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return found.rows <= max_rows and (found.bytes or 0) <= MAX_BROADCAST_BYTES


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if its row count is proven small enough."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def title_side(titles: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_TITLES) -> DataFrame:
    """The ``(movie_id, title)`` join side of a parsed catalogue."""
    return bounded_broadcast(matching_titles(titles), max_broadcast_rows)


def with_titles(groups: DataFrame, titles_side: DataFrame) -> DataFrame:
    """Inner join on movie id: a movie with k catalogue lines gives k rows,
    one without any gives none."""
    return groups.join(titles_side, "movie_id", "inner")
