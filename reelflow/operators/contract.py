"""The stored table's contract, checked before any rollup row is written.

The table holds ``window_start BIGINT, movie_id VARCHAR(32), title
VARCHAR(128)`` and three ``INTEGER`` counts, all ``NOT NULL``, keyed by
(window_start, movie_id). A row that breaks any of these would fail the
whole write, so every row is marked accepted or rejected with the first
reason that applies:

``null_<column>`` (first NULL column in column order), ``movie_id_too_long``,
``title_too_long`` (Unicode characters, not bytes), ``out_of_range`` (a
count or sum outside the 32-bit range) and ``duplicate_key`` (the key occurs
in more than one input row, as for a movie listed twice in the catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.rollup import ROLLUP_EXACT_SQL
from reelflow.schemas import STORE_KEY, STORE_MOVIE_ID_MAX_CHARS, STORE_TITLE_MAX_CHARS

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
CHECKED_COLUMNS = [
    "window_start",
    "movie_id",
    "title",
    "rating_count",
    "rating_sum",
    "unique_rating_count",
]
COUNT_COLUMNS = ["rating_count", "rating_sum", "unique_rating_count"]


def check_rollup(rows: DataFrame) -> DataFrame:
    """Every rollup row with ``accepted`` and ``reason`` (NULL when accepted).

    ``movie_id`` is written as decimal text, as the table stores it.
    """
    # Count rows per key on the incoming columns: decimal text of an integer
    # id is unique, so the count is the same, and rows that arrive
    # partitioned by (window_start, movie_id) from the rollup's aggregation
    # need no second shuffle.
    key_rows = F.count(F.lit(1)).over(Window.partitionBy(*STORE_KEY))
    typed = rows.select(
        F.col("window_start").cast("long").alias("window_start"),
        F.col("movie_id").cast("string").alias("movie_id"),
        F.col("title").cast("string").alias("title"),
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        key_rows.alias("key_rows"),
    )
    reason = None
    for c in CHECKED_COLUMNS:
        cond, label = F.col(c).isNull(), F.lit(f"null_{c}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    out_of_range = None
    for c in COUNT_COLUMNS:
        bad = (F.col(c) < F.lit(INT32_MIN)) | (F.col(c) > F.lit(INT32_MAX))
        out_of_range = bad if out_of_range is None else out_of_range | bad
    reason = (
        reason.when(F.char_length("movie_id") > STORE_MOVIE_ID_MAX_CHARS, F.lit("movie_id_too_long"))
        .when(F.char_length("title") > STORE_TITLE_MAX_CHARS, F.lit("title_too_long"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(F.col("key_rows") > 1, F.lit("duplicate_key"))
    )
    return typed.withColumn("reason", reason).select(
        *CHECKED_COLUMNS, F.col("reason").isNull().alias("accepted"), "reason"
    )


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("accepted")).select(*CHECKED_COLUMNS)


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted"))


def _contract_sql(rows_sql: str) -> str:
    return f"""
SELECT window_start, movie_id, title, rating_count, rating_sum, unique_rating_count,
       reason IS NULL AS accepted, reason
FROM (
  SELECT *,
         CASE WHEN window_start IS NULL THEN 'null_window_start'
              WHEN movie_id IS NULL THEN 'null_movie_id'
              WHEN title IS NULL THEN 'null_title'
              WHEN rating_count IS NULL THEN 'null_rating_count'
              WHEN rating_sum IS NULL THEN 'null_rating_sum'
              WHEN unique_rating_count IS NULL THEN 'null_unique_rating_count'
              WHEN length(movie_id) > {STORE_MOVIE_ID_MAX_CHARS} THEN 'movie_id_too_long'
              WHEN length(title) > {STORE_TITLE_MAX_CHARS} THEN 'title_too_long'
              WHEN rating_count NOT BETWEEN {INT32_MIN} AND {INT32_MAX}
                OR rating_sum NOT BETWEEN {INT32_MIN} AND {INT32_MAX}
                OR unique_rating_count NOT BETWEEN {INT32_MIN} AND {INT32_MAX} THEN 'out_of_range'
              WHEN count(*) OVER (PARTITION BY window_start, movie_id) > 1 THEN 'duplicate_key'
         END AS reason
  FROM (SELECT window_start, CAST(movie_id AS VARCHAR) AS movie_id, title,
               rating_count, rating_sum, unique_rating_count
        FROM ({rows_sql})))
"""


# Reference SQL (DuckDB): the exact rollup checked against the table contract.
ROLLUP_CONTRACT_SQL = _contract_sql(ROLLUP_EXACT_SQL)


def _upsert_sql() -> str:
    from reelflow.sources.store import STORED_ROLLUP_SQL, merge_sql

    accepted_rows = (
        "SELECT window_start, movie_id, title, rating_count, rating_sum, unique_rating_count "
        f"FROM ({ROLLUP_CONTRACT_SQL}) WHERE accepted"
    )
    return merge_sql(STORED_ROLLUP_SQL, accepted_rows)


# Reference SQL (DuckDB): the stored table after merging the accepted exact rollup.
ROLLUP_UPSERT_SQL = _upsert_sql()


def _drift_sql() -> str:
    from reelflow.sources.store import STORED_ROLLUP_SQL

    accepted_rows = (
        "SELECT window_start, movie_id, title, CAST(rating_count AS INTEGER) AS rating_count, "
        "CAST(rating_sum AS INTEGER) AS rating_sum, CAST(unique_rating_count AS INTEGER) AS unique_rating_count "
        f"FROM ({ROLLUP_CONTRACT_SQL}) WHERE accepted"
    )
    return f"""
SELECT coalesce(s.window_start, n.window_start) AS window_start,
       coalesce(s.movie_id, n.movie_id) AS movie_id,
       CASE WHEN n.movie_id IS NULL THEN 'only_stored'
            WHEN s.movie_id IS NULL THEN 'only_recomputed'
            ELSE 'changed' END AS status,
       s.rating_count AS stored_count, n.rating_count AS new_count,
       s.rating_sum AS stored_sum, n.rating_sum AS new_sum,
       s.unique_rating_count AS stored_unique, n.unique_rating_count AS new_unique
FROM ({STORED_ROLLUP_SQL}) s FULL OUTER JOIN ({accepted_rows}) n
  ON s.window_start = n.window_start AND s.movie_id = n.movie_id
WHERE n.movie_id IS NULL OR s.movie_id IS NULL
   OR s.rating_count <> n.rating_count
   OR s.rating_sum IS DISTINCT FROM n.rating_sum
   OR abs(s.unique_rating_count - n.unique_rating_count) > greatest(2.0, n.unique_rating_count * 0.15)
"""


# Reference SQL (DuckDB): keys where the stored table and the exact recompute differ.
ROLLUP_DRIFT_SQL = _drift_sql()
