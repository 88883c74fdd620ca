"""Rating lines to typed ratings.

A rating line is ``yyyy-MM-dd,movie_id,user_id,rating``. The line is split
at every comma (quotes mean nothing); fields past the fourth are ignored and
missing ones are NULL. Malformed parts become NULL rather than failing:

* ``ts`` - midnight UTC of field 0 when it is exactly a valid yyyy-MM-dd date;
* ``movie_id``, ``rating`` - a 32-bit integer after removing surrounding
  blanks, with a decimal fraction cut off (``4.5`` gives 4);
* ``user_id`` - field 2 exactly as given (case, blanks and leading zeros
  matter).

Ratings are not range-checked, and a row with a NULL rating still counts as
a rating in the rollup and the alerts.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import comma_fields, decode_utf8, field, lenient_int, strict_date_timestamp

RATING_COLUMNS = ["ts", "movie_id", "user_id", "rating"]


def rating_columns(text: Column) -> list[Column]:
    """The four typed rating columns parsed from a rating line."""
    parts = comma_fields(text)
    return [
        strict_date_timestamp(field(parts, 0)).alias("ts"),
        lenient_int(field(parts, 1)).alias("movie_id"),
        field(parts, 2).alias("user_id"),
        lenient_int(field(parts, 3)).alias("rating"),
    ]


_OBSERVATIONS = itertools.count()


def parse_rating_lines(lines: DataFrame, text_col: str = "csv", keep: Sequence[str] = ()) -> DataFrame:
    """Parse the text column of ``lines``; ``keep`` names columns to carry along.

    The parsed rows carry an observed metric (``ratings_parsed_<n>``:
    records, records with a date, records with a movie id) that a job can
    read from its listener or streaming progress. Spark evaluates later
    filters above an observation, so ``usable`` tests the parsed columns
    instead of parsing the line a second time, and after any exchange that
    spread the input.
    """
    parsed = lines.select(*keep, *rating_columns(F.col(text_col)))
    return parsed.observe(
        f"ratings_parsed_{next(_OBSERVATIONS)}",
        F.count(F.lit(1)).alias("records"),
        F.count("ts").alias("dated"),
        F.count("movie_id").alias("with_movie"),
    )


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to ``csv`` text lines (the value as UTF-8)."""
    return records.select(*keep, decode_utf8(F.col("value")).alias("csv"))


def parse_rating_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to typed ratings, one per record, repeats included."""
    return parse_rating_lines(decode_records(records, keep), "csv", keep)


def usable(ratings: DataFrame) -> DataFrame:
    """Ratings that a window can hold: event time and movie id are known."""
    return ratings.where(F.col("ts").isNotNull() & F.col("movie_id").isNotNull())


def ratings_sql(source: str, keep: str) -> str:
    """Reference SQL (DuckDB) parsing the ``csv`` text column of ``source``,
    carrying the columns listed in ``keep``; an independent statement of the
    parsing rules for the tests."""
    return rf"""
SELECT {keep}, csv,
       CASE WHEN regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(p[1], '%Y-%m-%d') AS TIMESTAMP) END AS ts,
       CASE WHEN regexp_full_match(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(regexp_extract(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER) END AS movie_id,
       p[3] AS user_id,
       CASE WHEN regexp_full_match(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(regexp_extract(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+') AS INTEGER) END AS rating
FROM (SELECT *, string_split(csv, ',') AS p FROM {source})
"""


# Reference SQL (DuckDB): parsed ratings of the rating topic, with the record
# position kept.
RATINGS_FROM_MESSAGES_SQL = ratings_sql(
    '(SELECT "partition", "offset", "timestamp", decode(value) AS csv FROM rating_messages)',
    '"partition", "offset", "timestamp"',
)

# Reference SQL (DuckDB): the typed ratings of every record.
PARSED_RATINGS_SQL = f"SELECT ts, movie_id, user_id, rating FROM ({RATINGS_FROM_MESSAGES_SQL})"
