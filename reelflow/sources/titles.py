"""The title catalogue: a headerless CSV file ``movie_id,year,title``.

Two readings are offered. ``parse_title_lines`` is standard CSV (RFC 4180):
quoted fields may hold commas and doubled quotes, and a bare comma cuts the
title. ``rest_of_line_titles`` keeps everything after the second comma as the
title, for catalogues written without quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.text import trimmed_int

TITLE_CSV_SCHEMA = "movie_id STRING, year STRING, title STRING"
# RFC 4180: a doubled quote inside a quoted field stands for one quote.
TITLE_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def parse_title_lines(title_lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` to ``(line_no, movie_id, year, title, movie_key)``.

    The first three CSV fields become text columns; further fields are
    dropped, missing or empty ones are NULL, nothing is trimmed and the text
    ``NULL`` stays text. ``movie_key`` is the id as a 32-bit integer (white
    space and leading zeros ignored), NULL when it is not one; ratings match
    a catalogue line when their movie id equals it, and every matching line
    counts.
    """
    parsed = F.from_csv(F.col("line"), TITLE_CSV_SCHEMA, TITLE_CSV_OPTIONS).alias("c")
    return title_lines.select("line_no", parsed).select(
        "line_no",
        F.col("c.movie_id").alias("movie_id"),
        F.col("c.year").alias("year"),
        F.col("c.title").alias("title"),
        trimmed_int(F.col("c.movie_id")).alias("movie_key"),
    )


def rest_of_line_titles(title_lines: DataFrame) -> DataFrame:
    """Cut each line at its first two commas only; the rest is the title.

    A missing part is NULL and an empty part the empty string; quotes and
    further commas stay in the title exactly as written.
    """
    parts = F.split(F.col("line"), ",", 3)
    return title_lines.select(
        "line_no",
        F.get(parts, 0).alias("movie_id"),
        F.get(parts, 1).alias("year"),
        F.get(parts, 2).alias("title"),
    )


def rest_of_line_catalogue(title_lines: DataFrame) -> DataFrame:
    """The rest-of-line reading with the join key ``movie_key``, so the
    rollup and the alerts can use it in place of ``parse_title_lines``."""
    return rest_of_line_titles(title_lines).withColumn("movie_key", trimmed_int(F.col("movie_id")))


def read_title_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue file into ``(line_no, line)`` rows.

    A file carries no line numbers and joins need none, so ``line_no`` is
    NULL; the rows are usable as the static side of a streaming join.
    """
    return spark.read.text(path).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def matching_titles(titles: DataFrame) -> DataFrame:
    """The columns a rating join needs: the join key and the title text."""
    return titles.where(F.col("movie_key").isNotNull()).select(
        F.col("movie_key").alias("movie_id"), "title"
    )


# Reference SQL (DuckDB) for the parsed catalogue: RFC 4180 fields taken with
# a regular expression, outer quotes removed and doubled quotes undone.
TITLES_SQL = r"""
SELECT line_no, f[1] AS movie_id, f[2] AS year, f[3] AS title,
       CASE WHEN regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_key
FROM (SELECT line_no,
             list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                            lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                  THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                                  ELSE x END, '')) AS f
      FROM title_lines)
"""

# Reference SQL (DuckDB) for the rest-of-line reading of the catalogue.
TITLES_REST_OF_LINE_SQL = r"""
SELECT line_no,
       CASE WHEN strpos(line, ',') = 0 THEN line ELSE substr(line, 1, strpos(line, ',') - 1) END AS movie_id,
       CASE WHEN strpos(line, ',') = 0 THEN NULL
            WHEN strpos(substr(line, strpos(line, ',') + 1), ',') = 0 THEN substr(line, strpos(line, ',') + 1)
            ELSE substr(substr(line, strpos(line, ',') + 1), 1, strpos(substr(line, strpos(line, ',') + 1), ',') - 1) END AS year,
       CASE WHEN strpos(line, ',') = 0 OR strpos(substr(line, strpos(line, ',') + 1), ',') = 0 THEN NULL
            ELSE substr(substr(line, strpos(line, ',') + 1), strpos(substr(line, strpos(line, ',') + 1), ',') + 1) END AS title
FROM title_lines
"""
