"""Named schemas at every boundary of the library."""

from pyspark.sql import types as T

# Record schema of a message topic (the columns a Kafka source yields).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Typed ratings after parsing a rating line.
RATING = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# One line of the rating file archive.
RATING_FILE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One line of the headerless title catalogue.
TITLE_LINE = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The catalogue after CSV parsing; movie_key is the id ratings join on.
TITLE = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("movie_key", T.IntegerType()),
    ]
)

# The 30-day rollup as computed (Spark types).
ROLLUP = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("rating_sum", T.LongType()),
        T.StructField("unique_rating_count", T.LongType()),
    ]
)

# The rollup as the stored table holds it: every column NOT NULL,
# primary key (window_start, movie_id), movie_id VARCHAR(32),
# title VARCHAR(128) and 32-bit counts.
STORED_ROLLUP = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("rating_sum", T.IntegerType()),
        T.StructField("unique_rating_count", T.IntegerType()),
    ]
)
STORE_KEY = ["window_start", "movie_id"]
STORE_MOVIE_ID_MAX_CHARS = 32
STORE_TITLE_MAX_CHARS = 128

# One alert, in the field order of the published JSON object.
ALERT = T.StructType(
    [
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)
