"""Small inputs that the tests build themselves."""

import datetime as dt

from reelflow.schemas import TOPIC_RECORD

EPOCH_INGEST = dt.datetime(2026, 3, 2)


def topic_records(spark, lines, partition=0, start_offset=0, seconds_apart=1):
    rows = []
    for i, line in enumerate(lines):
        key = line.split(",", 1)[0]
        rows.append(
            (
                key.encode(),
                line.encode(),
                "movie-ratings",
                partition,
                start_offset + i,
                EPOCH_INGEST + dt.timedelta(seconds=seconds_apart * (start_offset + i)),
                0,
            )
        )
    return spark.createDataFrame(rows, TOPIC_RECORD)


def title_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def file_lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((name, i + 1, line))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# A catalogue with a plain title, an unquoted comma, a quoted comma and an
# empty title (made up for the tests).
GOLDEN_TITLES = [
    "1,2003,Alpha",
    "2,NULL,Beta, the Sequel",
    '3,1999,"Gamma, Quoted"',
    "4,2001,",
]

# Made-up rating lines with deliberately malformed fields: a repeat rater and
# a window edge (movie 1), values exactly on both thresholds (movie 2), a
# fractional rating, a bad rating, an extra field and a duplicate (movie 3), a
# short line (movie 4), an unknown movie, a bad id, a bad date and an empty line.
GOLDEN_RATINGS = [
    "2024-01-01,1,u1,5",
    "2024-01-01,1,u2,3",
    "2024-01-17,1,u1,4",
    "2024-01-18,1,u3,2",
    "2024-01-02,2,u1,1",
    "2024-01-02,2,u2,3",
    "2024-01-03,3,u1,4.5",
    "2024-01-03,3,u2,x",
    "2024-01-04,3,u3,1,extra",
    "2024-01-04,3,u3,1",
    "2024-01-05,4,u1",
    "2024-01-06,99,u1,5",
    "2024-01-06,x,u1,5",
    "not-a-date,1,u1,5",
    ",,,",
]
