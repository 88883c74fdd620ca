"""Properties checked on generated inputs against plain-Python statements of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelflow.functions.text import lenient_int, strict_date_timestamp
from reelflow.operators import anomalies
from reelflow.operators.parse import parse_rating_records
from reelflow.sources.titles import parse_title_lines
from tests.builders import title_lines, topic_records

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

_EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")
_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def reference_int(text):
    if text is None:
        return None
    s = _EDGE.sub("", text)
    if not _NUMBER.fullmatch(s):
        return None
    value = int(s.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


def reference_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        d = dt.date.fromisoformat(text)
    except ValueError:
        return None
    return dt.datetime(d.year, d.month, d.day)


number_text = st.text(alphabet="0123456789+-. \t\x01\x0bxe", max_size=12) | st.integers(
    min_value=-(2**33), max_value=2**33).map(str) | st.floats(allow_nan=True).map(str)
date_text = st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.isoformat()) | st.text(
    alphabet="0123456789-/ ", min_size=8, max_size=11)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=150))
def test_lenient_int_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(lenient_int(F.col("s")).alias("v")).collect()]
    assert got == [reference_int(v) for v in values]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=150))
def test_strict_date_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(strict_date_timestamp(F.col("s")).alias("v")).collect()]
    assert got == [reference_date(v) for v in values]


# Made-up rating lines, some with malformed ratings.
rating_line = st.tuples(
    st.dates(min_value=dt.date(2023, 12, 1), max_value=dt.date(2024, 2, 28)),
    st.integers(min_value=1, max_value=4),
    st.sampled_from(["u1", "u2", "u3", " u1", "U1"]),
    st.sampled_from(["1", "2", "3", "4", "5", "x", "", "4.5"]),
).map(lambda t: f"{t[0].isoformat()},{t[1]},{t[2]},{t[3]}")


@SETTINGS
@given(st.lists(rating_line, min_size=1, max_size=60), st.integers(min_value=1, max_value=9))
def test_every_rating_lands_in_d_windows(spark, lines, days):
    ratings = parse_rating_records(topic_records(spark, lines))
    stats = anomalies.window_stats(ratings, days)
    total = stats.agg(F.sum("rating_count")).first()[0]
    assert total == days * len(lines)
    assert stats.where(F.col("period_end") != F.col("period_start") + F.expr(f"INTERVAL {days} DAYS")).count() == 0


@SETTINGS
@given(st.lists(rating_line, min_size=1, max_size=60), st.integers(min_value=1, max_value=4),
       st.floats(min_value=1.0, max_value=5.0))
def test_raising_a_threshold_adds_no_alert(spark, lines, count, mean):
    ratings = parse_rating_records(topic_records(spark, lines))
    titles = parse_title_lines(title_lines(spark, ["1,2000,A", "2,2000,B", "3,2000,C", "4,2000,D"]))
    low = {tuple(r) for r in anomalies.detect(ratings, titles, 3, count, mean).collect()}
    high = {tuple(r) for r in anomalies.detect(ratings, titles, 3, count + 1, mean + 0.5).collect()}
    assert high <= low


field_text = st.text(alphabet='ab ,"é雪1', max_size=8)


@SETTINGS
@given(st.lists(st.tuples(field_text, field_text, field_text, st.sampled_from([0, 1])), min_size=1, max_size=60))
def test_catalogue_lines_round_trip_through_csv(spark, rows):
    import csv
    import io

    from reelflow.sources.titles import parse_title_lines
    from tests.builders import title_lines

    lines = []
    for a, b, c, quote_all in rows:
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
                   lineterminator="").writerow([a, b, c])
        lines.append(out.getvalue())
    got = parse_title_lines(title_lines(spark, lines)).orderBy("line_no").collect()
    expected = [tuple(v if v != "" else None for v in r[:3]) for r in rows]
    assert [(r.movie_id, r.year, r.title) for r in got] == expected
