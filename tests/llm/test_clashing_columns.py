"""Columns of the input may have the names that an operation uses inside. All rows are made up for the tests."""

import datetime as dt

from reelflow.llm.line_templates import without_recurring_lines
from reelflow.llm.url_lists import listed_captures


def test_recurring_lines(spark):
    notice = "Please read all of our rules before you write here"
    words = ["apple", "river", "stone", "cloud", "table", "music"]
    rows = [(f"{' '.join(f'{w}{i}{k}' for k in range(30))}\n{notice}", i, "d", "l", "t", "x") for i, w in enumerate(words)]
    got = without_recurring_lines(spark.createDataFrame(
        rows, "text string, doc_id long, digest string, dropped_lines string, text_digest string, doc string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted((r[0].split("\n")[0], *r[1:]) for r in rows)


def test_listed_captures(spark):
    day = dt.datetime(2024, 1, 2)
    captures = spark.createDataFrame([("http://bad.example/x", day, "f", "c", "i")],
                                     "url string, fetched_at timestamp, found_lists string, capture string, intervals string")
    changes = spark.createDataFrame([("spam", "bad.example", "add", day)],
                                    "list string, entry string, action string, changed_at timestamp")
    assert tuple(listed_captures(captures, changes).first()) == ("http://bad.example/x", day, "f", "c", "i", ["spam"])
