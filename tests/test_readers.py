"""Readers of real files: the rating folder and the title catalogue."""

import os

import pytest
from reelflow.sources.titles import parse_title_lines, read_title_file


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_title_file(spark, scratch):
    _write(scratch, "titles.csv", '1,2003,Alpha\n3,1999,"Gamma, Quoted"\n', 1_700_000_000)
    titles = parse_title_lines(read_title_file(spark, os.path.join(scratch, "titles.csv"))).collect()
    assert sorted((r.movie_key, r.title) for r in titles) == [(1, "Alpha"), (3, "Gamma, Quoted")]
