"""Subtotals of the rollup."""

from reelflow.operators.parse import parse_rating_lines
from reelflow.operators.subtotals import rollup_subtotals
from reelflow.sources.titles import parse_title_lines


def test_raters_count_once_at_every_level_and_rows_are_not_multiplied(spark):
    # Made-up ratings: u1 rates two movies of one year and one of another, and one rating has no user.
    lines = ["2024-01-01,1,u1,5", "2024-01-01,2,u1,3", "2024-01-01,3,u1,4", "2024-01-01,1,u2,1", "2024-01-01,1", "2024-06-01,1,u1,2"]
    ratings = parse_rating_lines(spark.createDataFrame([(line,) for line in lines], "csv string"))
    titles = parse_title_lines(spark.createDataFrame([(1, "1,2003,A"), (2, "2,2003,B"), (3, "3,NULL,C")], "line_no int, line string"))
    found = rollup_subtotals(ratings, titles)
    got = sorted((r.level, r.rating_count, r.rating_sum, r.unique_rating_count) for r in found.collect())
    assert got == [("all", 6, 15, 2), ("movie", 1, 2, 1), ("movie", 1, 3, 1), ("movie", 1, 4, 1), ("movie", 3, 6, 2),
                   ("window", 1, 2, 1), ("window", 5, 13, 2), ("year", 1, 2, 1), ("year", 1, 4, 1), ("year", 4, 9, 2)]
    # A plan that expands every rating to all levels makes one task hold the raters of them all.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert rollup_subtotals(ratings.limit(0), titles).count() == 0
