"""Surges and episodes on small made-up ratings."""

import datetime as dt

from reelflow.operators.bursts import alert_episodes, rating_surges
from reelflow.operators.parse import parse_rating_lines
from reelflow.sources.titles import parse_title_lines
from tests.builders import title_lines


def _ratings(spark, counts, rating="4"):
    """``counts`` ratings of movie 1, by days after 1 January 2024."""
    first = dt.date(2024, 1, 1)
    lines = [(f"{first + dt.timedelta(days=day)},1,u{i},{rating}",) for day, n in counts.items() for i in range(n)]
    return parse_rating_lines(spark.createDataFrame(lines, "line string"), "line")


def test_a_tie_is_no_surge(spark):
    titles = parse_title_lines(title_lines(spark, ["1,2000,One"]))
    # One rating a day has no deviation: 1 more is a surge, the same number is not.
    steady = {day: 1 for day in range(28)}
    found = rating_surges(_ratings(spark, steady | {28: 2}), titles).collect()
    assert [(r.day, r.rating_count, r.baseline_mean, r.baseline_stddev) for r in found] == [
        (dt.date(2024, 1, 29), 2, 1.0, 0.0)]
    # Half the days with 2, half without: mean 1, deviation 1, so that 4 is exactly the limit.
    uneven = {day: 2 for day in range(0, 28, 2)}
    assert rating_surges(_ratings(spark, uneven | {28: 4}), titles).count() == 0
    assert rating_surges(_ratings(spark, uneven | {28: 5}), titles).count() == 1
    # A movie's first 28 days are not judged.
    assert rating_surges(_ratings(spark, {0: 1, 27: 50}), titles).count() == 0


def test_touching_alerts_are_one_episode(spark):
    titles = parse_title_lines(title_lines(spark, ["1,2000,One", "1,2000,Again"]))
    # Alert windows start on days -1, 0, 2, 3, 6 and 7: that of day 0 ends where that of day 2 starts.
    found = alert_episodes(_ratings(spark, {0: 3, 3: 4, 7: 3}), titles, 2, 3, 3.0).collect()
    rows = sorted((r.title, str(r.episode_start.date()), str(r.episode_end.date()), r.alert_count, r.peak_count,
                   r.rating_count, r.avg_rating) for r in found)
    assert rows == [(title, *episode) for title in ("Again", "One") for episode in (
        ("2023-12-31", "2024-01-06", 4, 4, 7, 4.0), ("2024-01-07", "2024-01-10", 2, 3, 3, 4.0))]
