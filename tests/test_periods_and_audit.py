"""Active periods and the audit of alerts. All ratings and alerts are made up for the tests."""

import datetime as dt
import random

import pytest

from reelflow.sources.titles import parse_title_lines
from reelflow.sources.topic import FolderTopic
from reelflow.streaming import jobs
from reelflow.streaming.audit import AlertAudit
from reelflow.streaming.periods import ActivePeriods
from tests.builders import title_lines, topic_records


def _periods(lines):
    """Periods by walking through each user's ratings in order of date."""
    by_user = {}
    for line in lines:
        date, movie, user, rating = (line.split(",") + [""] * 4)[:4]
        if date.startswith("20") and movie.isdigit():
            by_user.setdefault(user, []).append((dt.date.fromisoformat(date), int(rating) if rating.isdigit() else None))
    found = set()
    for user, ratings in by_user.items():
        ratings.sort(key=lambda r: r[0])
        runs = [[ratings[0]]]
        for rating in ratings[1:]:
            if (rating[0] - runs[-1][-1][0]).days <= 30:
                runs[-1].append(rating)
            else:
                runs.append([rating])
        for run in runs:
            known = [r for _, r in run if r is not None]
            found.add((user, run[0][0], run[-1][0], len(run), sum(known) if known else None))
    return found


def _stored(table, spark):
    rows = table.read(spark).collect()
    found = {(r.user_id, r.first_ts.date(), r.last_ts.date(), r.rating_count, r.rating_sum) for r in rows}
    assert len(found) == len(rows)
    return found


def test_periods_do_not_depend_on_order_cuts_or_retries(spark, scratch):
    rng = random.Random(3)
    lines = [f"{dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(900))},{rng.choice(['1', '2', 'x'])},"
             f"{rng.choice(['a', 'A', ' a', '', 'b'])},{rng.choice(['1', '5', 'x'])}" for _ in range(150)]
    lines += ["not-a-date,1,a,5", ",,,", "", "2030-01-01,1,c,x", "2030-01-31,1,c,x", "2030-03-03,1,c,1"]
    records = topic_records(spark, lines).collect()
    for run, size in enumerate((200, 60)):
        rng.shuffle(records)
        table = ActivePeriods(f"{scratch}/table{run}", buckets=3)
        for at in range(0, len(records), size):
            batch = spark.createDataFrame(records[at:at + size], topic_records(spark, ["x"]).schema)
            table.update(batch, f"batch {at}")
            table.update(batch, f"batch {at}")
        assert _stored(table, spark) == _periods(lines)


def test_a_late_rating_joins_two_stored_periods(spark, scratch):
    topic, table = FolderTopic(f"{scratch}/topic"), ActivePeriods(f"{scratch}/periods", buckets=2)
    first, late = ["2024-01-01,1,a,4", "2024-02-20,1,a,5"], ["2024-01-25,2,a,x"]
    for lines, periods in ((first, 2), (late, 1)):
        topic.publish(topic_records(spark, lines))
        table.start(topic.read_stream(spark), f"{scratch}/ck", bounded=True).awaitTermination()
        assert len(_stored(table, spark)) == periods
    assert _stored(table, spark) == _periods(first + late)


@pytest.mark.parametrize("alerts_first", [True, False])
def test_audit_lists_alerts_on_one_side_only(spark, scratch, alerts_first):
    ratings, alerts = FolderTopic(f"{scratch}/ratings"), FolderTopic(f"{scratch}/alerts")
    titles = parse_title_lines(title_lines(spark, ["1,1999,Alpha", "1,1999,Alpha again", "2,2001,Beta"]))
    # Movie 9 is not in the catalogue, and the last day is never final.
    lines = [f"2024-01-{day:02},{movie},u{i},4" for day in (1, 2, 3, 9) for movie in (1, 2, 9) for i in range(2)]

    def alert(day, movie, days=1):
        start, end = dt.date(2024, 1, day), dt.date(2024, 1, day + days)
        return (f'{{"period_start":"{start}T00:00:00.000Z","period_end":"{end}T00:00:00.000Z","title":"?",'
                f'"movie_id":{movie},"rating_count":2,"avg_rating":4.0}}')

    sent = [alert(1, 1), alert(1, 1), alert(2, 2), alert(3, 1), alert(3, 9), alert(9, 1), alert(1, 2, 7), "no alert"]
    parts = [lambda: alerts.publish(topic_records(spark, sent)),
             lambda: ratings.publish(topic_records(spark, lines).coalesce(1))]
    if not alerts_first:
        parts.reverse()
    (ratings if alerts_first else alerts).create(spark)
    audit = AlertAudit(f"{scratch}/audit", buckets=2)
    for publish in parts:
        publish()
        audit.start(jobs.ratings_from_topic(ratings.read_stream(spark)), titles, alerts.read_stream(spark),
                    f"{scratch}/ck", bounded=True).awaitTermination()
    rows = audit.findings(spark).collect()
    got = {(r.period_start.day, (r.period_end - r.period_start).days, r.movie_id, r.finding) for r in rows}
    assert len(got) == len(rows)
    assert got == {(1, 1, 2, "never_sent"), (2, 1, 1, "never_sent"), (3, 1, 2, "never_sent"),
                   (3, 1, 9, "never_due"), (9, 1, 1, "never_due"), (1, 7, 2, "never_due")}
