"""Scripted streams: one topic segment per micro-batch, replayed in order."""

import datetime as dt
import os

import pytest

from reelflow.operators.feed import decode_alert_records
from reelflow.sources.store import ParquetRollupStore
from reelflow.sources.titles import parse_title_lines
from reelflow.sources.topic import FolderTopic
from reelflow.streaming import jobs
from tests.builders import title_lines, topic_records

# Made-up event dates, one topic segment per batch. Windows start on
# 2023-12-19 (W1), 2024-01-18 (W2) and 2024-02-17 (W3).
SCRIPT = [
    ["2024-01-01", "2024-01-10"],
    ["2024-01-02"],
    ["2024-01-19"],
    ["2024-01-20"],
    ["2024-01-03"],
    ["2024-02-17"],
]
W1, W2, W3 = 1702944000, 1705536000, 1708128000


def _stage(spark, folder, batches):
    topic = FolderTopic(f"{folder}/topic", "movie-ratings", max_files_per_trigger=1)
    offset = 0
    base = 1_700_000_000
    for i, dates in enumerate(batches):
        lines = [f"{d},1,u{offset + j},4" for j, d in enumerate(dates)]
        before = set(os.listdir(topic.path)) if os.path.exists(topic.path) else set()
        topic.publish(topic_records(spark, lines, start_offset=offset).coalesce(1))
        for f in set(os.listdir(topic.path)) - before:
            if f.endswith(".parquet"):
                os.utime(f"{topic.path}/{f}", (base + i * 10, base + i * 10))
        offset += len(dates)
    return topic


def _titles(spark):
    return parse_title_lines(title_lines(spark, ["1,1999,Alpha"]))


def _run_rollup(spark, scratch, mode, exact=False):
    topic = _stage(spark, scratch, SCRIPT)
    store = ParquetRollupStore(f"{scratch}/store")
    q = jobs.start_rollup(
        jobs.ratings_from_topic(topic.read_stream(spark)), _titles(spark), store,
        f"{scratch}/ck", f"{scratch}/rejects", mode, exact=exact, bounded=True,
        changes_path=f"{scratch}/changes",
    )
    q.awaitTermination()
    return store, spark.read.parquet(f"{scratch}/changes")


def test_early_mode_rewrites_running_totals(spark, scratch):
    store, changes = _run_rollup(spark, scratch, "a")
    stored = {r.window_start: r.rating_count for r in store.read(spark).collect()}
    assert stored == {W1: 3, W2: 2, W3: 1}
    feed = sorted((r.batch_id, r.window_start, r.rating_count) for r in changes.collect())
    assert feed == [(0, W1, 2), (1, W1, 3), (2, W2, 1), (3, W2, 2), (5, W3, 1)]


def test_final_mode_writes_each_window_once(spark, scratch):
    store, changes = _run_rollup(spark, scratch, "C")
    assert [(r.window_start, r.rating_count, r.rating_sum) for r in store.read(spark).collect()] == [(W1, 4, 16)]
    assert [(r.window_start, r.rating_count) for r in changes.collect()] == [(W1, 4)]


def test_final_mode_exact_distinct(spark, scratch):
    store, _ = _run_rollup(spark, scratch, "C", exact=True)
    assert [r.unique_rating_count for r in store.read(spark).collect()] == [4]


def test_mode_is_checked_before_start():
    with pytest.raises(ValueError):
        jobs.emission("B")
    assert jobs.emission(" c ")[0] == "C"


def test_checkpoint_of_other_settings_is_refused(spark, scratch):
    jobs.guard_settings(spark, f"{scratch}/ck", {"mode": "C"})
    jobs.guard_settings(spark, f"{scratch}/ck", {"mode": "C"})
    with pytest.raises(ValueError, match="other settings"):
        jobs.guard_settings(spark, f"{scratch}/ck", {"mode": "A"})


def test_alert_stream_publishes_final_windows_once(spark, scratch):
    # Made-up burst: two ratings of movie 1 on Jan 5, then later dates that
    # close that day's window.
    batches = [["2024-01-05", "2024-01-05"], ["2024-01-09"], ["2024-01-12"]]
    topic = _stage(spark, scratch, batches)
    alert_topic = FolderTopic(f"{scratch}/alerts", "movie-rating-alerts")
    q = jobs.start_alerts(jobs.ratings_from_topic(topic.read_stream(spark)), _titles(spark), alert_topic,
                          f"{scratch}/ck", jobs.AlertSettings(1, 2, 2.0), bounded=True)
    q.awaitTermination()
    rows = decode_alert_records(alert_topic.read(spark)).collect()
    assert [(r.period_start, r.title, r.rating_count, r.avg_rating) for r in rows] == [
        (dt.datetime(2024, 1, 5), "Alpha", 2, 4.0)
    ]


def test_a_rating_without_movie_id_advances_the_watermark(spark, scratch):
    # Made-up ratings: the last one has no usable movie id, but a later date.
    topic = FolderTopic(f"{scratch}/topic", "movie-ratings", max_files_per_trigger=1)
    for i, lines in enumerate((["2024-01-05,1,u1,4", "2024-01-05,1,u2,4"], ["2024-04-09,x,u3,4"])):
        before = set(os.listdir(topic.path)) if os.path.exists(topic.path) else set()
        topic.publish(topic_records(spark, lines, start_offset=10 * i).coalesce(1))
        for f in set(os.listdir(topic.path)) - before:
            os.utime(f"{topic.path}/{f}", (1_700_000_000 + i * 10,) * 2)
    alerts = FolderTopic(f"{scratch}/alerts", "movie-rating-alerts")
    store = ParquetRollupStore(f"{scratch}/store")
    jobs.RatingJob(f"{scratch}/job", exact=True).run(
        spark, lambda q: jobs.ratings_from_topic(topic.read_stream(spark, q)), _titles(spark), store, alerts)
    assert [r.rating_count for r in decode_alert_records(alerts.read(spark)).collect()] == [2]
    assert [(r.window_start, r.rating_count, r.unique_rating_count) for r in store.read(spark).collect()] == [(W1, 2, 2)]


def test_exact_raters_need_final_results(spark, scratch):
    with pytest.raises(ValueError, match="mode 'C'"):
        _run_rollup(spark, scratch, "A", exact=True)


def test_restart_resumes_from_checkpoint(spark, scratch):
    first = _stage(spark, scratch, SCRIPT[:3])
    store = ParquetRollupStore(f"{scratch}/store")

    def start():
        return jobs.start_rollup(jobs.ratings_from_topic(first.read_stream(spark)), _titles(spark), store,
                                 f"{scratch}/ck", f"{scratch}/rejects", "A", bounded=True)

    start().awaitTermination()
    # More segments arrive while the job is down.
    topic = FolderTopic(f"{scratch}/topic", "movie-ratings", max_files_per_trigger=1)
    offset = 4
    base = 1_700_000_100
    for i, dates in enumerate(SCRIPT[3:]):
        lines = [f"{d},1,u{offset + j},4" for j, d in enumerate(dates)]
        before = set(os.listdir(topic.path))
        topic.publish(topic_records(spark, lines, start_offset=offset).coalesce(1))
        for f in set(os.listdir(topic.path)) - before:
            if f.endswith(".parquet"):
                os.utime(f"{topic.path}/{f}", (base + i * 10, base + i * 10))
        offset += len(dates)
    start().awaitTermination()
    stored = {r.window_start: r.rating_count for r in store.read(spark).collect()}
    assert stored == {W1: 3, W2: 2, W3: 1}


def test_batch_retried_after_a_failure_changes_nothing(spark, scratch):
    topic = _stage(spark, scratch, SCRIPT)
    store = ParquetRollupStore(f"{scratch}/store")
    sink = jobs.RollupSink(store, _titles(spark), f"{scratch}/rejects")
    failed = []

    def failing_once(batch, batch_id):
        sink(batch, batch_id)
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            # The write landed but the batch is not committed: Spark runs it again.
            raise RuntimeError("made-up failure after the write")

    def run(writer_sink):
        ratings = jobs.ratings_from_topic(topic.read_stream(spark))
        return (
            jobs.rollup_windows(ratings, "A").writeStream.outputMode("update")
            .foreachBatch(writer_sink).option("checkpointLocation", f"{scratch}/ck")
            .trigger(availableNow=True).start()
        )

    q = run(failing_once)
    with pytest.raises(Exception):
        q.awaitTermination()
    run(sink).awaitTermination()
    stored = {r.window_start: (r.rating_count, r.rating_sum) for r in store.read(spark).collect()}
    assert stored == {W1: (3, 12), W2: (2, 8), W3: (1, 4)}


def test_job_that_cannot_start_leaves_nothing_running(spark, scratch):
    topic = _stage(spark, scratch, SCRIPT[:2])
    job = jobs.RatingJob(f"{scratch}/job", mode="C")
    # A checkpoint left by alerts with other thresholds.
    jobs.guard_settings(spark, f"{scratch}/job/alerts", {"query": "alerts", "days": 7, "min_count": 3,
                                                          "min_mean": 3.25})
    with pytest.raises(ValueError, match="other settings"):
        job.start(lambda q: jobs.ratings_from_topic(topic.read_stream(spark, q)), _titles(spark),
                  ParquetRollupStore(f"{scratch}/store"), FolderTopic(f"{scratch}/alerts"), bounded=False)
    assert spark.streams.active == []


def test_one_failing_output_stops_the_other(spark, scratch):
    topic = _stage(spark, scratch, SCRIPT)

    def fail(batch, batch_id):
        raise RuntimeError("made-up sink failure")

    ratings = jobs.ratings_from_topic(topic.read_stream(spark))
    failing = (jobs.rollup_windows(ratings, "A").writeStream.outputMode("update").foreachBatch(fail)
               .option("checkpointLocation", f"{scratch}/ck1").trigger(processingTime="1 second").start())
    steady = (ratings.writeStream.format("noop").option("checkpointLocation", f"{scratch}/ck2")
              .trigger(processingTime="1 second").start())
    with pytest.raises(Exception, match="made-up sink failure"):
        jobs.run_together(spark, [failing, steady], poll_seconds=0.5)
    assert not steady.isActive and not failing.isActive


def test_rocksdb_state_store(spark, scratch):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs.use_state_store(spark, "rocksdb")
    try:
        store, _ = _run_rollup(spark, scratch, "C")
        assert [(r.window_start, r.rating_count) for r in store.read(spark).collect()] == [(W1, 4)]
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    with pytest.raises(ValueError):
        jobs.use_state_store(spark, "memory")


@pytest.mark.parametrize("mode", ["A", "C"])
def test_stream_equals_batch_on_ordered_input(spark, scratch, mode):
    import datetime as dt_

    from reelflow.operators.contract import accepted, check_rollup
    from reelflow.operators.parse import parse_rating_records
    from reelflow.operators.rollup import rating_rollup
    from reelflow.sources.store import conform_stored

    # Made-up ratings in date order over four months, three movies, one segment per week.
    start = dt_.date(2024, 1, 1)
    weeks = []
    for w in range(17):
        days = [start + dt_.timedelta(days=7 * w + d) for d in range(0, 7, 3)]
        weeks.append([f"{d.isoformat()},{1 + (i % 3)},u{(w * 7 + i) % 11},{1 + (w + i) % 5}" for i, d in enumerate(days)])
    topic = FolderTopic(f"{scratch}/topic", "movie-ratings", max_files_per_trigger=1)
    offset = 0
    for i, lines in enumerate(weeks):
        before = set(os.listdir(topic.path)) if os.path.exists(topic.path) else set()
        topic.publish(topic_records(spark, lines, start_offset=offset).coalesce(1))
        for f in set(os.listdir(topic.path)) - before:
            if f.endswith(".parquet"):
                os.utime(f"{topic.path}/{f}", (1_700_000_000 + i * 10,) * 2)
        offset += len(lines)
    titles = parse_title_lines(title_lines(spark, ["1,2000,A", "2,2000,B", "3,2000,C"]))
    store = ParquetRollupStore(f"{scratch}/store")
    jobs.start_rollup(jobs.ratings_from_topic(topic.read_stream(spark)), titles, store, f"{scratch}/ck",
                      f"{scratch}/rejects", mode, bounded=True).awaitTermination()

    all_lines = [line for lines in weeks for line in lines]
    batch_rows = conform_stored(accepted(check_rollup(rating_rollup(
        parse_rating_records(topic_records(spark, all_lines)), titles)))).collect()
    last = dt_.date.fromisoformat(all_lines[-1].split(",")[0])
    max_s = (last - dt_.date(1970, 1, 1)).days * 86400
    expected = {tuple(r) for r in batch_rows
                if mode == "A" or r.window_start + 30 * 86400 <= max_s - 30 * 86400}
    assert expected
    assert {tuple(r) for r in store.read(spark).collect()} == expected


@pytest.mark.parametrize("days", [1, 3])
def test_alert_stream_equals_batch_on_ordered_input(spark, scratch, days):
    import datetime as dt_

    from reelflow.operators.anomalies import detect
    from reelflow.operators.parse import parse_rating_records

    # Made-up ratings in date order: bursts of two to four ratings a day for three movies.
    start = dt_.date(2024, 1, 1)
    segments = []
    for w in range(6):
        lines = []
        for d in range(7):
            day = start + dt_.timedelta(days=7 * w + d)
            for i in range(2 + (w + d) % 3):
                lines.append(f"{day.isoformat()},{1 + (d + i) % 3},u{i},{1 + (w * d + i) % 5}")
        segments.append(lines)
    topic = FolderTopic(f"{scratch}/topic", "movie-ratings", max_files_per_trigger=1)
    offset = 0
    for i, lines in enumerate(segments):
        before = set(os.listdir(topic.path)) if os.path.exists(topic.path) else set()
        topic.publish(topic_records(spark, lines, start_offset=offset).coalesce(1))
        for f in set(os.listdir(topic.path)) - before:
            if f.endswith(".parquet"):
                os.utime(f"{topic.path}/{f}", (1_700_000_000 + i * 10,) * 2)
        offset += len(lines)
    titles = parse_title_lines(title_lines(spark, ["1,2000,A", "2,2000,B", "3,2000,C"]))
    alert_topic = FolderTopic(f"{scratch}/alerts", "movie-rating-alerts")
    # The shipped minimum count for one-day windows; wider windows hold more ratings.
    min_count = 2 if days == 1 else 3
    settings = jobs.AlertSettings(days, min_count, 3.0)
    jobs.start_alerts(jobs.ratings_from_topic(topic.read_stream(spark)), titles, alert_topic,
                      f"{scratch}/ck", settings, bounded=True).awaitTermination()

    all_lines = [line for lines in segments for line in lines]
    last = dt_.datetime.fromisoformat(all_lines[-1].split(",")[0])
    batch_rows = detect(parse_rating_records(topic_records(spark, all_lines)), titles, days, min_count, 3.0).collect()
    expected = sorted(tuple(r) for r in batch_rows if r.period_end <= last - dt_.timedelta(days=1))
    got = sorted(tuple(r) for r in decode_alert_records(alert_topic.read(spark)).drop("partition", "offset").collect())
    assert expected
    assert got == expected
