"""Named batch queries over a folder of tables.

Every function takes a session and the folder that holds the tables as
``<name>.parquet`` (``rating_messages``, ``rating_file_lines``,
``title_lines``, ``rollup_store``, ``anomaly_messages``) and returns a
DataFrame. Jobs that write (upserts, publishing) write into a fresh folder
under the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import anomalies as alerts
from reelflow.operators import audience, bursts, subtotals
from reelflow.operators.contract import accepted, check_rollup, rejected
from reelflow.operators.feed import alert_text, decode_alert_records, deduplicated_alerts
from reelflow.operators.lateness import late_ratings as late_rating_rows
from reelflow.operators.messages import as_records, missing_messages, repeated_messages
from reelflow.operators.messages import keyed_messages as keyed_message_rows
from reelflow.operators.parse import RATING_COLUMNS, parse_rating_lines, parse_rating_records
from reelflow.operators.predictions import RatingModel, earlier_and_later
from reelflow.operators.quality import daily_quality
from reelflow.operators.reconcile import rollup_drift as drift_rows
from reelflow.operators.quality import dropped_ratings as dropped_rating_rows
from reelflow.operators.report import latest, latest_report
from reelflow.operators.report import report_lines as report_line_rows
from reelflow.operators.report import window_chart as chart_rows
from reelflow.operators.rollup import rating_rollup
from reelflow.schemas import STORED_ROLLUP
from reelflow.session import checkpoint_root, run_folder, use_utc
from reelflow.sources.rating_files import kept_lines
from reelflow.sources.store import ParquetRollupStore
from reelflow.sources.tables import read_table, spread
from reelflow.sources.titles import parse_title_lines, rest_of_line_titles
from reelflow.sources.topic import FolderTopic, payload_text
from reelflow.streaming.current import ARRIVAL, latest_ratings


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, "rating_messages"))


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return parse_title_lines(read_table(spark, folder, "title_lines"))


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_rating_records(_records(spark, folder))


def _file_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the rating file archive: kept lines parsed like message values."""
    use_utc(spark)
    lines = kept_lines(spread(read_table(spark, folder, "rating_file_lines")))
    return parse_rating_lines(lines, "line")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "rollup_store").select(
        *[F.col(f.name).cast(f.dataType) for f in STORED_ROLLUP.fields]
    )


def _seeded_store(spark: SparkSession, folder: str, root: str) -> ParquetRollupStore:
    """A job-owned copy of the stored table, in the run folder ``root``."""
    store = ParquetRollupStore(f"{root}/rollup_store")
    store.replace_all(_stored(spark, folder))
    return store


# --- parsing and catalogue ---------------------------------------------------


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating record's value as text (``csv``)."""
    return payload_text(_records(spark, folder))


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings ``ts, movie_id, user_id, rating`` of every record."""
    return _ratings(spark, folder)


def titles_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as RFC 4180 CSV with the join key ``movie_key``."""
    use_utc(spark)
    return _titles(spark, folder)


def titles_rest_of_line(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with everything after the second comma as the title."""
    use_utc(spark)
    return rest_of_line_titles(read_table(spark, folder, "title_lines"))


# --- rollup and alerts -------------------------------------------------------


def rollup(spark: SparkSession, folder: str) -> DataFrame:
    """30-day rollup with exact distinct raters."""
    return rating_rollup(_ratings(spark, folder), _titles(spark, folder), exact=True)


def rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """30-day rollup with HyperLogLog++ distinct raters (2.5% RSD)."""
    return rating_rollup(_ratings(spark, folder), _titles(spark, folder), exact=False)


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with the shipped settings: one-day windows, count >= 2, mean >= 2.0."""
    return alerts.detect(_ratings(spark, folder), _titles(spark, folder), 1, 2, 2.0)


def anomalies_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over seven-day windows sliding by a day, count >= 3, mean >= 3.25."""
    return alerts.detect(_ratings(spark, folder), _titles(spark, folder), 7, 3, 3.25)


def sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie and seven-day window: the measures behind an alert, unfiltered."""
    return alerts.window_stats(_ratings(spark, folder), 7).select(*alerts.STATS_COLUMNS)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day alerts (count >= 3, mean >= 3.25) merged into one row per burst."""
    return bursts.alert_episodes(_ratings(spark, folder), _titles(spark, folder), 7, 3, 3.25)


def rating_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a movie draws far more ratings than in the four weeks before."""
    return bursts.rating_surges(_ratings(spark, folder), _titles(spark, folder))


def rollup_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """The exact 30-day rollup with subtotals by release year, by window and overall."""
    return subtotals.rollup_subtotals(_ratings(spark, folder), _titles(spark, folder))


def audience_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and raters of every movie by month, quarter and year, from stored daily summaries."""
    summaries = audience.AudienceSummaries(f"{run_folder(spark, 'audience_calendar')}/daily")
    summaries.add(_ratings(spark, folder))
    return summaries.calendar(spark)


def related_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies whose audience overlaps most with each movie's own."""
    return audience.related_movies(_ratings(spark, folder), _titles(spark, folder))


def rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the last 180 days beside what earlier ratings say they would be.

    The model stays in a folder of the run, where ``RatingModel`` finds it again.
    """
    root = run_folder(spark, "rating_predictions")
    dated = parse_rating_records(_records(spark, folder), ARRIVAL).dropna(subset=RATING_COLUMNS)
    latest_ratings(dated).where("rating BETWEEN 1 AND 5").write.parquet(f"{root}/ratings")
    earlier, later = earlier_and_later(spark.read.parquet(f"{root}/ratings"))
    model = RatingModel(f"{root}/model")
    model.learn(earlier)
    return model.predict(later.select("user_id", "movie_id", "rating"))


def anomaly_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON text published for each shipped-settings alert."""
    return alerts.encode_alerts(anomalies(spark, folder))


# --- alert topic -------------------------------------------------------------


def anomaly_feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The alert topic read back into typed alert rows."""
    use_utc(spark)
    return decode_alert_records(read_table(spark, folder, "anomaly_messages"))


def alert_feed_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The alert topic with re-sent copies collapsed to their first arrival."""
    use_utc(spark)
    return deduplicated_alerts(read_table(spark, folder, "anomaly_messages"))


def anomaly_feed_text(spark: SparkSession, folder: str) -> DataFrame:
    """The alert topic as text, one row per message (batch reading)."""
    use_utc(spark)
    return alert_text(read_table(spark, folder, "anomaly_messages"))


# --- data quality --------------------------------------------------------------


def dropped_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Records no rollup or alert can use, with the first reason."""
    return dropped_rating_rows(_records(spark, folder), _titles(spark, folder))


def rating_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Record quality per UTC ingest day of the rating topic."""
    return daily_quality(_records(spark, folder), _titles(spark, folder))


def late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings a streaming job may drop as late, with the three lateness flags."""
    return late_rating_rows(_records(spark, folder))


def late_file_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the archive that a folder-fed streaming job may drop as
    late, with ``seq`` their position in replay order."""
    use_utc(spark)
    lines = kept_lines(spread(read_table(spark, folder, "rating_file_lines")))
    late = late_rating_rows(as_records(keyed_message_rows(lines)))
    return late.select(
        F.col("offset").alias("seq"), "ts", "movie_id", "window_start", "late_final", "late_early", "late_alert"
    )


# --- rating file archive -----------------------------------------------------


def file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines in replay order, line 1 of every file left out."""
    use_utc(spark)
    return kept_lines(read_table(spark, folder, "rating_file_lines"))


def keyed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages a replay of the archive publishes: ``seq, key, value``."""
    return keyed_message_rows(file_ingest(spark, folder))


def rating_file_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive into a rating topic and return what was published."""
    use_utc(spark)
    topic = FolderTopic(f"{run_folder(spark, 'rating_file_replay')}/rating_topic", "movie-ratings")
    replay_rating_archive(read_table(spark, folder, "rating_file_lines"), topic)
    return topic.read(spark).select(
        F.col("offset").alias("seq"), F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def replay_rating_archive(file_lines: DataFrame, topic) -> DataFrame:
    """Publish every message of the archive to ``topic`` (key and value as
    UTF-8) and return the ``seq, key, value`` rows published.

    An empty archive is reported and nothing is sent.
    """
    if file_lines.isEmpty():
        raise ValueError("the rating folder is missing or empty; nothing was sent")
    # Numbering is deterministic (file name, line number), so the returned
    # rows equal the published ones without materialising them twice.
    messages = keyed_message_rows(kept_lines(file_lines))
    topic.publish(messages)
    return messages


def replay_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Complete a copy of the rating topic from the archive; returns what it lacked."""
    use_utc(spark)
    topic = FolderTopic(f"{run_folder(spark, 'replay_missing')}/rating_topic", "movie-ratings")
    topic.publish(read_table(spark, folder, "rating_messages"))
    return repair_replay(read_table(spark, folder, "rating_file_lines"), topic)


def repair_replay(file_lines: DataFrame, topic) -> DataFrame:
    """Publish exactly the archive messages that ``topic`` lacks and return
    them with their counts. A second run finds nothing to publish."""
    spark = file_lines.sparkSession
    checkpoint_root(spark)
    records = topic.read(spark)
    # Stored before publishing, which changes the topic it is computed from.
    missing = missing_messages(kept_lines(file_lines), records).checkpoint()
    if not missing.isEmpty():
        last = records.where("partition = 0").agg(F.max("offset")).first()[0]
        # A broker numbers records itself; in a folder they follow the last one, with gaps.
        offset = F.lit(-1 if last is None else last) + 1 + F.monotonically_increasing_id()
        topic.publish(repeated_messages(missing).withColumn("offset", offset))
    return missing


def rollup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the rollup from the whole archive and merge it into a copy
    of the stored table; returns the table afterwards."""
    root = run_folder(spark, "rollup_backfill")
    store = _seeded_store(spark, folder, root)
    backfill_rollup(_file_ratings(spark, folder), _titles(spark, folder), store, f"{root}/rollup_rejects")
    return store.read(spark)


def backfill_rollup(ratings: DataFrame, titles: DataFrame, store, rejects_path: str | None = None) -> None:
    """Rollup over all windows, checked against the table contract; accepted
    rows are upserted, rejected rows set aside.

    Raters are counted exactly: an archive has few ratings in most windows of
    a movie, where a row per rater takes far less memory than a sketch.
    """
    rows = rating_rollup(ratings, titles, exact=True)
    if rejects_path:
        checked = checked_rollup(rows, rejects_path)
    else:
        checkpoint_root(ratings.sparkSession)
        checked = check_rollup(rows).checkpoint()
    store.upsert(accepted(checked))


def anomaly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped-settings alerts over the whole archive, published to an alert
    topic; returns the alerts read back from the topic."""
    topic = FolderTopic(f"{run_folder(spark, 'anomaly_backfill')}/alert_topic", "movie-rating-alerts")
    found = alerts.detect(_file_ratings(spark, folder), _titles(spark, folder), 1, 2, 2.0)
    topic.publish(alerts.encode_alerts(found))
    return decode_alert_records(topic.read(spark)).drop("partition", "offset")


# --- stored table ------------------------------------------------------------


def rollup_store_read(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rollup with its declared types."""
    return _stored(spark, folder)


def rollup_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup rows marked accepted or rejected against the table contract;
    rejected rows are also set aside with their reason."""
    return checked_rollup(rollup(spark, folder), f"{run_folder(spark, 'rollup_contract')}/rollup_rejects")


def checked_rollup(rows: DataFrame, rejects_path: str) -> DataFrame:
    """Check rollup rows against the table contract and write the rejected ones to ``rejects_path``."""
    checkpoint_root(rows.sparkSession)
    checked = check_rollup(rows).checkpoint()
    rejected(checked).write.mode("overwrite").parquet(rejects_path)
    return checked


def rollup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the accepted rollup rows into a copy of the stored table."""
    store = _seeded_store(spark, folder, run_folder(spark, "rollup_upsert"))
    store.upsert(accepted(check_rollup(rollup(spark, folder))))
    return store.read(spark)


def rollup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the stored table differs from the exact rollup of the topic."""
    return drift_rows(_stored(spark, folder), accepted(check_rollup(rollup(spark, folder))))


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 stored rows with the latest windows."""
    return latest(_stored(spark, folder))


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row as a report line."""
    return report_line_rows(_stored(spark, folder))


def rollup_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The printed report: latest 50 rows as numbered lines."""
    return latest_report(_stored(spark, folder))



def window_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most rated movies of every 30-day window, with their previous rank."""
    return chart_rows(_stored(spark, folder))
