"""The streaming jobs: 30-day rollup into the stored table, and alerts.

Both read typed ratings from a stream (a topic or a folder of rating files),
aggregate per event-time window with a watermark, and write:

* the rollup, through ``foreachBatch``: titles joined, rows checked against
  the table contract, accepted rows upserted by key and rejected rows kept
  per batch. Upserting totals makes a retried micro-batch harmless.
  Mode ``C`` (final) uses a 30-day watermark and append output, so each
  window is written once, when final. Mode ``A`` (early) uses a one-day
  watermark and update output, so running totals are rewritten whenever a
  window changes.
* the alerts, in append mode with a one-day watermark over D-day windows
  sliding by a day, encoded as JSON and published to the alert topic.

A rating whose window has already closed under the watermark is dropped by
Spark; which ratings can be dropped is described by
``reelflow.operators.lateness``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow.functions.formats import alert_json
from reelflow.operators.anomalies import ALERT_COLUMNS, passes
from reelflow.operators.contract import accepted, check_rollup, rejected
from reelflow.operators.enrich import title_side, with_titles
from reelflow.operators.parse import parse_rating_lines, parse_rating_records
from reelflow.operators.rollup import DEFAULT_RSD, ROLLUP_COLUMNS
from reelflow.sources.rating_files import strip_line_break

# Emission modes of the rollup: watermark delay and output mode.
ROLLUP_MODES = {
    "A": ("1 day", "update"),
    "C": ("30 days", "append"),
}
DEFAULT_MODE = "C"
ROLLUP_WINDOW = "30 days"
ALERT_DELAY = "1 day"
# How often the rollup is written in a continuous run; alerts go out as soon
# as possible.
ROLLUP_TRIGGER = "20 seconds"
# State store implementations bundled with Spark.
STATE_STORES = {
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_state_store(spark: SparkSession, name: str) -> None:
    """Choose the state store for queries started from now on: ``hdfs``
    (in memory, Spark's default) or ``rocksdb`` (on local disk, for state
    larger than executor memory). A query resumed from a checkpoint keeps
    the store it started with."""
    try:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORES[name])
    except KeyError:
        raise ValueError(f"state store must be one of {sorted(STATE_STORES)}, not {name!r}") from None


def emission(mode: str | None) -> tuple[str, str, str]:
    """``(mode, watermark delay, output mode)``; rejects anything but A or C."""
    m = (mode or DEFAULT_MODE).strip().upper()
    if m not in ROLLUP_MODES:
        raise ValueError(f"mode must be 'A' (early results) or 'C' (final results), not {mode!r}")
    delay, output = ROLLUP_MODES[m]
    return m, delay, output


@dataclass(frozen=True)
class AlertSettings:
    days: int = 1
    min_count: int = 2
    min_mean: float = 2.0


# --- ratings ---------------------------------------------------------------


def ratings_from_topic(records: DataFrame) -> DataFrame:
    """Typed ratings of a (streaming) topic DataFrame."""
    return parse_rating_records(records)


def ratings_from_file_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings of (streaming) rating-file lines ``(file_name, line)``."""
    return parse_rating_lines(lines.select(strip_line_break(F.col("line")).alias("line")), "line")


# --- aggregations -------------------------------------------------------------


def on_time(ratings: DataFrame, delay: str) -> DataFrame:
    """Ratings with a movie id, under a watermark that every dated rating advances.

    The observation keeps Spark from dropping ratings without a movie id
    before the watermark has seen them.
    """
    dated = ratings.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    return dated.observe("dated_ratings", F.count(F.lit(1)).alias("ratings")).where(F.col("movie_id").isNotNull())


def rollup_windows(ratings: DataFrame, mode: str | None = DEFAULT_MODE, exact: bool = False,
                   rsd: float = DEFAULT_RSD) -> DataFrame:
    """Watermarked 30-day rollup per movie, before the title join.

    The default counts raters with a fixed-size HyperLogLog++ sketch.
    ``exact`` gives one row per rater instead, which spreads a popular movie's
    state over its raters; ``rater_totals`` adds them up in the batch that
    closes the window. It needs final results, as only then all raters of a
    window come together.
    """
    m, delay, _ = emission(mode)
    if exact and m != "C":
        raise ValueError("exact distinct raters need mode 'C' (final results)")
    keys = [F.window("ts", ROLLUP_WINDOW).alias("window"), "movie_id"]
    measures = [F.count(F.lit(1)).alias("rating_count"), F.sum("rating").cast("long").alias("rating_sum")]
    if exact:
        keys.append("user_id")
    else:
        measures.append(F.approx_count_distinct("user_id", rsd).cast("long").alias("unique_rating_count"))
    return (
        on_time(ratings, delay)
        .groupBy(*keys)
        .agg(*measures)
        .select(
            F.unix_seconds(F.col("window.start")).alias("window_start"),
            "movie_id",
            "rating_count",
            "rating_sum",
            "user_id" if exact else "unique_rating_count",
        )
    )


def rater_totals(raters: DataFrame) -> DataFrame:
    """Rollup rows from one row per window, movie and rater. Ratings without a user count, but not as a rater."""
    return raters.groupBy("window_start", "movie_id").agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.count("user_id").alias("unique_rating_count"),
    )


def alert_windows(ratings: DataFrame, settings: AlertSettings = AlertSettings()) -> DataFrame:
    """Watermarked D-day windows sliding by a day, kept when both thresholds hold.

    Each rating updates the D windows holding it. Summing per day first and
    sliding over the daily rows (as the batch plan does) would need a chained
    aggregation, which closes a rating's day - and drops later ratings for
    it - while wider windows holding that day are still open; only ratings
    whose own window has closed may be dropped, so the stream slides the
    ratings themselves.
    """
    slide = F.window("ts", f"{settings.days} days", "1 day")
    return (
        on_time(ratings, ALERT_DELAY)
        .groupBy(slide.alias("window"), "movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
        .where(passes(settings.min_count, settings.min_mean))
        .select(
            F.col("window.start").alias("period_start"),
            F.col("window.end").alias("period_end"),
            "movie_id",
            "rating_count",
            "avg_rating",
        )
    )


# --- sinks -----------------------------------------------------------------------


class RollupSink:
    """``foreachBatch`` writer of rollup rows into a store.

    Titles are joined here, in batch, so the catalogue stays out of the
    streaming state. Rows breaking the table contract go to
    ``rejects_path`` partitioned by batch id; rewriting a batch's partition
    on retry keeps the side output free of copies.
    """

    def __init__(self, store, titles: DataFrame, rejects_path: str, changes_path: str | None = None):
        self.store = store
        self.titles = title_side(titles)
        self.rejects_path = rejects_path
        self.changes_path = changes_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if "user_id" in batch.columns:
            batch = rater_totals(batch)
        rows = with_titles(batch, self.titles).select(*ROLLUP_COLUMNS)
        checked = check_rollup(rows).persist()
        try:
            # One pass tells whether the batch closed any window at all
            # (a final-mode batch often closes none) and whether any row
            # breaks the contract.
            counts = checked.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~F.col("accepted")).alias("rejected"),
            ).first()
            if counts["rows"] == 0:
                return
            if counts["rejected"]:
                write_batch(rejected(checked), batch_id, self.rejects_path)
            if self.changes_path:
                write_batch(accepted(checked), batch_id, self.changes_path)
            self.store.upsert(accepted(checked))
        finally:
            checked.unpersist()


def write_batch(rows: DataFrame, batch_id: int, path: str, *parts: str) -> None:
    """Rewrite this batch's partitions of a side output (safe on retry)."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts, "batch_id")
        .parquet(path)
    )


def alert_messages(alerts: DataFrame, titles: DataFrame) -> DataFrame:
    """Alert rows joined to their titles and encoded as JSON ``value``."""
    joined = with_titles(alerts, title_side(titles)).select(*ALERT_COLUMNS)
    return joined.select(alert_json(*[F.col(c) for c in ALERT_COLUMNS]).alias("value"))


# --- starting and running -----------------------------------------------------


def triggered(writer, bounded: bool, interval: str | None):
    if bounded:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def guard_settings(spark: SparkSession, checkpoint: str, settings: dict) -> None:
    """Refuse to resume a checkpoint written with other settings.

    The settings are stored beside the checkpoint on first start and
    compared on every later start.
    """
    path = f"{checkpoint}-settings"
    wanted = json.dumps(settings, sort_keys=True)
    try:
        stored = [r.value for r in spark.read.text(path).collect()]
    except AnalysisException:
        stored = []
    if stored:
        if stored[0] != wanted:
            raise ValueError(
                f"checkpoint {checkpoint} belongs to other settings: {stored[0]} (asked for {wanted})"
            )
        return
    spark.createDataFrame([(wanted,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def start_rollup(
    ratings: DataFrame,
    titles: DataFrame,
    store,
    checkpoint: str,
    rejects_path: str,
    mode: str | None = DEFAULT_MODE,
    exact: bool = False,
    bounded: bool = False,
    changes_path: str | None = None,
    query_name: str = "rating_rollup",
) -> StreamingQuery:
    """Start the rollup query; rows are upserted into ``store``."""
    m, _, output = emission(mode)
    spark = ratings.sparkSession
    # The sketch's precision fixes the layout of its state, so it is part of the settings.
    guard_settings(spark, checkpoint, {"query": "rollup", "mode": m, "exact": exact,
                                       "rsd": "per rater" if exact else DEFAULT_RSD})
    writer = (
        rollup_windows(ratings, m, exact)
        .writeStream.queryName(query_name)
        .outputMode(output)
        .foreachBatch(RollupSink(store, titles, rejects_path, changes_path))
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, bounded, ROLLUP_TRIGGER).start()


def start_alerts(
    ratings: DataFrame,
    titles: DataFrame,
    alert_topic,
    checkpoint: str,
    settings: AlertSettings = AlertSettings(),
    bounded: bool = False,
    query_name: str = "rating_alerts",
) -> StreamingQuery:
    """Start the alert query; each alert is published once, when final."""
    spark = ratings.sparkSession
    guard_settings(spark, checkpoint, {"query": "alerts", **asdict(settings)})
    messages = alert_messages(alert_windows(ratings, settings), titles)
    writer = alert_topic.publish_stream(messages, checkpoint, query_name).outputMode("append")
    return triggered(writer, bounded, None).start()


def run_together(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query ends; if one fails, stop the others and raise.

    Waits on these queries only, so other queries of the session are not
    disturbed.
    """
    try:
        while True:
            # Listed before looking for failures, so that one that comes in between is still seen.
            active = [q for q in queries if q.isActive]
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


@dataclass(frozen=True)
class RatingJob:
    """The whole job: one rating stream feeding the rollup and the alerts.

    Each output has its own checkpoint under ``checkpoint_root`` and follows
    its source with its own offsets and watermark.
    """

    checkpoint_root: str
    mode: str = DEFAULT_MODE
    alerts: AlertSettings = AlertSettings()
    exact: bool = False
    record_changes: bool = False

    def start(self, ratings_for, titles: DataFrame, store, alert_topic, bounded: bool = False,
              with_alerts: bool = True, with_rollup: bool = True) -> list[StreamingQuery]:
        """``ratings_for(query_name)`` returns the rating stream for one output."""
        m, _, _ = emission(self.mode)
        queries: list[StreamingQuery] = []
        try:
            self._start_each(ratings_for, titles, store, alert_topic, bounded, with_alerts, with_rollup, m, queries)
        except Exception:
            # An output that cannot start must not leave the other one running.
            for q in queries:
                q.stop()
            raise
        return queries

    def _start_each(self, ratings_for, titles, store, alert_topic, bounded, with_alerts, with_rollup, m,
                    queries: list[StreamingQuery]) -> None:
        if with_rollup:
            queries.append(
                start_rollup(
                    ratings_for("rollup"),
                    titles,
                    store,
                    f"{self.checkpoint_root}/rollup",
                    f"{self.checkpoint_root}/rollup_rejects",
                    m,
                    self.exact,
                    bounded,
                    changes_path=f"{self.checkpoint_root}/rollup_changes" if self.record_changes else None,
                )
            )
        if with_alerts:
            queries.append(
                start_alerts(
                    ratings_for("alerts"),
                    titles,
                    alert_topic,
                    f"{self.checkpoint_root}/alerts",
                    self.alerts,
                    bounded,
                )
            )

    def run(self, spark: SparkSession, ratings_for, titles, store, alert_topic, bounded: bool = True,
            with_alerts: bool = True, with_rollup: bool = True) -> None:
        run_together(
            spark, self.start(ratings_for, titles, store, alert_topic, bounded, with_alerts, with_rollup)
        )
