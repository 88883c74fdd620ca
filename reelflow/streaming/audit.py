"""Audit of the alert topic against the rating topic: alerts due but never sent, or sent but never due.

One query reads both topics. It computes the due alerts anew, as the alert job
does, and notes in a stored table for every alert whether it was due and
whether it was sent. Either may come first, and noting it again changes
nothing, so neither the pace of the topics nor a retried batch matters.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelflow.operators.enrich import title_side
from reelflow.operators.feed import decode_alert_records
from reelflow.sources.store import BucketedTable
from reelflow.streaming.jobs import AlertSettings, alert_windows, guard_settings, triggered

KEY = ("period_start", "period_end", "movie_id")
NOTED_ALERT = T.StructType([
    T.StructField("period_start", T.TimestampType()), T.StructField("period_end", T.TimestampType()),
    T.StructField("movie_id", T.IntegerType()), T.StructField("due", T.BooleanType()),
    T.StructField("sent", T.BooleanType())])


def noted_alerts(due: DataFrame, sent: DataFrame) -> DataFrame:
    """Due and sent alerts in one table or stream; a sent message without a whole key is left out."""
    due = due.select(*KEY, F.lit(True).alias("due"), F.lit(False).alias("sent"))
    sent = sent.dropna(subset=list(KEY)).select(*KEY, F.lit(False).alias("due"), F.lit(True).alias("sent"))
    return due.unionByName(sent)


def once_each(noted: DataFrame) -> DataFrame:
    """One row per alert, due or sent if any of its rows says so."""
    return noted.groupBy(*KEY).agg(F.bool_or("due").alias("due"), F.bool_or("sent").alias("sent"))


class AlertAudit:
    """The stored table of due and sent alerts, in a folder."""

    def __init__(self, path: str, buckets: int = 64):
        self._table = BucketedTable(path, NOTED_ALERT, KEY, once_each, buckets)

    def findings(self, spark: SparkSession) -> DataFrame:
        """Alerts that are only due (``never_sent``) or only sent (``never_due``), as far as the topics were read.

        While one topic is behind, this also lists alerts whose other half is still to come.
        """
        finding = F.when(F.col("due"), "never_sent").otherwise("never_due").alias("finding")
        return self._table.read(spark).where("due != sent").select(*KEY, finding)

    def start(self, ratings: DataFrame, titles: DataFrame, alert_records: DataFrame, checkpoint: str,
              settings: AlertSettings = AlertSettings(), bounded: bool = False) -> StreamingQuery:
        """Follow a stream of ratings and the records of the alert topic.

        An alert is due once its window is final and if its movie is in the catalogue.
        """
        guard_settings(ratings.sparkSession, checkpoint,
                       {"query": "alert audit", "buckets": self._table.buckets, **asdict(settings)})
        due = alert_windows(ratings, settings).join(title_side(titles), "movie_id", "left_semi")
        writer = (noted_alerts(due, decode_alert_records(alert_records)).writeStream.queryName("alert_audit")
                  .outputMode("append").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, _: self._table.update(batch)))
        return triggered(writer, bounded, "1 minute").start()
