"""Reading the alert topic back.

The alert topic is append-only JSON without a key. Readers see every
message as often as it was sent, so a re-sent alert appears more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.formats import decode_alert
from reelflow.functions.text import decode_utf8
from reelflow.schemas import ALERT


def alert_text(records: DataFrame) -> DataFrame:
    """``partition, offset, value``: each message as UTF-8 text, unparsed, so
    cut-off or odd JSON passes through unchanged."""
    return records.select("partition", "offset", decode_utf8(F.col("value")).alias("value"))


def decode_alert_records(records: DataFrame) -> DataFrame:
    """``partition, offset`` and the typed alert fields of each message."""
    decoded = decode_alert(decode_utf8(F.col("value"))).alias("a")
    return records.select("partition", "offset", decoded).select(
        "partition", "offset", *[F.col(f"a.{f.name}").alias(f.name) for f in ALERT.fields]
    )


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct value: the first to arrive (ingest time,
    partition, offset), with ``copies``, how often the value was sent.

    Grouping by value combines map-side, so an alert re-sent many times
    costs one partial row per input partition.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return records.groupBy("value").agg(first, F.count(F.lit(1)).alias("copies")).select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "value",
        "copies",
    )


def deduplicated_alerts(records: DataFrame) -> DataFrame:
    """The alert feed with re-sent copies collapsed: ``partition, offset``
    of the first copy, the typed alert fields and ``copies``."""
    firsts = first_copies(records)
    decoded = decode_alert(decode_utf8(F.col("value"))).alias("a")
    return firsts.select("partition", "offset", decoded, "copies").select(
        "partition", "offset", *[F.col(f"a.{f.name}").alias(f.name) for f in ALERT.fields], "copies"
    )


def decode_alert_values(messages: DataFrame) -> DataFrame:
    """Typed alert rows from ``value`` messages (text or bytes)."""
    decoded = decode_alert(F.col("value").cast("string")).alias("a")
    return messages.select(decoded).select(*[F.col(f"a.{f.name}").alias(f.name) for f in ALERT.fields])


def _decoded_alerts_sql(source: str, extra: str = "") -> str:
    """Reference SQL (DuckDB) decoding the ``value`` of ``source`` field by
    field, each field kept only when it has the expected JSON type."""
    return rf"""
SELECT "partition", "offset",
       CASE WHEN ok AND json_type(v, '$.period_start') = 'VARCHAR'
            THEN try_strptime(json_extract_string(v, '$.period_start'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS period_start,
       CASE WHEN ok AND json_type(v, '$.period_end') = 'VARCHAR'
            THEN try_strptime(json_extract_string(v, '$.period_end'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS period_end,
       CASE WHEN ok AND json_type(v, '$.title') = 'VARCHAR' THEN json_extract_string(v, '$.title') END AS title,
       CASE WHEN ok AND json_type(v, '$.movie_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.movie_id') AS INTEGER) END AS movie_id,
       CASE WHEN ok AND json_type(v, '$.rating_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.rating_count') AS BIGINT) END AS rating_count,
       CASE WHEN ok AND json_type(v, '$.avg_rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.avg_rating') AS DOUBLE) END AS avg_rating{extra}
FROM (SELECT *, decode(value) AS v,
             json_valid(decode(value)) AND json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT' AS ok
      FROM {source})
"""


# Reference SQL (DuckDB): the alert topic decoded field by field.
ALERT_FEED_SQL = _decoded_alerts_sql("anomaly_messages")

# Reference SQL (DuckDB): the alert topic as text.
ALERT_TEXT_SQL = 'SELECT "partition", "offset", decode(value) AS value FROM anomaly_messages'

# Reference SQL (DuckDB): the first copy of every distinct alert value, decoded.
DEDUPLICATED_ALERTS_SQL = _decoded_alerts_sql(
    """(SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
               arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
               value, count(*) AS copies
        FROM anomaly_messages GROUP BY value)""",
    ", copies",
)
