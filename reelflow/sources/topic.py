"""Message topics: the rating topic and the alert topic.

A topic is either a Kafka topic or a folder of Parquet segment files holding
the broker's record schema (the layout a topic archiver writes to object
storage). Both give the same ``key, value, topic, partition, offset,
timestamp, timestampType`` columns, so the jobs never know which one they
read. Kafka needs the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.text import decode_utf8
from reelflow.schemas import TOPIC_RECORD


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic.

    ``starting_offsets`` defaults to ``latest`` as the job shipped; a lost
    offset range is skipped with a warning (``failOnDataLoss=false``). Each
    query gets its own consumer group through ``group_prefix`` plus the query
    name, so two queries never share offsets.
    """

    servers: str
    topic: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    group_prefix: str = "reelflow"
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)

    def stream_options(self, query_name: str) -> dict[str, str]:
        """Options of Spark's Kafka source for a query that follows the topic."""
        own = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "groupIdPrefix": f"{self.group_prefix}-{query_name}",
        }
        if self.min_partitions:
            own["minPartitions"] = str(self.min_partitions)
        return own | self.options

    def sink_options(self) -> dict[str, str]:
        """Options of Spark's Kafka sink; ``acks=all`` counts a message as sent once all in-sync replicas have it."""
        return {"kafka.bootstrap.servers": self.servers, "kafka.acks": "all", "topic": self.topic}

    def create(self, spark: SparkSession) -> None:
        """Nothing to do: the broker creates the topic, or its administrator does."""

    def read_stream(self, spark: SparkSession, query_name: str = "reader") -> DataFrame:
        return spark.readStream.format("kafka").options(**self.stream_options(query_name)).load()

    def read(self, spark: SparkSession) -> DataFrame:
        """All records that the topic holds now."""
        own = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic, "startingOffsets": "earliest"}
        return spark.read.format("kafka").options(**own).load()

    def publish(self, messages: DataFrame) -> None:
        """Send ``key``/``value`` rows."""
        _as_message(messages).write.format("kafka").options(**self.sink_options()).save()

    def publish_stream(self, messages: DataFrame, checkpoint: str, query_name: str):
        return (
            _as_message(messages)
            .writeStream.format("kafka")
            .queryName(query_name)
            .options(**self.sink_options())
            .option("checkpointLocation", checkpoint)
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet segment files in one folder.

    Segments are read as a stream in the order they were written (Spark's
    file source orders by modification time); ``max_files_per_trigger``
    bounds how many segments one micro-batch takes. Streaming writes use
    Spark's file sink, whose commit log makes each micro-batch land exactly
    once.
    """

    path: str
    topic: str = ""
    max_files_per_trigger: int | None = 1

    def create(self, spark: SparkSession) -> None:
        """Make the folder, so that a query can follow it before anything is published."""
        spark.createDataFrame([], TOPIC_RECORD).write.mode("append").parquet(self.path)

    def read_stream(self, spark: SparkSession, query_name: str = "reader") -> DataFrame:
        reader = spark.readStream.schema(TOPIC_RECORD)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_RECORD).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append one segment holding the given messages."""
        _as_record(messages, self.topic).write.mode("append").parquet(self.path)

    def publish_stream(self, messages: DataFrame, checkpoint: str, query_name: str):
        return (
            _as_record(messages, self.topic)
            .writeStream.format("parquet")
            .queryName(query_name)
            .option("path", self.path)
            .option("checkpointLocation", checkpoint)
        )


def _as_message(df: DataFrame) -> DataFrame:
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col("value").cast("binary").alias("value"))


def _as_record(df: DataFrame, topic: str) -> DataFrame:
    """Give published messages the topic's record schema.

    A folder has no broker to assign partitions and offsets, so a published
    segment carries partition 0 and the publish time. Messages numbered by
    ``seq`` keep that as their offset, others have none.
    """
    cols = {f.name: f for f in TOPIC_RECORD.fields}
    present = set(df.columns)
    exprs = []
    for name, f in cols.items():
        if name in present:
            exprs.append(F.col(name).cast(f.dataType).alias(name))
        elif name == "offset" and "seq" in present:
            exprs.append(F.col("seq").cast(f.dataType).alias(name))
        elif name == "topic":
            exprs.append(F.lit(topic).alias(name))
        elif name == "partition":
            exprs.append(F.lit(0).alias(name))
        elif name == "timestamp":
            exprs.append(F.current_timestamp().alias(name))
        elif name == "timestampType":
            exprs.append(F.lit(0).alias(name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(name))
    return df.select(*exprs)


def payload_text(records: DataFrame, name: str = "csv") -> DataFrame:
    """Each record's value as UTF-8 text, dropping key and broker metadata."""
    return records.select(decode_utf8(F.col("value")).alias(name))


# Reference SQL (DuckDB): each rating record's value as text.
PAYLOAD_TEXT_SQL = "SELECT decode(value) AS csv FROM rating_messages"
