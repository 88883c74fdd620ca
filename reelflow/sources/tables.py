"""Tables kept as Parquet, one per name, in a folder."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


# Session setting: spread scans of fewer partitions than this over as many. Unset, scans stay as they are.
INPUT_PARTITIONS = "spark.reelflow.inputPartitions"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than asked for.

    A table written as a few large row groups is read by a few tasks, which
    would also run all parsing and partial aggregation. Spreading costs a
    shuffle of the raw input, so it happens only where ``min_partitions`` or
    the session setting ``spark.reelflow.inputPartitions`` asks for it.
    """
    target = min_partitions or int(df.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    if not target:
        return df
    try:
        partitions = df.rdd.getNumPartitions()
    except PySparkException:
        # A session without direct access to the plan's partitions (Spark
        # Connect) reads the input as it is.
        return df
    return df.repartition(target) if partitions < target else df
