"""Tables that a job stores midway, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelflow.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recompute,
    and several readers share one computation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
