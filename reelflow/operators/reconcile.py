"""Reconciling the stored rollup with a fresh recompute.

A stored table kept by a stream can drift from the truth: late ratings the
watermark dropped, rows written by older runs, windows never closed. This
compares it with the rollup recomputed in batch from the rating source and
lists every key that differs:

* ``only_stored`` - the table holds a row the recompute does not produce;
* ``only_recomputed`` - the recompute produces a row the table lacks;
* ``changed`` - both hold the key, and the count or sum differs, or the
  distinct raters differ by more than the sketch's bound (max(2, 15%)).

One shuffled full outer join on the key; both sides are rollup rows, far
smaller than the ratings they summarise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.schemas import STORE_KEY
from reelflow.sources.store import conform_stored

DRIFT_COLUMNS = [
    "window_start",
    "movie_id",
    "status",
    "stored_count",
    "new_count",
    "stored_sum",
    "new_sum",
    "stored_unique",
    "new_unique",
]


def _side(rows: DataFrame, prefix: str) -> DataFrame:
    return conform_stored(rows).select(
        *STORE_KEY,
        F.lit(True).alias(f"in_{prefix}"),
        F.col("rating_count").alias(f"{prefix}_count"),
        F.col("rating_sum").alias(f"{prefix}_sum"),
        F.col("unique_rating_count").alias(f"{prefix}_unique"),
    )


def rollup_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys whose stored row is missing, extra or different."""
    joined = _side(stored, "stored").join(_side(recomputed, "new"), STORE_KEY, "full_outer")
    unique_gap = F.abs(F.col("stored_unique") - F.col("new_unique"))
    unique_bound = F.greatest(F.lit(2.0), F.col("new_unique") * 0.15)
    status = (
        F.when(F.col("in_new").isNull(), F.lit("only_stored"))
        .when(F.col("in_stored").isNull(), F.lit("only_recomputed"))
        .when(
            (F.col("stored_count") != F.col("new_count"))
            | ~F.col("stored_sum").eqNullSafe(F.col("new_sum"))
            | (unique_gap > unique_bound),
            F.lit("changed"),
        )
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(*DRIFT_COLUMNS)
