"""The distinct-rater estimate stays within max(2, 15%) of the exact count."""

import pytest
from pyspark.sql import functions as F

from reelflow.plans import batch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimate_within_bound(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    approx = batch.rollup_approx(spark, folder)
    exact = batch.rollup(spark, folder).select(
        "window_start", "movie_id", F.col("unique_rating_count").alias("exact")).distinct()
    joined = approx.join(exact, ["window_start", "movie_id"])
    assert joined.count() == approx.count()
    worst = joined.where(
        F.abs(F.col("unique_rating_count") - F.col("exact")) > F.greatest(F.lit(2.0), F.col("exact") * 0.15)
    )
    assert worst.count() == 0, worst.take(5)
    # Everything but the estimate is exact.
    assert approx.drop("unique_rating_count").exceptAll(batch.rollup(spark, folder).drop("unique_rating_count")).count() == 0
