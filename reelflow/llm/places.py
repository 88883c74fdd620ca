"""Places of rows in an order that no single task sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.storage import stored


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Number the rows of every group in order: ``place`` from 0, and ``total``, the rows of the group.

    Rows are sorted over all tasks and stored; only the sizes of sorted runs,
    one per task and group, are summed up. ``group`` must not be NULL.
    """
    run = F.shiftright("row", 33)
    ordered = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("row", F.monotonically_increasing_id()), "placed-rows")
    whole = Window.partitionBy(group)
    before = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy(group, run.alias("run")).agg(F.min("row").alias("first"), F.count("*").alias("size"))
            .select(group, "run", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("size").over(whole).alias("total")))
    return (ordered.withColumn("run", run).join(runs, [group, "run"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "run", "shift"))
