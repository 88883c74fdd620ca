"""Physical plans: shuffles, joins, pruning and no Python evaluation."""

import contextlib
import io

from reelflow.operators.contract import check_rollup
from reelflow.plans import batch


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_default_rollup_shuffles_once_and_broadcasts_titles(spark, data_root):
    plan = _plan(batch.rollup_approx(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<value:binary>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sliding_alerts_slide_daily_sums_not_ratings(spark, data_root):
    plan = _plan(batch.anomalies_sliding(spark, f"{data_root}/sf0.01"))
    # Two aggregations (per day, then per window), the expansion between them.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert plan.index("Generate explode") < plan.rindex("HashAggregate")
    assert "Expand" not in plan


def test_contract_reuses_the_rollup_partitioning(spark, data_root):
    plan = _plan(check_rollup(batch.rollup(spark, f"{data_root}/sf0.01")))
    # Two for the exact distinct count; none more for the duplicate-key window.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_lateness_never_shuffles_the_ratings(spark, data_root):
    plan = _plan(batch.late_ratings(spark, f"{data_root}/sf0.01"))
    assert "Exchange hashpartitioning" not in plan.split("BroadcastExchange")[0], plan
    assert plan.count("BroadcastHashJoin") == 3


def test_spread_only_under_partitioned_inputs(spark, scratch):
    from reelflow.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow, cores).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide, cores) is wide
    assert spread(narrow) is narrow
