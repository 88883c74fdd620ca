"""Run a named batch query from the command line.

    python -m reelflow.plans.main rollup /data/ratings --output s3://bucket/reports/rollup
    python -m reelflow.plans.main rollup_report_job /data/ratings --show 50

The folder holds the input tables as ``<name>.parquet``. With ``--output``
the whole result is written as Parquet (replacing that folder); otherwise
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelflow.plans import batch

QUERIES = {
    name: getattr(batch, name)
    for name in (
        "payload_decode",
        "parse_ratings",
        "titles_scan",
        "titles_rest_of_line",
        "rollup",
        "rollup_approx",
        "anomalies",
        "anomalies_sliding",
        "sliding_window_stats",
        "anomaly_json",
        "rollup_subtotals",
        "audience_calendar",
        "related_movies",
        "anomaly_feed_decode",
        "alert_feed_deduplicated",
        "dropped_ratings",
        "rating_quality_daily",
        "late_ratings",
        "late_file_ratings",
        "file_ingest",
        "keyed_messages",
        "rating_file_replay",
        "rollup_backfill",
        "anomaly_backfill",
        "rollup_store_read",
        "rollup_contract",
        "rollup_upsert",
        "rollup_drift",
        "latest_rows",
        "report_lines",
        "rollup_report_job",
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    p = argparse.ArgumentParser(prog="reelflow.plans.main", description=__doc__.split("\n\n")[0])
    p.add_argument("query", choices=sorted(QUERIES))
    p.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    p.add_argument("--output", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = p.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"reelflow-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
