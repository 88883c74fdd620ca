"""reelflow: Spark-native analytics for a stream of movie ratings.

The library turns raw rating records (a message topic or an archive of rating
files) into typed ratings, summarises every movie over 30-day event-time
windows, flags movies whose rating volume and mean reach thresholds inside a
sliding day window, and serves the results as a stored rollup table, a JSON
alert feed and a latest-rows report.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so one definition serves a batch backfill, a
Structured Streaming job and the tests.

Layout:

* ``functions`` - column expressions (lenient parsing, window arithmetic,
  report and JSON formatting).
* ``sources`` - topic, rating-file, title-catalogue and rollup-store readers
  and writers.
* ``operators`` - the data work: parsing, rollup, alerts, contract check,
  upsert, report, data-quality and lateness side outputs.
* ``streaming`` - the long-running jobs with watermarks, checkpoints and
  idempotent sinks, and their command-line launcher (``streaming.main``).
* ``plans`` - named end-to-end queries over a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
