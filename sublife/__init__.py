"""Subscriber lifecycle analytics on Spark.

Monthly subscriber snapshots, top-ups, bundles, usage, billing, tickets and
number-porting events are turned into point-in-time feature tables, model
scores and campaign audiences, all as DataFrame functions that Catalyst plans.

Layout:

* ``sources``   -- declared table schemas, validated reads, extracts and sinks.
* ``functions`` -- column expressions: calendar arithmetic, text, bands.
* ``operators`` -- reusable relational building blocks (latest row per key,
  as-of joins, trailing windows, exact quantiles, batching, ...).
* ``plans``     -- the analyses, one function per result table, plus a
  ``*_job(spark, root, ...)`` wrapper that reads the tables under ``root``.
* ``ml``        -- holdout split, oversampling, target encoding, forests.
* ``streaming`` -- the incremental top-up load.
"""

__all__ = ["session"]
