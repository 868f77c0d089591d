"""tablewright: distributed profiling, feature preparation and classifier comparison on Spark.

The package is organised by the kind of work a step does:

* ``sources``   -- reading and writing tables: CSV, Parquet, catalog tables and views.
* ``functions`` -- column expressions (strict numeric casts, label encodings, line parsing).
* ``operators`` -- DataFrame-to-DataFrame operators: projections, profiles, features,
  cross-validation, nearest neighbours, classifiers and metrics.
* ``plans``     -- the named jobs over the churn tables, each a function of
  ``(spark, table_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming ingest and running aggregates.

Every operator stays on the executors; only bounded statistics (category lists, column
ranges, block counts) ever reach the driver.
"""

from tablewright.session import build_session, scratch_dir, new_run_dir

__all__ = ["build_session", "scratch_dir", "new_run_dir"]
