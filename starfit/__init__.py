"""starfit: baseline rating models and rating-data jobs on Apache Spark.

The library reads rating logs, movie catalogs, dropped text files and zipped
exports; cleans and splits ratings reproducibly; fits the global-mean, movie
and user baseline predictors with a shrinkage penalty; tunes the penalty over
a grid in one distributed plan; and returns errors, rankings and diagnostics
as DataFrames.

Sub-packages:

* ``functions`` - column expressions (rating scale, line parsing, draw keys).
* ``sources``   - table readers, zip-archive reader, atomic table writers.
* ``operators`` - DataFrame-to-DataFrame building blocks (clean, split, fit,
  evaluate, report, catalog, sketches).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and running
  aggregate jobs.
"""

__version__ = "0.1.0"
