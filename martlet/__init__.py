"""martlet: monthly customer marts and text frequency tables on Apache Spark.

The package is a set of functions from DataFrames to DataFrames (or columns to
columns).  Nothing here creates a SparkSession; callers pass one in together
with the paths of their tables.

Layout:

* ``martlet.sources``   -- typed readers and writers (Parquet, CSV, text, mart store)
* ``martlet.functions`` -- column expressions (age bands, currency conversion, tokens)
* ``martlet.operators`` -- aggregates, joins, streak windows and term statistics
* ``martlet.plans``     -- end-to-end marts, backfills and text jobs
* ``martlet.streaming`` -- Structured Streaming versions of the word count and loyalty mart
"""

FIRST_MONTH = "2018-09-30"
"""Last day of the first month any mart is built for."""
