"""cinemetrics: movie-ratings analytics as lazy Spark DataFrame jobs.

The library answers questions about a ratings feed and a movie catalogue:
catalogue search by year and genre, per-movie statistics and rankings,
viewing histories, per-user score extremes, genre preferences, audiences,
user comparisons, data-quality reports, delivery ingestion, streaming
aggregates and learned score models.

Layout:

* ``sources``   -- typed readers for the stored tables, CSV files and raw
  delivered CSV lines.
* ``functions`` -- column expressions shared by many queries (genre tokens,
  substring tests, release years, JSON rows).
* ``operators`` -- DataFrame-in, DataFrame-out query building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, tables_dir)`` that read
  the tables, run operators, write the outputs the job owns and return
  the result DataFrame.
* ``streaming`` -- Structured Streaming versions of the live aggregates.
"""

__version__ = "0.1.0"
