"""End-to-end jobs.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, reads the stored tables under ``tables_dir`` with their fixed
schemas, runs the operators and returns a lazy DataFrame. Jobs whose purpose
is to produce a table write it under a fresh run folder of the shared output
root (see :mod:`cinemetrics.storage`) and return it read back, which also cuts
the lineage of what follows.

Each job module also carries, as plain SQL text, the statement that defines
its result over the same tables registered as views; the test suite runs
those statements in DuckDB and compares.
"""
