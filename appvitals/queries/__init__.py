"""Entry points for running each job and analysis on a data directory: ``query(spark, data_dir)``.

The directory contains ``feed_actions.parquet``, ``message_actions.parquet`` and the auxiliary tables.
Queries never modify it: job output is written to a scratch directory, so any query is safe to run.

The files in ``sql/`` are DuckDB reference implementations that the tests compare the results against.
"""
