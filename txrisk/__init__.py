"""Fraud analytics on Spark: ingest landed payment files, build rolling customer and
delayed terminal-risk features, train and compare classifiers on time splits, score
tables and streams, and monitor the scoring service with windowed counters and alerts.

Every operator is a function over Spark DataFrames or Columns; jobs in
:mod:`txrisk.plans` and :mod:`txrisk.streaming` chain them over tables read from a
directory of Parquet files.
"""

__version__ = "0.1.0"
