"""Predefined reports and jobs over a data directory that stores each table as `<name>.parquet`.

Every function takes `(spark, data_dir)` and returns a DataFrame. Any output is written to a new
directory under `spark.checkpoint.dir`; use the jobs in `txrisk.plans` and `txrisk.streaming` to choose
the output directory. Each `<NAME>_SQL` constant is the equivalent DuckDB query, used as a test reference.
"""
