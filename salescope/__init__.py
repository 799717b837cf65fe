"""salescope: sales analytics on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames. They never
create, tune or stop a session and never bring a fact table to the driver.

Subpackages:

* ``functions`` - column expressions shared by operators (money in exact
  cents, month keys, growth rates, deterministic random draws).
* ``sources``   - readers and writers: Parquet, ORC, CSV, JSON Lines, Feather.
* ``operators`` - joins, filters, aggregations, windows, profiling, data
  quality and synthetic data generation.
* ``plans``     - jobs that load a dataset folder, run operators and write
  results; each is a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of ingest and the reports.
"""

__version__ = "0.1.0"
