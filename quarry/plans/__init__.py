"""Complete jobs. Each takes ``(spark, tables_dir, ...)``, reads the tables it needs from ``tables_dir`` and
returns its result as a lazy ``DataFrame``; jobs whose purpose includes storing a result also write it.

Beside most jobs sits an SQL constant stating the same result over the input tables (as views named after
them); the test suite runs it in DuckDB and compares.
"""
