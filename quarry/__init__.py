"""quarry: DataFrame operators and pipelines for cleaning, checking and analysing tabular data on Spark.

The package is organised by role:

* ``quarry.sources``   reading and writing tables (Parquet, CSV, JDBC, layered tables)
* ``quarry.functions`` column expressions (dates, categories, money, text)
* ``quarry.operators`` ``DataFrame -> DataFrame`` building blocks (cleaning, aggregates, windows, matrices, ...)
* ``quarry.plans``     complete jobs that read a folder of tables and return a result ``DataFrame``
* ``quarry.streaming`` Structured Streaming ingestion built from the same operators
"""

__version__ = "0.1.0"
