"""hammerprice: auction-market analytics on Apache Spark.

The library turns hourly snapshots of an online game's auction houses into a
listing store, guesses which listings sold, summarises each market, and trains
Spark MLlib models that recommend selling prices and spot bargains.

Modules are plain functions from DataFrames to DataFrames:

- ``sources``    readers and writers: Parquet store tables, landed JSON, CSV, JDBC
- ``functions``  column expressions: money splitting, time parts, exact quantiles
- ``operators``  the data work: ingest, listing history, price features,
                 market summaries, data-quality checks, catalog backfill
- ``ml``         MLlib price models, cross-validation and the forest grid search
- ``plans``      end-to-end jobs: the hourly ingest, price reports
- ``streaming``  Structured Streaming versions of ingest and live-market views
"""

__version__ = "0.1.0"
