"""shelfcast: catalogue history and price forecasting as Spark DataFrame jobs.

The package validates landed catalogue feeds and snapshot files, appends checked
records to an append-only price history, derives each product's latest state and
sale status, audits data quality, backfills price history from category trend
rates, builds daily price series and forecasts every product's price.

Layout:

- ``functions``: column expressions (time, number text, JSON record rules, noise).
- ``sources``: readers and writers for tables, payloads, snapshot CSV files.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
- ``streaming``: the continuous versions of the ingest and catalogue jobs.
"""

__version__ = "0.1.0"
