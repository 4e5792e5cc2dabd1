"""shopfloor: retail analytics on Spark.

Turns raw store sales and invoice lines into cleaned tables, calendar, promotion and
recency-frequency-monetary features, quantile labels, and evaluated classifiers, using
DataFrames, Spark SQL functions and Spark MLlib.

Subpackages:

- ``sources``: readers and writers (Parquet tables with declared schemas, CSV, workbooks).
- ``functions``: column expressions shared by the jobs.
- ``operators``: reusable DataFrame -> DataFrame steps (quantiles, fills, profiling,
  encoding, splitting, evaluation, learners).
- ``plans``: the store, customer and modelling jobs built from them.
- ``streaming``: streaming and incremental versions of the customer and store jobs.
"""

__version__ = "0.1.0"
