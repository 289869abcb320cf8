"""Quayside: a Bronze, Silver and Gold data lake for yearly import records, built on Spark.

``sources``    input readers and table storage.
``functions``  column expressions for product codes, labels, delimited lines and JSON.
``operators``  DataFrame transformations with no table I/O.
``models``     forecasting, clustering and anomaly detection on the aggregated totals.
``plans``      batch jobs composed from the above, each callable as ``job(spark, data_dir)``.
``streaming``  incremental updates to the same tables as data arrives.
"""

__version__ = "0.1.0"
