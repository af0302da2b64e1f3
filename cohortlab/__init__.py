"""cohortlab: patient event analytics on Spark.

Turns a long-format clinical event log into cohorts, statistics, sparse
features, models, phenotypes and clusters, using DataFrames, Spark SQL,
``pyspark.ml`` and Structured Streaming.  Every operator takes and returns
DataFrames; the caller owns the ``SparkSession``.
"""

__all__ = ["session", "schemas"]
