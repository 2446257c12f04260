"""oplens: multi-tenant API operation-log analytics on Spark.

Raw operation logs are loaded from CSV batches (or streams) into a
partitioned Parquet store; four rollups of mergeable partial states
(five-minute and hourly, per project and per operation) are maintained as
data arrives; clients read final numbers through DataFrames or Spark SQL
views; retention jobs expire and compact the stored tables.
"""

__all__ = ["schema"]
