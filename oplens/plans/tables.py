"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oplens.schema import LOG_COLUMNS, LOG_SCHEMA

# The tenant that the single-tenant lookups (range reads, request and
# connection lookups, operation history) are run for by default.
HOT_TENANT = "3f6b2c1e-8d4a-4b7e-9c21-6a0d5e7f9b13"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log table with its declared column types, in table order."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/operation_logs.parquet").select(*LOG_COLUMNS)


def logs_in_arrival_order(spark: SparkSession, data_dir: str, name: str = "operation_logs") -> DataFrame:
    """The raw log table with ``arrival``: (file, row position) order in which rows were loaded."""
    df = spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*LOG_COLUMNS, "_metadata.file_name", "_metadata.row_index")
