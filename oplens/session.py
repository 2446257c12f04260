"""Session helpers: where jobs keep their intermediate and stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that materialize tables or cut lineage write below it, never to a
    machine-local temporary folder. Where it is not set, they use a folder
    in the warehouse, which all executors share as well.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        d = getter() if getter else None
    return (d or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/oplens/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is not set."""
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    if getter is None or not getter():
        sc.setCheckpointDir(shared_dir(spark))
