"""Intermediate results that survive executor loss.

Everything is stored under ``spark.checkpoint.dir``, a directory shared by all executors. Files are
never cleaned up, because the returned DataFrames still read from them, so configure a retention
policy for that directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="salesnest-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/salesnest/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing to Parquet, giving downstream joins accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which pins the partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist ``frames`` for reuse by any plan within the block, and unpersist them on exit."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()
