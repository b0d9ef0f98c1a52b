"""Static lookup tables, partitioned so that each micro-batch reads only the partitions it needs."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesnest.plans.sizing import estimate_size_bytes
from salesnest.sources.collection import Batch
from salesnest.sources.partitioning import choose_key_partitioning
from salesnest.sources.store import Store
from salesnest.streaming.runner import StreamRun


def build_partitioned_lookup(
    df: DataFrame, key: str, config: StreamRun, name: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a lookup that returns a superset of the ``df`` rows matching a batch on ``key``.

    The rows are copied once to the checkpoint directory, partitioned by ``key``. A restart reuses
    the copy of a file-backed ``df`` unless its input files, size or row count have changed.
    """
    lookup = Store(df.sparkSession, f"{config.checkpoint}/lookups").collection(name)
    fingerprint = (
        sorted(df.inputFiles()) or uuid.uuid4(),
        estimate_size_bytes(df),
        df.count(),
    )
    version = Batch(hashlib.sha256(repr(fingerprint).encode()).hexdigest())
    if lookup.pending([version]):
        lookup.write(
            df.dropna(subset=key),
            "overwrite",
            [version],
            choose_key_partitioning(df, key),
        )
    return lambda batch_df: lookup.section(batch_df, key).documents
