"""Replay stored tables through a streaming job, for a backfill or a cutover dry run."""

from collections.abc import Callable, Sequence

from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery

from salesnest.model import SalesTables
from salesnest.operators.ordering import with_row_number_in_partition_order
from salesnest.plans.concurrency import run_concurrently
from salesnest.sources.files import Folder
from salesnest.sources.schemas import SCHEMAS
from salesnest.sources.store import Store
from salesnest.streaming.jobs import Wiring
from salesnest.streaming.runner import StreamRun

REPLAY_BATCH_COUNT = 3


def replay(
    job: Callable[[Wiring], StreamingQuery],
    source: Store,
    table_names: Sequence[str],
    target: Store,
    deliveries: int = REPLAY_BATCH_COUNT,
) -> None:
    """Replay every row of the given source tables, unchanged, through a streaming ``job``.

    Rows are split in storage order into ``deliveries`` batches of equal size. The job stops
    after each batch and restarts from its checkpoint for the next.
    """
    staging = Store.scratch(source.spark, "replay")
    staging_folder = Folder(source.spark, staging.location)

    def stage_table(name: str) -> None:
        df = source.read(name).to(SCHEMAS[name])
        batch_index = floor((col("_place") - 1) * deliveries / max(df.count(), 1))
        batched_df = (
            with_row_number_in_partition_order(df, "_place")
            .withColumn("delivery", batch_index)
            .drop("_place")
        )
        staging.write(f"waiting/{name}", batched_df, partition_by=["delivery"])
        staging_folder.make(f"inbox/{name}")

    run_concurrently(source.spark, stage_table, table_names)
    config = StreamRun(staging.path("checkpoint"))
    context = Wiring(staging.path("inbox"), SalesTables.read(source), target, config)
    for batch_index in range(deliveries):
        for name in table_names:
            staged_path = f"waiting/{name}/delivery={batch_index}"
            if staging_folder.has(staged_path):
                staging_folder.rename(staged_path, f"inbox/{name}/{batch_index}")
        job(context).awaitTermination()
