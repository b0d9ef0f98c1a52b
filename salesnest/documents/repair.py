"""Deduplicate collections that were loaded more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from salesnest.documents.identity import (
    DOCUMENT_ID,
    GENERATED_COLUMNS,
    LOAD_NUMBER,
    recency_key,
)
from salesnest.functions.digests import content_digest
from salesnest.functions.names import columns_except
from salesnest.functions.orders import compute_document_totals
from salesnest.operators.picking import has_row_positions, place, split_by_row_position
from salesnest.operators.skew import skew_join
from salesnest.plans.concurrency import run_concurrently
from salesnest.plans.lineage import materialize
from salesnest.plans.sizing import in_bounded_tasks
from salesnest.sources.collection import Collection
from salesnest.sources.schemas import DOCUMENT_KEYS
from salesnest.sources.store import Store


def surviving_documents(
    documents: DataFrame, key: str = "order_number", list_order_counts: bool = True
) -> DataFrame:
    """Return the latest full document per key, with its ``copies`` and ``versions`` counts.

    Documents with a null key are all kept and counted individually. Recency ties are broken by
    content digest. Counts use partial aggregation, so a key may have any number of duplicates.
    """
    ranking_columns = _ranking_columns(documents, list_order_counts)
    keyed_df = documents.filter(col(key).isNotNull()).withColumns(ranking_columns)
    duplicate_stats = _aggregate_duplicates(keyed_df, key, list(ranking_columns))
    latest_df = (
        skew_join(keyed_df, duplicate_stats, key, keys_from=documents)
        .filter(struct(*ranking_columns) == col("_last"))
        .select(*columns_except(documents), "copies", "versions")
        .dropDuplicates([key])
    )
    return latest_df.union(
        documents.filter(col(key).isNull()).withColumns(_single_copy_counts())
    )


def repair_orders(
    orders: DataFrame, target: Collection, mode: str = "error"
) -> DataFrame:
    """Write the last inserted document per order in full and return one summary row for each.

    To repair a collection in place, pass it as ``target`` with mode ``overwrite``. This
    preserves its record of loaded batches.
    """
    target.check_writable(mode)
    deduped_df = materialize(surviving_documents(orders), "surviving-documents")
    if mode == "overwrite":
        target.rewrite(_drop_dedup_metadata(deduped_df))
    else:
        target.write(_drop_dedup_metadata(deduped_df), mode)
    id_columns = [
        name for name in (DOCUMENT_ID, "order_number") if name in orders.columns
    ]
    summary_columns = [
        *id_columns,
        "status",
        "line_count",
        "payment_count",
        "copies",
        "versions",
    ]
    return compute_document_totals(deduped_df).select(summary_columns)


def repair_migration(store: Store) -> dict[str, DataFrame]:
    """Deduplicate the four collections in place, keeping the last loaded document per key.

    Returns the original ``copies`` and ``versions`` counts for each key, by collection.
    """

    def repair_collection(name: str) -> DataFrame:
        collection = store.collection(name)
        deduped_df, counts_df = _deduplicate_with_counts(
            collection.read(), DOCUMENT_KEYS[name], name
        )
        collection.rewrite(_drop_dedup_metadata(deduped_df))
        return counts_df

    return dict(
        zip(
            DOCUMENT_KEYS,
            run_concurrently(store.spark, repair_collection, DOCUMENT_KEYS),
        )
    )


def _deduplicate_with_counts(
    documents: DataFrame, key: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate like :func:`surviving_documents`, returning the counts as a separate DataFrame.

    If the files expose row positions, rank only the ranking columns and fetch the latest document
    by position. This avoids sorting full documents by key or materializing them.
    """
    count_columns = (key, "copies", "versions")
    if not has_row_positions(documents):
        latest_documents = surviving_documents(documents, key, list_order_counts=False)
        deduped_df = materialize(latest_documents, f"surviving-{name}")
        return deduped_df, deduped_df.select(*count_columns)
    ranking_columns = {
        **_ranking_columns(documents, list_order_counts=False),
        "_place": place(),
    }
    ranking_df = documents.select(
        key, *(column.alias(alias) for alias, column in ranking_columns.items())
    )
    keyed_df = in_bounded_tasks(ranking_df.filter(col(key).isNotNull()), [key])
    latest_df = _aggregate_duplicates(keyed_df, key, list(ranking_columns)).select(
        *count_columns, "_last._place"
    )
    null_key_df = ranking_df.filter(col(key).isNull()).withColumns(
        _single_copy_counts()
    )
    positions_df = materialize(
        latest_df.union(null_key_df.select(latest_df.columns)), f"surviving-{name}"
    )
    deduped_df, _ = split_by_row_position(documents, positions_df)
    return deduped_df, positions_df.select(*count_columns)


def _drop_dedup_metadata(deduped_df: DataFrame) -> DataFrame:
    return deduped_df.drop("copies", "versions", LOAD_NUMBER)


def _ranking_columns(
    documents: DataFrame, list_order_counts: bool
) -> dict[str, Column]:
    """Return the columns that rank duplicates: recency, then a digest of non-generated fields."""
    content_fields = [
        field for field in documents.schema if field.name not in GENERATED_COLUMNS
    ]
    return {
        "_recency": recency_key(documents),
        "_digest": content_digest(content_fields, list_order_counts),
    }


def _aggregate_duplicates(
    df: DataFrame, key: str, ranking_columns: Sequence[str]
) -> DataFrame:
    """Count ``copies`` and ``versions`` per key, with the max ``ranking_columns`` as ``_last``."""
    return (
        df.groupBy(key, "_digest")
        .agg(F.max(struct(*ranking_columns)).alias("_last"), count("*").alias("copies"))
        .groupBy(key)
        .agg(
            F.max("_last").alias("_last"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
    )


def _single_copy_counts() -> dict[str, Column]:
    return dict.fromkeys(("copies", "versions"), lit(1).cast("long"))
