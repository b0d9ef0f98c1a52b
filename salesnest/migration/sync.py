"""Sync stored orders with a newer snapshot of the flat tables, without a change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from salesnest.documents.identity import GENERATED_COLUMNS, with_new_ids
from salesnest.functions.arrays import list_length, array_or_empty
from salesnest.functions.digests import content_digest
from salesnest.functions.names import columns_except
from salesnest.functions.nulls import null_safe_not_equal
from salesnest.functions.orders import ARRAY_COLUMNS, compute_document_totals
from salesnest.migration.embedding import order_documents
from salesnest.model import SalesTables
from salesnest.operators.picking import split_by_match
from salesnest.operators.skew import hot_keys, skew_join
from salesnest.plans.lineage import materialize
from salesnest.plans.sizing import in_bounded_tasks, estimate_shuffle_partitions
from salesnest.sources.collection import Collection
from salesnest.sources.store import Store

_LIST_LABELS = {"order_details": "lines", "payments": "payments"}


def sync_orders(
    orders: Collection, snapshot: SalesTables, report_store: Store
) -> DataFrame:
    """Insert, update and delete documents so that ``orders`` matches the migrated snapshot.

    Documents are compared on all snapshot columns, with arrays treated as multisets. Duplicate
    documents for an order are replaced by one. The diff report is written to
    ``order_changes_applied`` before any change is applied, and returned with the new array sizes.
    """
    diff = materialize(
        _diff_orders(orders.read(), order_documents(snapshot)), "differences"
    )
    report = report_store.write("order_changes_applied", _count_element_changes(diff))
    if not diff.isEmpty():
        _apply_changes(orders, diff)
    count_columns = ["line_count", "payment_count"]
    counts = compute_document_totals(orders.read()).select(
        "order_number", *count_columns
    )
    return report.join(counts, "order_number", "left").fillna(0, count_columns)


def _diff_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each changed order's ``action``, ``old`` and ``new`` versions, and stored identity."""
    if estimate_shuffle_partitions(existing, incoming):
        versions = _find_candidate_changes(existing, incoming)
        group_keys = ["_route", "order_number"]
    else:
        versions = _union_versions(existing, incoming)
        group_keys = ["order_number"]
    is_stored = col("_stored")
    content = struct(*columns_except(incoming))
    identity = struct(
        "_stored", *(name for name in GENERATED_COLUMNS if name in existing.columns)
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(
            (col("copies") > 1) | null_safe_not_equal(col("old"), col("new")), "update"
        )
    )
    return (
        versions.groupBy(*group_keys)
        .agg(
            count_if(is_stored).alias("copies"),
            F.max(identity).alias("identity"),
            F.max(when(is_stored, content)).alias("old"),
            F.max(when(~is_stored, content)).alias("new"),
        )
        .withColumn("action", action)
        .filter(col("action").isNotNull())
        .drop("_route")
    )


def _union_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both sides and sort their arrays, flagging existing documents with ``_stored``."""
    versions = existing.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumn("_stored", lit(False)), allowMissingColumns=True
    )
    return versions.withColumns({name: sort_array(name) for name in ARRAY_COLUMNS})


def _find_candidate_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return :func:`_union_versions` without orders that occur once per side with equal digests.

    All versions of an order share the partition key ``_route``. A customer's orders are also
    colocated so their duplicated payments compress well, unless the customer is a hot key or the
    order's customer has changed.
    """
    snapshot = Store.scratch(incoming.sparkSession, "snapshot").collection("orders")
    snapshot.write(incoming)
    incoming = snapshot.read()
    versions = _union_versions(existing, incoming)
    customer_hash = xxhash64("customer_number")
    digest = content_digest(versions.select(*columns_except(incoming)).schema).alias(
        "digest"
    )
    digests = versions.select("order_number", "customer_number", "_stored", digest)
    is_paired = (count("*") == 2) & (count_if("_stored") == 1)
    candidate_keys = materialize(
        in_bounded_tasks(digests, ["order_number"])
        .groupBy("order_number")
        .agg(
            (is_paired & (F.min("digest") == F.max("digest"))).alias("_is_equal"),
            (F.min(customer_hash) != F.max(customer_hash)).alias("_is_moved"),
        )
        .filter(~col("_is_equal") | col("order_number").isNull())
        .drop("_is_equal"),
        "doubtful-orders",
    )
    matched = (
        split_by_match(side, candidate_keys, "order_number")[0]
        for side in (existing, incoming)
    )
    candidates = _union_versions(*matched).union(
        versions.filter("order_number IS NULL")
    )
    reassigned = materialize(candidate_keys.filter("_is_moved"), "moved-orders")
    partition_by_order = col("_is_moved") | col("order_number").isNull()
    partition_by_order |= customer_hash.isin(
        list(hot_keys(versions, ["customer_number"]))
    )
    partition_key = when(partition_by_order, xxhash64("order_number")).otherwise(
        customer_hash
    )
    keyed = skew_join(
        candidates, reassigned, "order_number", "left", versions
    ).withColumn("_route", partition_key)
    return in_bounded_tasks(keyed, ["_route"])


def _count_element_changes(diff: DataFrame) -> DataFrame:
    """Return each order's action and the number of elements added and removed per array."""
    common_counts, change_counts = {}, []
    for name, label in _LIST_LABELS.items():
        # Documents with a null order number are not versions of one order, so skip their counts.
        old, new = (
            array_or_empty(when(col("order_number").isNotNull(), col(version)[name]))
            for version in ("old", "new")
        )
        element_type = diff.schema["new"].dataType[name].dataType.elementType
        common_counts[label] = _count_common_elements(old, new, element_type)
        change_counts.append((list_length(new) - col(label)).alias(f"{label}_added"))
        change_counts.append((list_length(old) - col(label)).alias(f"{label}_removed"))
    return diff.withColumns(common_counts).select(
        "order_number", "action", *change_counts
    )


def _count_common_elements(old: Column, new: Column, element_type: DataType) -> Column:
    """Return the size of the multiset intersection of two arrays.

    Sorting the combined arrays puts a value's old occurrences just before its new ones, so they
    can be matched in a single pass.
    """

    def tag_elements(elements: Column, is_new: bool) -> Column:
        tag = lit(is_new).alias("is_new")
        return transform(elements, lambda value: struct(value.alias("value"), tag))

    def build_state(
        value: Column, unmatched_count: Column, match_count: Column
    ) -> Column:
        return struct(
            value.alias("value"),
            unmatched_count.alias("spare"),
            match_count.alias("shared"),
        )

    def update_state(acc: Column, entry: Column) -> Column:
        unmatched_count = when(
            entry["value"].eqNullSafe(acc["value"]), acc["spare"]
        ).otherwise(0)
        is_match = entry["is_new"] & (unmatched_count > 0)
        remaining = unmatched_count + when(entry["is_new"], -1).otherwise(1)
        return build_state(
            entry["value"], remaining, acc["shared"] + is_match.cast("int")
        )

    entries = sort_array(concat(tag_elements(old, False), tag_elements(new, True)))
    initial_state = build_state(lit(None).cast(element_type), lit(0), lit(0))
    common_count = aggregate(
        entries, initial_state, update_state, lambda acc: acc["shared"]
    )
    return when(old == new, size(new)).otherwise(common_count)


def _apply_changes(orders: Collection, diff: DataFrame) -> None:
    updates = (
        diff.filter("action = 'update'").select("identity.*", "new.*").drop("_stored")
    )
    inserts = with_new_ids(diff.filter("action = 'insert'").select("new.*"), orders)
    upserts = updates.unionByName(inserts, allowMissingColumns=True)

    def apply_diff(existing: DataFrame) -> DataFrame:
        _, unchanged = split_by_match(existing, diff, "order_number")
        return unchanged.dropna(subset="order_number").unionByName(
            upserts, allowMissingColumns=True
        )

    if diff.filter("order_number IS NULL").isEmpty():
        section = orders.section(diff, "order_number")
        orders.replace(section, apply_diff(section.documents))
    else:
        # Files cannot be pruned on a null order number, so rewrite the whole collection.
        orders.rewrite(apply_diff(orders.read()))
