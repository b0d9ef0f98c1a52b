"""Operators that nest child rows in their parents and explode them back into rows.

Keys must match exactly, and null keys never match. Arrays are sorted by their fields in order, so
results do not depend on input order.

An array is a single value in a single row, so it must fit in one task. Orphaned children are
dropped before aggregation. If a parent may have more children than a row can hold, use
:func:`paginate_lists`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from salesnest.functions.arrays import array_or_empty
from salesnest.functions.names import columns_except, quoted
from salesnest.operators.ordering import with_running_total
from salesnest.operators.skew import skew_join
from salesnest.plans.sizing import in_bounded_tasks


def embed_many(
    parents: DataFrame, children: DataFrame, key: str, name: str
) -> DataFrame:
    """Add each parent's children, without ``key``, as the array ``name``; empty if there are none.

    Intended for parents with unique keys. If many parents share a key, use :func:`embed_shared`.
    """
    child_lists = _collect_child_lists(children, parents.select(key), key, name)
    # Use a sort-merge join: the arrays are already partitioned by key and are far larger than
    # Spark would estimate.
    return _with_list(
        parents.join(child_lists.hint("merge"), key, "left"), parents, name
    )


def embed_shared(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    keys_from: DataFrame | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Embed children like :func:`embed_many`, allowing any number of parents to share a key.

    Each array is built once and replicated to its parents in the final join, so the copies are
    never shuffled. ``keys_from`` is a cheaper table with exactly the parents' keys. Set ``bulky``
    to avoid sorting the parents for that join; see :func:`skew_join`.
    """
    key_source = parents if keys_from is None else keys_from
    child_lists = _collect_child_lists(
        children, key_source.select(key).distinct(), key, name
    )
    return _with_list(
        skew_join(parents, child_lists, key, "left", key_source, bulky), parents, name
    )


def with_empty_list(
    parents: DataFrame, child_schema: StructType, key: str, name: str
) -> DataFrame:
    """Add an empty array ``name``, as :func:`embed_many` would for parents without children."""
    element_type = StructType([field for field in child_schema if field.name != key])
    return parents.withColumn(name, array().cast(ArrayType(element_type)))


def extend_lists(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Merge new children into the array ``name`` and re-sort it; other arrays are unchanged.

    Replicated arrays compress well on disk but take their full size in memory, so the parents are
    joined with ``bulky=True``.
    """
    fields = parents.schema[name].dataType.elementType.names
    if set(children.columns) != {key, *fields}:
        raise ValueError(
            f"The elements of {name} hold {fields}, not {children.columns}."
        )
    new_children = children.select(key, *map(quoted, fields))
    extended = embed_shared(
        parents, new_children, key, "_further", keys_from, bulky=True
    )
    merged = sort_array(concat(array_or_empty(name), "_further"))
    updated_list = when(size("_further") > 0, merged).otherwise(col(name))
    return extended.withColumn(name, updated_list).drop("_further")


def embed_one(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the child that matches each parent's ``key`` as the struct column ``name``.

    Unmatched parents get null, or are dropped if ``how`` is ``inner``. ``key`` must be unique in
    ``children``; use :func:`first_per_key` to deduplicate them.
    """
    _require_new_column(parents, name)
    child_structs = children.select(key, struct(*columns_except(children)).alias(name))
    joined = skew_join(parents, child_structs, key, how, keys_from)
    return joined.select(*columns_except(parents), name)


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the smallest row when columns are compared in order."""
    min_row = F.min(struct(*columns_except(df))).alias("_first")
    return df.groupBy(key).agg(min_row).select("_first.*")


def embed_by_key_list(
    parents: DataFrame,
    parent_id: str,
    key_list: Column,
    children: DataFrame,
    key: str,
    name: str,
) -> DataFrame:
    """Add the array ``name`` of the children whose unique ``key`` is in the parent's ``key_list``.

    Each child appears once, even if its key is repeated. Exploding the keys makes this an
    equi-join, whereas a membership condition would compare every parent with every child.
    """
    exploded_keys = parents.select(
        col(parent_id).alias("_parent"), explode(array_distinct(key_list)).alias(key)
    )
    child_lists = (
        embed_one(exploded_keys, children, key, "_child", "inner")
        .groupBy(col("_parent").alias(parent_id))
        .agg(collect_sorted_list("_child").alias(name))
    )
    return _with_list(
        parents.join(child_lists.hint("merge"), parent_id, "left"), parents, name
    )


def paginate_lists(
    children: DataFrame,
    key: str,
    name: str,
    page_size: int,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Split each key's sorted children into arrays of up to ``page_size``, one per ``page``.

    Pages are numbered from 0. No children are dropped, and no task builds an array larger than a
    page, regardless of how many children a key has.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one element.")
    fields = columns_except(children, key)
    numbered = with_running_total(children, [key], fields, lit(1), "_place", keys_from)
    page = expr(f"(_place - 1) div {page_size:d}").alias("page")
    return numbered.groupBy(key, page).agg(
        collect_sorted_list(struct(*fields)).alias(name)
    )


def collect_sorted_list(element: Column | str) -> Column:
    """Aggregate a group's elements into an array in ascending order, keeping duplicates."""
    return sort_array(collect_list(element))


def unwind(
    documents: DataFrame,
    path: str,
    name: str,
    position_col: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode the array at ``path``, which may be a nested field, into one row per element.

    The element goes in column ``name`` and its zero-based index in ``position_col``. With
    ``keep_empty``, a null or empty array produces one row in which both are null.
    """
    if position_col is None:
        elements = (explode_outer if keep_empty else explode)(path).alias(name)
    else:
        elements = (posexplode_outer if keep_empty else posexplode)(path).alias(
            position_col, name
        )
    return documents.select(*columns_except(documents, path), elements)


def _collect_child_lists(
    children: DataFrame, parent_keys: DataFrame, key: str, name: str
) -> DataFrame:
    matched = skew_join(children, parent_keys, key, "left_semi")
    element = struct(*columns_except(children, key))
    return (
        in_bounded_tasks(matched, [key])
        .groupBy(key)
        .agg(collect_sorted_list(element).alias(name))
    )


def _with_list(joined: DataFrame, parents: DataFrame, name: str) -> DataFrame:
    _require_new_column(parents, name)
    return joined.select(*columns_except(parents), array_or_empty(name).alias(name))


def _require_new_column(parents: DataFrame, name: str) -> None:
    if name in parents.columns:
        raise ValueError(
            f"Cannot embed {name}: the parents already have a column of that name."
        )
