"""Aggregate benchmark matches per document, or drop contaminated documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from salesnest.llm.columns import text_or_empty
from salesnest.llm.decontamination.index import build_index
from salesnest.llm.decontamination.search import WINDOW_WORDS, find_matches
from salesnest.plans.lineage import materialize


def contamination_report(
    index: DataFrame, matches: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return one row per indexed row. Rows with null or duplicate keys are evaluated separately.

    ``n_hit`` counts the words in phrase matches, and any hit marks the row ``contaminated``.
    ``items`` and ``near_items`` hold the item ids of phrase and proximity matches respectively, as
    sorted strings; a null id becomes an empty string. ``spans`` are the phrase matches. A text
    without words has no hits, and an empty index returns no rows. Only key and text were indexed,
    so no other input column can collide with the output.
    """
    item_id = text_or_empty("item_id")
    is_exact = col("exact")
    collect_exprs = {
        "items": when(is_exact, item_id),
        "near_items": when(~is_exact, item_id),
        "spans": when(is_exact, struct("start", "end")),
    }
    matches_by_doc = matches.groupBy("shard", "slot").agg(
        *(
            sort_array(collect_set(value)).alias(name)
            for name, value in collect_exprs.items()
        )
    )
    documents = index.filter(col("document.slot").isNotNull()).select(
        "shard", "document.*"
    )
    array_cols = {name: coalesce(name, array()) for name in collect_exprs}
    return documents.join(matches_by_doc, ["shard", "slot"], "left").select(
        col("key").alias(key),
        col("n_words").cast("long"),
        _count_covered_positions(array_cols["spans"]).alias("n_hit"),
        (size(array_cols["spans"]) > 0).alias("contaminated"),
        *(value.alias(name) for name, value in array_cols.items()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_gap: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose text matches any window of the ``benchmark`` (``item_id``, ``text``).

    With ``max_gap`` above 0, proximity matches count too. Filtering depends only on the full text,
    so clean rows are kept regardless of their keys, including duplicates, with all columns
    unchanged. Null and empty texts are clean, and an empty benchmark drops nothing.
    """
    digest = unhex(sha2(text_or_empty(text_col), 256))
    index = build_index(
        docs.select(digest.alias("key"), text_or_empty(text_col).alias("text")),
        key="key",
    )
    contaminated_keys = (
        find_matches(index, benchmark, window_size, max_gap).select("key").distinct()
    )
    keyed_docs = docs.select(digest.alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        materialize(contaminated_keys, "contaminated"), "key", "left_anti"
    ).select("row.*")


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["count"] + newly_covered).alias("count"), max_end.alias("reach")
        )

    initial_value = struct(lit(0).cast("long").alias("count"), lit(0).alias("reach"))
    return aggregate(spans, initial_value, merge_span)["count"]
