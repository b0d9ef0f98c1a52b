"""Selection of stored documents by key, without shuffling the documents.

Only each document's key and position (file path and row index) are joined. The selected positions
form a bitmap of about one bit per stored document, which filters a second scan. If the bitmap is
too large to broadcast, adjacent documents are shuffled together, so they still compress well.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from salesnest.functions.names import columns_except
from salesnest.operators.joins import semi_join, anti_join
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.plans.sizing import estimate_shuffle_partitions

ROWS_PER_WORD = 64
ROWS_PER_BLOCK = 64 * ROWS_PER_WORD


def has_row_positions(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan exposing ``_metadata.row_index``, as Parquet does."""
    try:
        return "row_index" in df.select("_metadata").schema[0].dataType.names
    except AnalysisException:
        return False


def place() -> Column:
    """Return a row's file path and row index as a struct column named ``_place``."""
    return struct("_metadata.file_path", "_metadata.row_index").alias("_place")


def split_by_row_position(
    df: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows listed in the ``_place`` column of ``positions`` and the rest."""
    row_index = col("_place.row_index")
    bitmap_cols = {
        "_file": col("_place.file_path"),
        "_block": floor(row_index / ROWS_PER_BLOCK),
        "_word": floor(row_index % ROWS_PER_BLOCK / ROWS_PER_WORD).cast("byte"),
        "_bit": expr(f"shiftleft(1L, int(_place.row_index % {ROWS_PER_WORD}))"),
    }
    bitmaps = (
        positions.withColumns(bitmap_cols)
        .groupBy("_file", "_block", "_word")
        .agg(bit_or("_bit").alias("_bits"))
        .groupBy("_file", "_block")
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_words"))
    )
    indexed = df.select("*", place()).withColumns(bitmap_cols).drop("_place")
    joined = skew_join(
        indexed, materialize(bitmaps, "places"), ["_file", "_block"], "left"
    )
    bits = coalesce(try_element_at("_words", "_word"), lit(0))
    is_selected = bits.bitwiseAND(col("_bit")) != 0
    columns = columns_except(df)
    return joined.filter(is_selected).select(*columns), joined.filter(
        ~is_selected
    ).select(*columns)


def split_by_match(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``key`` exists in ``lookup_df`` and the unmatched rows.

    Falls back to semi and anti joins for small tables and those without row positions.
    """
    if not (estimate_shuffle_partitions(df) and has_row_positions(df)):
        return semi_join(df, lookup_df, key), anti_join(df, lookup_df, key)
    return split_by_row_position(df, semi_join(df.select(key, place()), lookup_df, key))
