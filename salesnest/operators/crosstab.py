"""Cross-tabulations in long format: one row per cell rather than one column per value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    grouping,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from salesnest.functions.names import columns_except
from salesnest.operators.skew import skew_join

TILE_WIDTH = 1_000


def with_placeholder_rows(
    cells: DataFrame, group: str, label: str, measure: str, placeholder: str
) -> DataFrame:
    """Add one row per ``group`` with ``label`` set to ``placeholder`` and ``measure`` set to 0.

    The row is not merged with a real cell that has the same label. A grouping set is used because
    a union would compute the cells twice.
    """
    is_placeholder = grouping(label) == 1
    return (
        cells.groupingSets([[group, label], [group]], group, label)
        .agg(
            when(is_placeholder, placeholder).otherwise(col(label)).alias("_label"),
            when(is_placeholder, 0).otherwise(F.sum(measure)).alias(measure),
        )
        .select(group, col("_label").alias(label), measure)
    )


def build_full_grid(row_margin: DataFrame, column_margin: DataFrame) -> DataFrame:
    """Cross join the row and column margins to produce every cell, including unobserved ones.

    The column margin is counted and hashed into tiles of about ``TILE_WIDTH`` entries, so neither
    margin has to fit in one task.
    """
    num_tiles = max(1, math.ceil(column_margin.count() / TILE_WIDTH))
    entry = struct(*columns_except(column_margin))
    column_tiles = column_margin.groupBy(
        pmod(F.hash(entry), num_tiles).alias("_tile")
    ).agg(collect_list(entry).alias("_entries"))
    replicated_rows = row_margin.withColumn(
        "_tile", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    return skew_join(replicated_rows, column_tiles, "_tile").select(
        *columns_except(row_margin), inline("_entries")
    )
