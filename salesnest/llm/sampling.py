"""Bounded sampling for model training. Rows are selected by hash, so samples are deterministic."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, shiftrightunsigned, struct, xxhash64

from salesnest.functions.names import quoted
from salesnest.plans.lineage import materialize

SAMPLE_BYTES = 64 << 20


def sample_rows(df: DataFrame, max_rows: int, total: int | None = None) -> DataFrame:
    """At most ``size`` distinct rows, which should be narrow, like keys and labels.

    Given or counted, the ``total`` of rows sets a filter that only about twice ``size`` rows pass.
    """
    return _take_lowest_ranked(_prefilter_candidates(df, max_rows, total), max_rows)


def sample_texts(
    df: DataFrame,
    max_rows: int,
    max_bytes: int = SAMPLE_BYTES,
    total: int | None = None,
) -> DataFrame:
    """Sample as in ``sample_rows``, then drop the longest rows until the rest fit ``max_bytes``.

    Rows are selected by length alone, so dropped rows are never collected on a single node.
    Texts are never truncated.
    """
    candidates_df = materialize(_prefilter_candidates(df, max_rows, total), "sample")
    rank = _rank(candidates_df)
    length = octet_length(struct("*").cast("string"))
    by_rank = (
        candidates_df.select(length, rank)
        .toDF("length", "rank")
        .orderBy("rank")
        .limit(max_rows)
        .collect()
    )
    by_length = sorted(by_rank)
    num_within_budget = sum(
        used_bytes <= max_bytes
        for used_bytes in accumulate(row.length for row in by_length)
    )
    if not num_within_budget:
        return candidates_df.limit(0)
    cutoff = by_length[num_within_budget - 1]
    is_within_budget = (length < cutoff.length) | (
        (length == cutoff.length) & (rank <= cutoff.rank)
    )
    return _take_lowest_ranked(
        candidates_df.filter(is_within_budget & (rank <= by_rank[-1].rank)), max_rows
    )


def _prefilter_candidates(df: DataFrame, max_rows: int, total: int | None) -> DataFrame:
    fraction = (2 * max_rows + 50) / max(df.count() if total is None else total, 1)
    return df.filter(_rank(df) <= fraction).distinct()


def _take_lowest_ranked(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(_rank(df), *map(quoted, df.columns)).limit(max_rows)


def _rank(df: DataFrame) -> Column:
    """Hash each row's values to a deterministic number between 0 and 1."""
    return shiftrightunsigned(xxhash64(*map(quoted, df.columns)), 1) / float(1 << 63)
