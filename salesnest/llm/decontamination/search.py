"""Per-shard phrase and proximity search for sliding windows (n-grams) of benchmark items."""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from salesnest.functions.names import quoted
from salesnest.llm.batches import (
    iter_bounded_slices,
    sizes_to_offsets,
    expand_run_indices,
    to_valid_utf8,
)
from salesnest.llm.decontamination.index import split_words
from salesnest.plans.lineage import materialize

WINDOW_WORDS = 10
MAX_GAP = 2
BLOCK_BYTES = 4 << 20
CANDIDATE_BATCH_SIZE = 1 << 19


class BenchmarkWindows(NamedTuple):
    """The sliding windows of one benchmark block. Each is ``words[first : first + length]``."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_gap: int = MAX_GAP,
    item_key: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans of indexed documents that match ``window_size`` consecutive words of an item.

    Each row has the document (``shard``, ``slot``, ``key``), ``item_id``, and the word positions
    ``start`` to ``end`` (exclusive). ``exact`` marks phrase matches; in proximity matches the words
    appear in order with up to ``max_gap`` other words among them. Overlapping matches of the same
    item and type are merged. An item shorter than ``window_size`` is a single window, and an item
    without words has none.

    The benchmark is sent to tasks in blocks of about ``block_bytes``. Each block scans the index
    once and shuffles only the postings of its own terms. Its matches are materialized before the
    next block is read, so only one block is in memory regardless of the benchmark size.
    """
    items = benchmark.select(
        quoted(item_key).alias("id"), to_valid_utf8(item_text_col).alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    item_block = pmod(xxhash64("id", "text"), lit(num_blocks))
    schema = DataType.fromDDL(
        "shard bigint, slot int, start int, end int, exact boolean"
    )
    schema.add("key", index.schema["document"].dataType["key"].dataType)
    schema.add("item_id", items.schema["id"].dataType)

    def search_block(block_id: int) -> DataFrame:
        windows = _build_windows(
            items.where(item_block == block_id).toArrow(), window_size
        )
        return materialize(_search_index(index, windows, max_gap, schema), "matches")

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _build_windows(items: pa.Table, window_size: int) -> BenchmarkWindows:
    words, item_offsets = split_words(items["text"].combine_chunks())
    encoded = words.dictionary_encode()
    word_counts = np.diff(item_offsets)
    lengths = np.minimum(word_counts, window_size)
    item_idx, offset = expand_run_indices(
        np.where(word_counts > 0, word_counts - lengths + 1, 0)
    )
    window_arrays = (item_idx, item_offsets[item_idx] + offset, lengths[item_idx])
    return BenchmarkWindows(
        items["id"].combine_chunks(),
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        *(array.astype(np.int32) for array in window_arrays),
    )


def _search_index(
    index: DataFrame, windows: BenchmarkWindows, max_gap: int, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def search_shard(rows: pa.Table) -> pa.Table:
        documents = pa.Table.from_struct_array(rows["document"].drop_null()).sort_by(
            "slot"
        )
        doc_offsets = documents["first"].to_numpy()
        postings = Postings(rows.filter(rows["term"].is_valid()), windows.terms)
        matches = np.empty((5, 0), np.int64)
        for window_idx, start, end in postings.occurrences(windows, max_gap):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            is_exact = end - start == windows.length[window_idx]
            start = start - doc_offsets[doc_idx]
            end = end - doc_offsets[doc_idx]
            candidates = np.stack(
                [doc_idx, windows.item[window_idx], is_exact, start, end]
            )
            within_doc = end <= documents["n_words"].to_numpy()[doc_idx]
            matches = _merge_overlapping_matches(
                np.hstack([matches, candidates[:, within_doc]])
            )
        doc_idx, item_idx, is_exact, start, end = matches
        shard_ids = pa.repeat(rows["shard"][0], len(doc_idx))
        keys = documents["key"].take(doc_idx)
        item_ids = windows.item_ids.take(item_idx)
        columns = [shard_ids, doc_idx, start, end, is_exact, keys, item_ids]
        return pa.table(columns, names=arrow_schema.names).cast(arrow_schema)

    # Words are never empty, so the empty term is a sentinel that selects the document rows.
    terms = pa.table({"wanted": pa.concat_arrays([windows.terms, pa.array([""])])})
    query_terms = broadcast(index.sparkSession.createDataFrame(terms))
    rows = index.join(
        query_terms, coalesce("term", lit("")) == col("wanted"), "left_semi"
    )
    return rows.groupBy("shard").applyInArrow(search_shard, schema)


class Postings:
    """A shard's posting lists for the benchmark terms, as one sorted array of (term, position)."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        posting_lists = rows["positions"].combine_chunks()
        term_ids = pc.index_in(rows["term"], terms).to_numpy().astype(np.int64)
        self.counts = np.zeros(len(terms), np.int64)
        self.counts[term_ids] = posting_lists.value_lengths().to_numpy()
        entries = (
            np.repeat(term_ids << 32, self.counts[term_ids])
            | posting_lists.flatten().to_numpy()
        )
        self.entries = np.append(np.sort(entries), np.iinfo(np.int64).max)
        self.offsets = sizes_to_offsets(self.counts)

    def next_position(self, term_ids: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``start``, or an out-of-range value if none."""
        base = term_ids.astype(np.int64) << 32
        return (
            self.entries[np.searchsorted(self.entries, base + np.maximum(start, 0))]
            - base
        )

    def occurrences(
        self, windows: BenchmarkWindows, max_gap: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (window index, start, end) arrays of all matches, in bounded candidate batches."""
        for batch in iter_bounded_slices(windows.length, CANDIDATE_BATCH_SIZE):
            length = windows.length[batch, None]
            offsets = np.minimum(np.arange(length.max()), length - 1)
            term_ids = windows.words[windows.first[batch, None] + offsets]
            frequency_order = np.argsort(self.counts[term_ids], axis=1)
            offsets, term_ids = (
                np.take_along_axis(a, frequency_order, 1) for a in (offsets, term_ids)
            )
            for sub_batch in iter_bounded_slices(
                self.counts[term_ids[:, 0]], CANDIDATE_BATCH_SIZE
            ):
                window_idx, start = self._intersect(
                    term_ids[sub_batch], offsets[sub_batch], max_gap
                )
                yield self._in_order(
                    windows, window_idx + batch.start + sub_batch.start, start, max_gap
                )

    def _intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, max_gap: int
    ) -> tuple:
        """Intersect posting lists, rarest first, to find candidate starts within ``max_gap``."""
        window_idx, posting_idx = expand_run_indices(self.counts[term_ids[:, 0]])
        rarest_pos = (
            self.entries[self.offsets[term_ids[window_idx, 0]] + posting_idx]
            & 0xFFFFFFFF
        )
        start = rarest_pos - offsets[window_idx, 0]
        for rank in range(1, term_ids.shape[1]):
            expected_pos = start + offsets[window_idx, rank]
            within_gap = (
                self.next_position(term_ids[window_idx, rank], expected_pos - max_gap)
                <= expected_pos + max_gap
            )
            window_idx = window_idx[within_gap]
            start = start[within_gap]
        return window_idx, start

    def _in_order(
        self,
        windows: BenchmarkWindows,
        window_idx: np.ndarray,
        start: np.ndarray,
        max_gap: int,
    ) -> tuple:
        """Verify word order by greedily matching each window from its candidate starts."""
        window_idx = np.repeat(window_idx, max_gap + 1)
        start = (start[:, None] - np.arange(max_gap + 1)).ravel()
        is_start = (
            self.next_position(windows.words[windows.first[window_idx]], start) == start
        )
        window_idx, start, last_pos = (
            window_idx[is_start],
            start[is_start],
            start[is_start],
        )
        for offset in range(1, windows.length[window_idx].max(initial=0)):
            has_next = windows.length[window_idx] > offset
            term_ids = windows.words[windows.first[window_idx[has_next]] + offset]
            last_pos[has_next] = self.next_position(term_ids, last_pos[has_next] + 1)
            within_gap = last_pos - start <= offset + max_gap
            window_idx = window_idx[within_gap]
            start = start[within_gap]
            last_pos = last_pos[within_gap]
        return window_idx, start, last_pos + 1


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that share the same slot, item and exact flag.

    Each column of ``matches`` is one match: (slot, item, exact, start, end).
    """
    if not matches.size:
        return matches
    matches = matches[:, np.lexsort(matches[::-1])]
    group_offset = (
        sizes_to_offsets((matches[:3, 1:] != matches[:3, :-1]).any(axis=0)) << 32
    )
    max_end = np.maximum.accumulate(group_offset + matches[4])
    merge_starts = np.flatnonzero(
        np.append(True, (group_offset + matches[3])[1:] >= max_end[:-1])
    )
    return np.vstack(
        [matches[:4, merge_starts], np.maximum.reduceat(matches[4], merge_starts)]
    )
