"""Apply vectorized functions to text columns in Arrow slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from salesnest.llm.columns import text_or_empty, with_struct_fields

SLICE_BYTES = 2 << 20


def with_arrow_columns(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` to ``df`` using an Arrow UDF, without a shuffle.

    ``batch_fn`` receives about ``slice_bytes`` of whole texts and the same rows of ``extra_cols``
    as Arrow arrays. It returns one record per row, as a struct array or a list of tuples.
    """
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in iter_text_slices(inputs[0], slice_bytes):
                yield pa.array(
                    batch_fn(*(column[row_slice] for column in inputs)), arrow_type
                )

    # Mark as nondeterministic so that a filter on an output column does not run the UDF twice.
    batch_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return with_struct_fields(
        df, batch_udf(struct(to_valid_utf8(text_col), *extra_cols))
    )


def to_valid_utf8(col_name: str) -> Column:
    """Return the column as a string Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(col_name))


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts of about ``slice_bytes``. A longer text gets its own slice."""
    return iter_bounded_slices(np.diff(to_byte_buffers(texts)[1]), slice_bytes)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the n + 1 offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each start offset, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]
