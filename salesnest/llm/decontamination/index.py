"""A positional inverted index, partitioned by document and stored as one Parquet table.

A shard holds a few megabytes of whole documents, with word positions numbered across the shard. The
table has one row per shard and ``term`` with its ``positions``, and one row per ``document``. This
splits a frequent term into many short posting lists, and the index is built without a shuffle.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from salesnest.functions.names import quoted
from salesnest.llm.batches import (
    from_byte_buffers,
    sizes_to_offsets,
    to_byte_buffers,
    iter_text_slices,
    to_valid_utf8,
)
from salesnest.plans.lineage import new_scratch_path

SHARD_BYTES = 8 << 20
# Maps each byte to lowercase, or to 0 if it is a word separator (non-alphanumeric ASCII).
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)


def build_index(
    docs: DataFrame,
    path: str | None = None,
    key: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index every word of every row, write the table to ``path`` and return it.

    The default location is the shared checkpoint directory. Use ``spark.read.parquet(path)`` to
    reuse the index for other benchmarks. Every row is a document, even with a null or duplicate
    key, and null text has no words.
    """
    keyed_docs = docs.select(
        quoted(key).alias("key"), to_valid_utf8(text_col).alias("text")
    )
    document_type = DataType.fromDDL("slot int, first int, n_words int")
    document_type.add("key", keyed_docs.schema["key"].dataType)
    schema = DataType.fromDDL("shard bigint, term string, positions array<int>")
    arrow_schema = to_arrow_schema(schema.add("document", document_type))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], shard_bytes):
                yield from _build_shard(next(shard_ids), batch[row_slice], arrow_schema)

    path = path or new_scratch_path(docs.sparkSession, "postings")
    # Parquet v2 delta-encodes the ascending positions.
    write_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    }
    keyed_docs.mapInArrow(build_shards, schema).write.options(**write_options).parquet(
        path
    )
    return docs.sparkSession.read.schema(schema).parquet(path)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of words and the n + 1 offsets that delimit the texts."""
    data, offsets = to_byte_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = normalized != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    is_word_start = is_word_byte & ~continues_word[:-1]
    word_bytes = normalized[is_word_byte]
    words = from_byte_buffers(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words.view(pa.large_string()), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def _build_shard(
    shard_id: int, docs: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    words, doc_offsets = split_words(docs["text"])
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    sorted_postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    positions = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(term_ids)), sorted_postings.astype(np.int32)
    )
    documents = pa.StructArray.from_arrays(
        [np.arange(len(docs)), doc_offsets[:-1], np.diff(doc_offsets), docs["key"]],
        ["slot", "first", "n_words", "key"],
    )
    yield _rows(shard_id, len(docs), schema, document=documents)
    yield _rows(
        shard_id, len(positions), schema, term=encoded.dictionary, positions=positions
    )


def _rows(
    shard_id: int, num_rows: int, schema: pa.Schema, **columns: pa.Array
) -> pa.RecordBatch:
    columns["shard"] = pa.repeat(shard_id, num_rows)
    arrays = [
        columns.get(field.name, pa.nulls(num_rows)).cast(field.type) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
