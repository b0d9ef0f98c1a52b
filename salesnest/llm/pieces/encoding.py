"""Encode a corpus into sampled segmentations, and decode piece ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    regexp_replace,
    xxhash64,
)

from salesnest.functions.names import quoted
from salesnest.llm.batches import (
    with_arrow_columns,
    sizes_to_offsets,
    expand_run_indices,
)
from salesnest.llm.pieces.lattice import Lattice, splitmix64, split_words
from salesnest.llm.pieces.search import SegmentationSearch
from salesnest.llm.pieces.vocabulary import Vocabulary

NUM_SAMPLES = 3
SEGMENTATIONS_SCHEMA = """
    segmentations array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>,
    round_trip boolean"""


def sample_segmentations(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    num_samples: int = NUM_SAMPLES,
    alpha: float = 1.0,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``num_samples`` distinct ``segmentations`` per full text, sampled without replacement.

    A lower ``alpha`` flattens the distribution. ``log_inclusion`` is the log inclusion probability,
    conditional on the highest perturbed score outside the sample; weighting by probability divided
    by inclusion probability gives unbiased estimates. ``round_trip`` is true if every sample
    decodes to the input text. No normalisation is applied apart from the standard leading space.

    Sampling is deterministic given ``seed``, the key and the text, so task retries and duplicate
    rows produce identical results. Null is a valid key. If a text has fewer segmentations than
    requested, all are returned; null or empty text has a single one with no ids. Gumbel noise
    breaks ties. Empty input yields empty output, and existing ``segmentations`` and ``round_trip``
    columns are overwritten.
    """
    if num_samples < 1:
        raise ValueError("At least one sample is needed.")

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _encode(
            texts, seeds.to_numpy().view(np.uint64), vocabulary, num_samples, alpha
        )

    row_seed = xxhash64(lit(str(seed)), quoted(key_col).cast("string"))
    return with_arrow_columns(
        docs_df, text_col, encode_batch, SEGMENTATIONS_SCHEMA, row_seed
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces are dropped, null or unknown ids decode to " ⁇ ", and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = vocabulary.spell(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        return pc.if_else(id_lists.is_valid(), decoded, None).cast(pa.binary())

    decoded = arrow_udf(decode_batch, "binary")(ids.cast("array<bigint>"))
    return regexp_replace(make_valid_utf8(decoded.cast("string")), r"\A ", "")


def _encode(
    texts: pa.Array,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    num_samples: int,
    alpha: float,
) -> pa.Array:
    texts = texts.cast(pa.binary())
    prefixed_texts = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
    )
    words, text_offsets = split_words(prefixed_texts, vocabulary)
    lattice = Lattice(words.dictionary, vocabulary, alpha)
    text_indices, word_positions = expand_run_indices(np.diff(text_offsets))
    word_ids = words.indices.to_numpy()
    word_seeds = splitmix64(seeds[text_indices], word_positions)
    walks = [
        lattice.walk(word_ids, splitmix64(word_seeds, draw))
        for draw in range(num_samples)
    ]
    samples_by_text = [
        SegmentationSearch(lattice, seed).sample(
            [(path, word_offsets[start : end + 1]) for path, word_offsets in walks]
        )
        for seed, start, end in zip(seeds.tolist(), text_offsets, text_offsets[1:])
    ]
    paths, *scores = zip(*(sample for samples in samples_by_text for sample in samples))
    ids = lattice.piece.take(np.concatenate(paths))
    id_offsets = sizes_to_offsets([*map(len, paths)])
    sample_counts = np.array([*map(len, samples_by_text)])
    records = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(id_offsets, ids), *map(np.array, scores)],
        ["ids", "log_probability", "log_inclusion"],
    )
    matches_input = pc.equal(
        vocabulary.spell(ids, id_offsets),
        prefixed_texts.take(expand_run_indices(sample_counts)[0]),
    )
    sample_offsets = sizes_to_offsets(sample_counts)
    round_trip = np.logical_and.reduceat(
        matches_input.to_numpy(zero_copy_only=False), sample_offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(sample_offsets, records), round_trip],
        ["segmentations", "round_trip"],
    )
