"""64-bit SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from salesnest.llm.batches import with_arrow_columns

SHINGLE_WORDS = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 60_000


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column holding the bitwise majority of the text's shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts, and tied bits resolve to 0. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[tuple[int]]:
        return [
            (_compute_simhash(raw, shingle_words),)
            for raw in texts.cast("binary").to_pylist()
        ]

    return with_arrow_columns(docs, text, fingerprint_batch, "fingerprint bigint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
