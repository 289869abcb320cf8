"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

from functools import partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from quayside.llm.arrays import lengths_to_offsets, mix64
from quayside.llm.hamming import CHUNKS, SYMBOL_BITS, SYMBOLS
from quayside.llm.tasks import batch_column
from quayside.llm.words import WordBatch

SYMBOL_TYPE = np.dtype(f"<u{SYMBOL_BITS // 8}")

# Multiplying by an odd number permutes the 32-bit hashes.
_PERMUTATIONS = mix64(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | 1


def max_distance(similarity: float, false_negative_rate: float) -> int:
    """Return the Hamming distance that a pair at ``similarity`` exceeds with probability <= ``false_negative_rate``."""
    pmf = (
        comb(SYMBOLS, n) * (1 - similarity) ** n * similarity ** (SYMBOLS - n)
        for n in range(SYMBOLS)
    )
    return sum(1 - cdf > false_negative_rate for cdf in accumulate(pmf))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets into it.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle
    of all its words, and a text with no words yields none.
    """
    words = WordBatch(pc.ascii_lower(texts.cast(pa.string())))
    starts = np.flatnonzero(words.begins_window(shingle_words) | (words.positions == 0))
    doc_indices = words.owners[starts]
    hashes = words.hashes(starts, np.minimum(words.counts, shingle_words)[doc_indices])
    for start, stop in pairwise(np.searchsorted(starts, words.offsets).tolist()):
        hashes[start:stop].sort()
    distinct_mask = np.ones(len(hashes), bool)
    distinct_mask[1:] = (hashes[1:] != hashes[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return hashes[distinct_mask], lengths_to_offsets(
        np.bincount(doc_indices[distinct_mask], minlength=len(texts))
    )


def shingle_hashes(text: Column | str, shingle_words: int) -> Column:
    """Return the hashes from ``compute_shingle_sets`` as an array column."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, shingle_words)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    return batch_column(hash_batch, "array<long>", text)


def _compute_signatures(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, shingle_words)
    shingle_counts = np.diff(offsets)
    hashes32 = hashes.astype(np.uint32)
    nonempty_rows = np.flatnonzero(shingle_counts)
    symbols = np.zeros((len(texts), SYMBOLS), SYMBOL_TYPE)
    permuted = np.empty_like(hashes32)
    for index, multiplier in enumerate(_PERMUTATIONS):
        np.multiply(hashes32, multiplier, out=permuted)
        symbols[nonempty_rows, index] = np.minimum.reduceat(
            permuted, offsets[nonempty_rows]
        ).astype(SYMBOL_TYPE)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    chunks = symbols.view(np.int64).ravel()
    signatures = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * CHUNKS, chunks
    )
    columns = [shingle_counts, pa.array(digests, pa.binary()), signatures]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def sketch(text: Column | str, shingle_words: int) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and its MinHash ``signature``."""
    schema = "n_shingles long, digest binary, signature array<long>"
    return batch_column(
        partial(_compute_signatures, shingle_words=shingle_words), schema, text
    )
