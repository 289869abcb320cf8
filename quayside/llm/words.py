"""Split texts into words, either as a Spark column or as flat arrays within a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.arrays import as_list, offsets_to_parent_indices, mix64

WHITE_SPACE = r"\x20\x09-\x0D"

# Multipliers must be odd to be invertible modulo 2^64. Each gives an independent hash.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]"), "")


class WordBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``distinct[codes[i]]``, and text ``t`` spans the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    Values that depend only on the word itself are computed once over ``distinct`` and indexed by ``codes``.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Splitting produces empty strings for leading and trailing whitespace.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = np.delete(codes, empty_indices)
        self.offsets: np.ndarray = offsets - np.searchsorted(empty_indices, offsets)

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.offsets[self.owners]

    @cached_property
    def _distinct_hashes(self) -> np.ndarray:
        word_bytes = as_list(self.distinct.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def begins_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words within their text."""
        return self.positions + width <= self.counts[self.owners]

    def hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, variant: int = 0
    ) -> np.ndarray:
        """Return 64-bit rolling hashes of the n-grams at ``starts``. Prefix sums make the cost independent of width."""
        multiplier = _HASH_MULTIPLIERS[variant]
        weights = np.cumprod(np.full(len(self), multiplier, np.uint64))
        inverse_weights = np.cumprod(
            np.full(len(self), pow(multiplier, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            mix64(self._distinct_hashes + np.uint64(variant))[self.codes] * weights,
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_weights[starts]
        )
