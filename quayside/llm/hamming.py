"""Multi-index hashing (Norouzi et al., 2012): any two signatures within a given distance share a bucket.

A signature consists of ``CHUNKS`` 64-bit integers of four 16-bit symbols each. The Hamming distance of two
signatures is the number of mismatched symbols (errors). By the pigeonhole principle, close signatures have
chunks with few errors. Masking each combination of allowed error positions in a chunk produces one key.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tasks import spread
from quayside.operators.joins import aggregate_for_skew_join

CHUNKS = 32
SYMBOLS_PER_CHUNK = 4
SYMBOL_BITS = 16
SYMBOLS = CHUNKS * SYMBOLS_PER_CHUNK

_CHUNK_INDEX_BITS = 8


def max_errors_per_chunk(max_distance: int) -> int:
    """Return an error bound that at least one chunk of any pair within ``max_distance`` must satisfy.

    The bound is at least one, which guarantees several shared keys, so the hottest keys can be skipped.
    """
    max_errors = max(1, max_distance // CHUNKS)
    if max_errors > SYMBOLS_PER_CHUNK - 2:
        raise ValueError(
            f"at a distance of {max_distance}, keys would be too short to tell signatures apart"
        )
    return max_errors


def _build_masks(max_errors: int) -> list[int]:
    """Build one signed 64-bit mask per combination of error positions, clearing the symbols at those positions."""
    masks = []
    for error_positions in combinations(range(SYMBOLS_PER_CHUNK), max_errors):
        symbol_masks = (
            b"\x00\x00" if pos in error_positions else b"\xff\xff"
            for pos in range(SYMBOLS_PER_CHUNK)
        )
        masks.append(int.from_bytes(b"".join(symbol_masks), "little", signed=True))
    return masks


def _keys(signatures_df: DataFrame, max_errors: int) -> DataFrame:
    chunks_df = spread(signatures_df, "doc_id").select(
        "doc_id", F.posexplode("signature").alias("number", "chunk")
    )
    masked_df = chunks_df.withColumn(
        "mask", F.explode(F.lit(_build_masks(max_errors)).cast("array<long>"))
    )
    chunk_hash = F.xxhash64("mask", F.col("chunk").bitwiseAND(F.col("mask")))
    return masked_df.select(
        "doc_id",
        (F.shiftleft(chunk_hash, _CHUNK_INDEX_BITS) + F.col("number")).alias("key"),
    )


def assign_candidate_buckets(signatures_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``key`` and ``doc_id`` rows such that any two signatures within ``max_distance`` share a key.

    ``signatures_df`` must have a unique ``doc_id`` and a ``signature``. The output ``count`` is the number of
    documents with that key, including those pruned from its bucket.

    A close pair only needs its least frequent shared key. A key can fill that role only if matching on it and
    on the document's more frequent keys could bring the distance within the limit; otherwise the document is
    pruned from that bucket. This avoids comparing documents that merely share a span, with no false negatives.
    """
    max_errors = max_errors_per_chunk(max_distance)
    keys_df = _keys(signatures_df.select("doc_id", "signature"), max_errors)
    key_counts_df = aggregate_for_skew_join(keys_df, "key", F.count("*").alias("count"))
    shared_keys_df = keys_df.join(
        key_counts_df.filter(F.col("count") > 1), "key"
    ).repartition("doc_id")

    # A chunk with no shared key has at least max_errors + 1 errors. Each shared-key threshold lowers that bound by one.
    thresholds = [
        comb(SYMBOLS_PER_CHUNK - errors, max_errors - errors)
        for errors in range(max_errors + 1)
    ]
    frequency_order = F.desc("count"), F.desc("key")
    chunk_window = Window.partitionBy(
        "doc_id", F.pmod("key", 1 << _CHUNK_INDEX_BITS)
    ).orderBy(*frequency_order)
    shared_keys_df = shared_keys_df.withColumn(
        "rules_out", F.row_number().over(chunk_window).isin(thresholds)
    )
    errors_ruled_out = F.count_if("rules_out").over(
        Window.partitionBy("doc_id").orderBy(*frequency_order)
    )
    lower_bounds_df = shared_keys_df.withColumn(
        "least_distance", CHUNKS * (max_errors + 1) - errors_ruled_out
    )
    return lower_bounds_df.filter(F.col("least_distance") <= max_distance).select(
        "key", "doc_id", "count"
    )
