"""Pack documents into training sequences, splitting only those that are longer than a sequence.

Spark builds a histogram of chunk sizes, ``recipes`` plans packing strategies from it, and each chunk
is then assigned to a sequence by its rank among chunks of the same size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    unflatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from quayside.llm.recipes import PackingStrategy, plan_packing_strategies
from quayside.llm.tasks import map_batches
from quayside.llm.tokens import ID_TYPE, library_encoder, resolve_tokenizer_path
from quayside.session import store

WINDOW = 4096

# Lengths are rounded up into this many size buckets, which pads each chunk by half a bucket width on average.
# Doubling the bucket count halves that padding, but makes planning ten times slower.
NUM_SIZE_BUCKETS = 256

# Salt the ranking window to avoid skew, since most chunks may have the same size.
_NUM_SALT_BUCKETS = 1024

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of at most ``window`` tokens.

    A chunk has ``doc_id``, its ``start`` in the document, its ``length``, the document's ``doc_tokens``
    and its binary ``ids``. A null or empty text yields only ``end_id``. Every row is treated as a document,
    even if it is a duplicate or has a null ``doc_id``. Other columns are ignored.
    """
    path = resolve_tokenizer_path(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = library_encoder(path)(batch["text"], end_id)
        doc_tokens = np.diff(offsets)
        first_chunks = lengths_to_offsets(-(-doc_tokens // window))
        doc_indices = offsets_to_parent_indices(first_chunks)
        starts = (np.arange(len(doc_indices)) - first_chunks[doc_indices]) * window
        boundaries = np.append(offsets[doc_indices] + starts, len(token_ids))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(boundaries),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": unflatten_bytes(token_ids, boundaries),
        }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), chunk_batch, _CHUNK_SCHEMA
    )


def _build_slot_table(strategies: list[PackingStrategy]) -> pa.Table:
    """Build a lookup table of the chunk rank range assigned to each strategy and size. It has a few rows per size."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for chunk_counts, n_sequences in strategies:
        for size, repeats in chunk_counts.items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + repeats * n_sequences,
                    repeats,
                    first_sequence,
                )
            )
            next_rank[size] += repeats * n_sequences
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _rank_within_size(chunks: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64(F.coalesce("doc_id", "piece"), "start"), _NUM_SALT_BUCKETS)
    salted = chunks.withColumn("stripe", salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("stripe")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("size", "stripe")
        .count()
        .select("size", "stripe", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("size", "stripe").orderBy("doc_id", "start", "piece")
    )
    return salted.join(salt_offsets, ["size", "stripe"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = WINDOW, n_buckets: int = NUM_SIZE_BUCKETS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both starting at 0 with no gaps.

    ``chunks`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Its other columns are
    materialized once and joined to the final layout, and any existing ``sequence_id`` or ``offset`` is replaced.
    Chunks of equal size are distributed by a hash of ``doc_id`` and ``start``, so a rerun gives the same sequences.
    """
    spark = chunks.sparkSession
    stored = store(
        chunks.select(
            F.monotonically_increasing_id().alias("piece"), F.struct("*").alias("row")
        ),
        "pieces",
    )
    bucket_width = -(-window // n_buckets)
    capacity = window // bucket_width
    length = F.col("row.length")
    size = F.when(
        length.between(1, window),
        F.least(F.ceil(length / bucket_width), F.lit(capacity)),
    )
    bucketed = stored.select(
        "piece", "row.doc_id", "row.start", "row.length", size.alias("size")
    )

    counts = dict(bucketed.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {window}")
    strategies = plan_packing_strategies(
        np.array([counts.get(size, 0) for size in range(capacity + 1)])
    )

    rank = F.col("rank")
    layout = (
        _rank_within_size(bucketed)
        .join(F.broadcast(spark.createDataFrame(_build_slot_table(strategies))), "size")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    )
    layout = layout.select(
        "piece", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    assigned_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        stored.join(layout, "piece").select(assigned_row.alias("row")).select("row.*")
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = WINDOW,
    n_buckets: int = NUM_SIZE_BUCKETS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign the chunks to sequences. Empty input yields no chunks."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, end_id, window, tokenizer_path), window, n_buckets
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence, with binary ``ids`` padded to ``window`` tokens.

    Each row also lists its chunks' ``doc_ids`` and ``lengths`` for masking.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        window * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            padded.alias("ids"),
        )
    )
