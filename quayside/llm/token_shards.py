"""Store a corpus as a single stream of token ids, in grammar-compressed shards with random access.

The output is two Parquet tables, so it uses Spark's commit protocol and works on any supported file system:

``shards``  one row per shard: document ids and lengths, grammar rules with their expansion lengths,
            and the compressed sequence. The rows written by one task form a part.
``parts``   one row per part: its token offset in the stream. Written last, it marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import unflatten_bytes, lengths_to_offsets
from quayside.llm.grammar import Grammar, compress
from quayside.llm.tasks import configure_workers
from quayside.llm.tokens import ID_TYPE, library_encoder, resolve_tokenizer_path
from quayside.operators.joins import join_lookup

SHARD_TOKENS = 1 << 19

_GRAMMAR_ARRAY_FIELDS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule long, "
    "lefts binary, rights binary, lengths binary, sequence binary"
)
_STORED_SHARD_SCHEMA = f"{_SHARD_SCHEMA}, part int, first_doc_id long, last_doc_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are about 1 MB each. Small row groups and pages avoid decompressing hundreds of rows to read one.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split values into byte planes, least significant first, so Parquet can compress the unused high bits."""
    return (
        values.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T.tobytes()
    )


def _from_byte_planes(data: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(ID_TYPE.itemsize, -1)
    return np.column_stack(list(planes)).view(ID_TYPE).ravel()


def _deserialize_grammar(shard: pa.StructScalar) -> Grammar:
    return Grammar(
        shard["first_rule"].as_py(),
        *(_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAY_FIELDS),
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _tokenize_into_shards(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield document ids and token ids per shard. A shard ends with the document that reaches ``shard_tokens``."""
    doc_ids, token_arrays, n_tokens = [], [], 0
    for batch in batches:
        token_ids, offsets = library_encoder(path)(batch["text"], end_id)
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            doc_ids.append(doc_id)
            token_arrays.append(token_ids[start:stop])
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield doc_ids, token_arrays
                doc_ids, token_arrays, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, token_arrays


def _compress_partition(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    start = 0
    for doc_ids, token_arrays in _tokenize_into_shards(batches, **options):
        token_ids = np.concatenate(token_arrays)
        grammar = compress(token_ids)
        shard = {
            "start_in_part": [start],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [[len(tokens) for tokens in token_arrays]],
            "first_rule": [grammar.first_rule],
        }
        yield pa.record_batch(
            shard
            | {
                name: [_to_byte_planes(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAY_FIELDS
            }
        )
        start += len(token_ids)


def write_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order to a new ``folder``.

    Texts are range-partitioned by id in a single shuffle, and each task holds one shard at a time.
    Documents are never split, so a very long one produces an oversized shard. A null or empty text
    encodes to just ``end_id``. All rows are written: duplicate ids are ordered by text hash, and null
    ids sort last. Other columns are ignored, and empty input produces a readable, empty dataset.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "path": resolve_tokenizer_path(tokenizer_path),
        "end_id": end_id,
        "shard_tokens": shard_tokens,
    }
    shards = texts.mapInArrow(
        partial(_compress_partition, **options), _SHARD_SCHEMA
    ).withColumns(
        {
            "part": F.spark_partition_id(),
            "first_doc_id": F.array_min("doc_ids"),
            "last_doc_id": F.array_max("doc_ids"),
        }
    )
    shards.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{folder}/shards")

    # The unpartitioned window is safe here: it processes only one row per write task.
    stored_shards = spark.read.schema(_STORED_SHARD_SCHEMA).parquet(f"{folder}/shards")
    part_sizes = stored_shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored shards with ``start``, each shard's global offset in the token stream."""
    parts = spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")
    shards = join_lookup(
        spark.read.schema(_STORED_SHARD_SCHEMA).parquet(f"{folder}/shards"),
        parts,
        "part",
        check_unique=False,
    )
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _decompress_documents(
    batches: Iterator[pa.RecordBatch], wanted: list[int] | None
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        grammar, doc_ids, lengths = (
            _deserialize_grammar(shard),
            shard["doc_ids"].values,
            shard["doc_tokens"].values,
        )
        offsets = lengths_to_offsets(lengths.to_numpy())
        if wanted is None:
            doc_ranges = [(0, len(doc_ids))]
        else:
            doc_ranges = [
                (row, row + 1)
                for row in np.flatnonzero(
                    pc.is_in(doc_ids, pa.array(wanted, pa.int64()))
                )
            ]
        for start, stop in doc_ranges:
            token_ids = grammar.read(offsets[start], offsets[stop])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["start"].as_py() + offsets[start:stop],
                    "n_tokens": lengths[start:stop],
                    "ids": unflatten_bytes(
                        token_ids, offsets[start : stop + 1] - offsets[start]
                    ),
                }
            )


def read_documents(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, stream offset ``start``, ``n_tokens`` and binary ``ids`` for all documents or a few ``doc_ids``."""
    configure_workers(spark)
    shards = list_shards(spark, folder)
    requested_ids = None
    if doc_ids is not None:
        requested_ids = sorted(doc_ids)
        in_range = (F.col("last_doc_id") >= min(requested_ids, default=0)) & (
            F.col("first_doc_id") <= max(requested_ids, default=0)
        )
        shards = shards.filter(
            in_range
            & F.arrays_overlap("doc_ids", F.lit(requested_ids).cast("array<long>"))
        )
    return shards.mapInArrow(
        partial(_decompress_documents, wanted=requested_ids), _DOCUMENT_SCHEMA
    )


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and binary ``ids`` per overlapping shard."""

    def decompress_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            shard_start = shard["start"].as_py()
            n_tokens = shard["n_tokens"].as_py()
            token_ids = _deserialize_grammar(shard).read(
                max(start - shard_start, 0), min(stop - shard_start, n_tokens)
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [token_ids.tobytes()]}
            )

    configure_workers(spark)
    overlaps_span = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    return (
        list_shards(spark, folder)
        .filter(overlaps_span)
        .mapInArrow(decompress_span, "start long, ids binary")
    )
