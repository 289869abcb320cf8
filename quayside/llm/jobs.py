"""Jobs that run each operator on a directory of input tables. Large outputs are reported as checksums.

``documents``   ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``      ``doc_id``, ``toxic`` (0 or 1), for a subset of the documents
``pages``       ``page_id``, ``url``, ``html``
``embeddings``  ``vec_id``, ``embedding``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    html_text,
    licenses,
    neighbours,
    packing,
    quality,
    repeats,
    token_shards,
    toxicity,
)
from quayside.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from quayside.llm.words import WHITE_SPACE
from quayside.session import make_unique_path
from quayside.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity(
    docs: DataFrame, data_dir: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out a fifth of the ids for evaluation."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels_df.filter(~_is_held_out()), max_examples)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, comma-separated, and their most restrictive category."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, max_examples: int = toxicity.MAX_EXAMPLES
) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored_df = train_toxicity(docs, data_dir, max_examples).score(docs)
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token shards, then read them back to report each one's offset and checksum."""
    folder = folder or make_unique_path(spark, "token-shards")
    token_shards.write_shards(
        read_table(spark, data_dir, "documents"), folder, end_id, tokenizer_path
    )
    stored_df = token_shards.read_documents(spark, folder)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    fence: float = quality.IQR_MULTIPLIER,
    min_peers: int = quality.MIN_PEERS,
) -> DataFrame:
    """Return each document's counts, whether it passes the quality checks for its language and source, and why not."""
    return quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), fence, min_peers
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = packing.WINDOW,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), end_id, window, tokenizer_path
    )
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(checksums_df, window)


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    quantized_vector = neighbours.quantize(F.col("embedding"), scale)
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized_vector.alias("vector")
    )
    queries_df = vectors_df.filter(
        F.col("vec_id") % query_every == 0
    ).withColumnRenamed("vec_id", "query_id")
    return neighbours.find_top_matches(queries_df, vectors_df, k)


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    similarity: float = 0.85,
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, similarity),
    )


def tokenizer_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_path,
    )
    return bpe.decode(encoded_df, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 13
) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated_df = repeats.find_repeated_spans(
        read_table(spark, data_dir, "documents"), window
    )
    # Skip single spaces: they are by far the most common whitespace and are already normalized.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )
