"""From raw documents to packed training sequences, with the operators of ``quayside.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables. All but
the last return the columns that they were given, extra ones included. No documents in gives none out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import jobs, near_duplicates, packing, quality, repeats
from quayside.session import store

END_ID = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop toxic documents. Null and empty texts are scored too."""
    return jobs.train_toxicity(docs, sf_dir).drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, similarity=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and drop documents left empty."""
    deduped_df = repeats.remove_repeated_spans(docs, window=50)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its binary ``ids``, their checksum and its position in a sequence."""
    return packing.pack_documents(docs, END_ID).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
