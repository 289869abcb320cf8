"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.session import make_unique_path, setting
from quayside.sources import files

INPUT_SCHEMAS = {
    "import_records": schemas.IMPORT_RECORDS,
    "import_revisions": schemas.IMPORT_REVISIONS,
    "deliveries": schemas.DELIVERIES,
    "delivery_lines": schemas.DELIVERY_LINES,
    "ncm_codes": schemas.NCM_CODES,
    "ncm_snapshots": schemas.NCM_SNAPSHOTS,
    "ncm_successions": schemas.NCM_SUCCESSIONS,
    "run_requests": schemas.RUN_REQUESTS,
    "roster_responses": schemas.ROSTER_RESPONSES,
}

# Maximum files per streaming micro-batch, which also limits how much is reprocessed after a failure.
FILES_PER_BATCH = 2_000

# By default, a file stream silently skips new files with a timestamp over a week older than the latest it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Maximum documents per scan. The driver keeps an entry in memory for every file in a scan.
FILES_PER_SCAN = 100_000

# With the default file open cost of 4 MB, Spark would launch a task for every 32 small documents.
_DOCUMENT_OPEN_COST = "32k"
_COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)$"
)


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream. The braces turn the path into a glob, which can also match a single file."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    reader = reader.options(maxFilesPerTrigger=files_per_batch, **FILE_STREAM_OPTIONS)
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))


def scan_nomenclature(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines nomenclature file as a single snapshot with a null ``fetched_at``."""
    return spark.read.text(path).selectExpr(
        "CAST(NULL AS TIMESTAMP) AS fetched_at", "value AS payload"
    )


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read one row per file. The text reader is much slower to open files, so use it only if some are compressed."""
    files_df = spark.read.format("binaryFile").load(paths)
    body = F.col("content").cast("string")
    if not files_df.filter(
        F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    ).isEmpty():
        files_df = spark.read.text(paths, wholetext=True)
        body = F.col("value")
    return files_df.select(
        F.col("_metadata.file_path").alias("path"), body.alias("body")
    )


def scan_json_documents(
    spark: SparkSession, paths: str | list[str], files_per_scan: int = FILES_PER_SCAN
) -> DataFrame:
    """Read JSON documents, one per file, as ``path`` and unparsed ``body``.

    Files are loaded eagerly, in batches, into a staging table in the shared directory, so each is opened only once.
    """
    patterns = [paths] if isinstance(paths, str) else paths
    staging_path = make_unique_path(spark, "documents")
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.files.openCostInBytes", _DOCUMENT_OPEN_COST),
        # By default, Spark runs one listing task per path, and the driver caches the listings of completed batches.
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
        setting(spark, "spark.sql.hive.filesourcePartitionFileCacheSize", "0"),
    ):
        for batch in files.glob_in_batches(spark, patterns, files_per_scan):
            _read_whole_files(spark, batch).write.mode("append").parquet(
                staging_path, compression="zstd"
            )
    return spark.read.schema("path string, body string").parquet(staging_path)
