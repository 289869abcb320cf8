"""Tests for the jobs on generated tables, checked against reference SQL or the tokenizers library."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quayside.llm import jobs
from tests.compare import collect_sorted_rows, get_reference_sql
from tests.llm.corpus import get_reference_token_ids, tokenizer_path


@pytest.fixture(scope="module")
def ids_by_document(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(
            table["doc_id"].to_pylist(),
            get_reference_token_ids(table["text"].to_pylist()),
            strict=True,
        )
    )


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", [jobs.nearest_embeddings, jobs.near_duplicate_groups, jobs.repeated_passages]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
        )
    result_df = job(spark, medium_dir)
    expected = conn.sql(get_reference_sql(job))
    assert result_df.columns == expected.columns and collect_sorted_rows(
        result_df
    ) == sorted(expected.fetchall())


def test_stored_tokens(spark, small_dir, ids_by_document):
    expected, start = [], 0
    for doc_id, ids in ids_by_document.items():
        expected.append((doc_id, start, len(ids) + 1, crc32([*ids, 1])))
        start += len(ids) + 1
    assert collect_sorted_rows(jobs.stored_tokens(spark, small_dir)) == expected


def test_packed_pieces(spark, small_dir, ids_by_document):
    chunks = jobs.packed_pieces(spark, small_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(ids) + 1 for ids in ids_by_document.values()
    )
    for chunk in chunks:
        ids = [*ids_by_document[chunk.doc_id], 2]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            crc32(ids[chunk.start : chunk.start + chunk.length]),
            len(ids),
        )
        assert chunk.offset + chunk.length <= 4096


def test_tokenizer_round_trip(spark, small_dir, ids_by_document):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference_tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in ids_by_document.items()
    ]
    assert collect_sorted_rows(jobs.tokenizer_round_trip(spark, small_dir)) == expected


def test_quality_verdicts_match_labels(spark, medium_dir):
    verdicts_df = jobs.quality_verdicts(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    base_passed = verdicts_df.where("NOT base_failed").toPandas()
    assert (
        base_passed.kept[base_passed.quality == 1].mean() > 0.99
        and base_passed.kept[base_passed.quality == 0].mean() < 0.05
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.document_licenses, "documents"), (jobs.page_texts, "pages")],
)
def test_job_preserves_row_count(spark, small_dir, job, table):
    assert (
        len(job(spark, small_dir).collect())
        == jobs.read_table(spark, small_dir, table).count()
    )
