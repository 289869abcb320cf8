"""Lossless round-trip tests for grammar compression and token shard files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quayside.llm import grammar, token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    unpack,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 20, 100) for seed in range(60)),
    generate_text(0, 30_000),
]
EXPECTED = [[*ids, 1] for ids in get_reference_token_ids(TEXTS)]
TOKEN_STREAM = [token for ids in EXPECTED for token in ids]


@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=300), st.data())
@settings(deadline=None, database=None)
def test_compression_round_trips_any_slice(ids, data):
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        grammar.compress(np.array(ids, np.uint32)).read(start, stop).tolist()
        == ids[start:stop]
    )


def test_compression_builds_nested_rules():
    compressed = grammar.compress(np.tile(np.arange(50), 200))
    assert len(compressed.sequence) + 2 * len(compressed.lefts) < 200
    assert compressed.lengths.max() > 50


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    docs_df = documents(
        spark, [(3 * index - 10, text) for index, text in enumerate(TEXTS)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    token_shards.write_shards(docs_df, path, end_id=1, shard_tokens=1000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_documents_are_contiguous_across_shards_and_partitions(spark, folder):
    rows = token_shards.read_documents(spark, folder).orderBy("doc_id").collect()
    assert [unpack(row.ids) for row in rows] == EXPECTED
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, EXPECTED))
    ).tolist()
    shards_df = token_shards.list_shards(spark, folder)
    assert shards_df.count() > shards_df.select("part").distinct().count() > 1


def test_reads_selected_documents_and_spans(spark, folder):
    selected_rows = (
        token_shards.read_documents(spark, folder, doc_ids=[50, 110, 111])
        .orderBy("doc_id")
        .collect()
    )
    assert [unpack(row.ids) for row in selected_rows] == [EXPECTED[20], EXPECTED[40]]
    chunks = (
        token_shards.read_span(spark, folder, 3001, 7777).orderBy("start").collect()
    )
    assert unpack(b"".join(row.ids for row in chunks)) == TOKEN_STREAM[3001:7777]


def test_write_raises_if_output_already_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        token_shards.write_shards(documents(spark, []), folder, end_id=1)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(None, "a"), (7, "b"), (7, "b")], [(7, 0), (7, 2), (None, 4)])],
)
def test_handles_empty_input_duplicate_rows_and_null_ids(
    spark, tmp_path, rows, expected
):
    token_shards.write_shards(documents(spark, rows), str(tmp_path), end_id=1)
    stored_rows = (
        token_shards.read_documents(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [(row.doc_id, row.start) for row in stored_rows] == expected
