"""Tests that compare encoding with the tokenizers library's output on full texts."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import bpe, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    tokenizer_path,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*"aAsSt'.,!< \n\t\u00a0\u0301İΣßé1²_|>", "'ll", "<|endoftext|>", "The"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoders_match_reference_on_arbitrary_text(name):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoders = tokens.library_encoder(tokenizer_path(name)), bpe.batch_encoder(
        tokenizer_path(name)
    )

    @given(st.lists(TEXTS, max_size=8))
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [2]
            for text in texts
        ]
        for encoder in encoders:
            ids, offsets = encoder(pa.array(texts, pa.string()), end_id=2)
            assert [
                ids[start:stop].tolist() for start, stop in pairwise(offsets)
            ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoders_match_reference_on_first_4096_code_points(name):
    texts = [
        f"A{chr(code_point)}\u0323b. {chr(code_point)}!" for code_point in range(0x1000)
    ]
    expected = [token for ids in get_reference_token_ids(texts, name) for token in ids]
    for make_encoder in (tokens.library_encoder, bpe.batch_encoder):
        assert (
            make_encoder(tokenizer_path(name))(pa.array(texts))[0].tolist() == expected
        )


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10)
    for seed in range(3):
        ids, _ = tokens.library_encoder(tokenizer_path())(
            pa.array([generate_text(seed, 50)])
        )
        assert [ids.tolist()] == get_reference_token_ids([generate_text(seed, 50)])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_handles_edge_case_long_and_duplicate_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "twice", "twice"]
    docs = documents(spark, [(None, text) for text in texts])
    path = tokenizer_path(name)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()

    reference_tokenizer = Tokenizer.from_file(path)
    assert len(rows) == len(texts) and list(rows[0].asDict()) == docs.columns
    assert [row.ids for row in rows] == get_reference_token_ids(
        [row.text for row in rows], name
    )
    assert [row.decoded for row in rows] == [
        reference_tokenizer.decode(row.ids, skip_special_tokens=False) for row in rows
    ]


def test_decode_skips_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, -5, 10**6, 1],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df).collect()] == ["", '! "']


def test_round_trip_handles_empty_input(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_unsupported_tokenizer_pipeline(spark, tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))
