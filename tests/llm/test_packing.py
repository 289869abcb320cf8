"""Tests for sequence packing: the plan is valid and every token is packed exactly once."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import packing, recipes
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    unpack,
)


@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_packing_strategies_cover_histogram_exactly(counts):
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for chunk_lengths, num_sequences in recipes.plan_packing_strategies(
        np.array([0, *counts])
    ):
        assert 0 < sum(chunk_lengths.elements()) <= len(counts)
        np.add.at(packed_counts, list(chunk_lengths.elements()), num_sequences)
    assert packed_counts.tolist() == [0, *counts]


def test_fit_counts_satisfies_optimality_conditions():
    sizes, multiplicities = recipes.enumerate_full_combinations(24)
    matrix = np.array(
        [
            np.bincount(*combination, 25)
            for combination in zip(sizes, multiplicities, strict=True)
        ]
    )
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 24)).astype(
        float
    )
    selected_indices, counts = recipes.fit_counts(sizes, multiplicities, histogram)

    negative_gradient = matrix @ (histogram - counts @ matrix[selected_indices])
    assert (
        len(np.unique(matrix, axis=0)) == len(matrix)
        and (matrix @ np.arange(25) == 24).all()
    )
    assert (
        (counts >= 0).all()
        and negative_gradient.max() < 0.1
        and np.abs(negative_gradient[selected_indices]).max() < 1e-6
    )


def test_plan_is_optimal_where_greedy_packing_is_not():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert recipes.plan_packing_strategies(histogram) == [({4: 1, 3: 2}, 100)]


@pytest.mark.parametrize("window", [512, 1000])
def test_packs_every_token_once_with_little_padding(spark, window):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, rng.randint(1, 250)) for seed in range(400)),
    ]
    packed_df = packing.pack_documents(
        documents(spark, enumerate(texts)), end_id=2, window=window
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 9, window).collect()
    }

    restored_ids = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        assert chunk.start == len(restored_ids[chunk.doc_id])
        restored_ids[chunk.doc_id] += unpack(sequences[chunk.sequence_id].ids)[
            chunk.offset : chunk.offset + chunk.length
        ]
    assert [restored_ids[doc_id] for doc_id in range(len(texts))] == [
        [*ids, 2] for ids in get_reference_token_ids(texts)
    ]
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        assert unpack(row.ids)[sum(row.lengths) :] == [9] * (window - sum(row.lengths))
    assert sum(map(len, restored_ids.values())) > 0.985 * window * len(sequences)


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = packing.pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, "a")]), end_id=2
    )
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "length") == [
        (0, 0, 2),
        (0, 2, 2),
        (0, 4, 2),
    ]


def test_empty_input(spark):
    assert packing.pack_documents(documents(spark, []), end_id=2).collect() == []


def test_chunk_longer_than_window_raises(spark):
    with pytest.raises(ValueError, match="no length"):
        packing.assign_chunks_to_sequences(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            window=8,
        )
