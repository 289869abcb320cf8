"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import hamming, minhash, near_duplicates
from quayside.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import with_row_counter, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_by_brute_force(texts, shingle_size, threshold_percent):
    word_lists = [split_words((text or "").translate(LOWER_CASE)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    groups = list(range(len(shingle_sets)))
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups_to_merge = {groups[left], groups[right]}
            groups = [
                min(groups_to_merge) if group in groups_to_merge else group
                for group in groups
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 85, 3000), (5, 80, 200_000)]
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, width, percent, block_shingles
):
    rng = random.Random(percent)
    chain = [generate_text(1, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(generate_text(2, 120), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    borderline_pairs = [
        apply_random_edits(generate_text(seed, 150), num_edits, rng)
        for seed in range(10, 50)
        for num_edits in (0, rng.randint(3, 5))
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        generate_text(3, 30_000),
        generate_text(3, 29_000),
        *[generate_text(4, 60)] * 40,
    ]
    texts = chain + cluster + borderline_pairs + edge_cases
    rng.shuffle(texts)

    config = SimilarityConfig(width, percent / 100, block_shingles=block_shingles)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), config)
    assert collect_sorted_rows(result_df) == groups_by_brute_force(
        texts, width, percent
    )


def test_scales_linearly_on_edited_copies_and_templated_pages(spark, monkeypatch):
    rng = random.Random(0)
    row_counter = spark.sparkContext.accumulator(0)
    original_link_tiles = near_duplicates._link_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_link_tiles",
        lambda df, *args: original_link_tiles(with_row_counter(df, row_counter), *args),
    )
    texts = [
        *(apply_random_edits(generate_text(1, 130), 3, rng) for _ in range(400)),
        generate_text(1, 130),
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(seed, 25)}" for seed in range(10, 410)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(3, 0.85, block_shingles=4000),
    )
    assert [
        component_id
        for (component_id,) in collect_sorted_rows(result_df, "component_id")
    ] == [0] * 401 + list(range(401, 801))
    assert row_counter.value < 2.2 * len(texts)


@pytest.mark.parametrize("distance", [40, 63, 80])
def test_signatures_at_max_distance_share_a_bucket(spark, distance):
    rng = np.random.default_rng(distance)
    symbols = np.repeat(rng.integers(0, 3, (60, hamming.SYMBOLS), np.uint16), 2, axis=0)
    interleaved_indices = np.argsort(
        np.arange(hamming.SYMBOLS) % hamming.SYMBOLS_PER_CHUNK, kind="stable"
    )
    for pair in range(60):
        symbols[
            2 * pair,
            (interleaved_indices if pair % 2 else rng.permutation(interleaved_indices))[
                :distance
            ],
        ] += (
            10 + 3 * pair
        )
    signatures_df = spark.createDataFrame(
        list(enumerate(symbols.view(np.int64).tolist())),
        "doc_id long, signature array<long>",
    )

    bucket_keys = defaultdict(set)
    for row in hamming.assign_candidate_buckets(signatures_df, distance).collect():
        bucket_keys[row.doc_id].add(row.key)
    assert all(bucket_keys[2 * pair] & bucket_keys[2 * pair + 1] for pair in range(60))


def test_shared_passage_produces_no_candidates(spark):
    docs_df = documents(
        spark,
        [
            (seed, f"{generate_text(0, 50)} {generate_text(seed, 100)}")
            for seed in range(1, 600)
        ],
    )
    signatures_df = docs_df.select(
        "doc_id", minhash.sketch("text", 3)["signature"].alias("signature")
    )
    assert (
        hamming.assign_candidate_buckets(
            signatures_df, SimilarityConfig(3, 0.85).max_distance
        ).count()
        == 0
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (5, text),
            (6, text + " more"),
            (None, text),
            (7, other_text),
            (8, None),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (5,),
        (7,),
        (8,),
        (9,),
        (None,),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
