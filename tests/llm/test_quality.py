"""Tests for quality counts, checked against a pure Python reference, and for peer-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import quality, quantiles
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def counts_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "c\n", "\n", " \n", "#<🙂> ", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        generate_text(1, 50_000),
        "spam " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    result_df = quality.evaluate_quality(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *counts_by_brute_force(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
        == expected
    )


def test_thresholds_depend_on_peer_group(spark):
    long_word_text, symbol_heavy_text = generate_text(0, 80, letters=12), generate_text(
        0, 80
    ).replace("e", "#")
    rows = [(seed, generate_text(seed, 80), "en", "news") for seed in range(100, 400)]
    rows += [
        (seed, generate_text(seed, 80, letters=12), "de", None)
        for seed in range(400, 440)
    ]
    rows += [
        (seed, generate_text(seed, 80).replace("e", "#"), "en", "code")
        for seed in range(500, 540)
    ]
    rows += [
        (1, long_word_text, "de", None),
        (2, long_word_text, "en", "news"),
        (3, symbol_heavy_text, "en", "code"),
    ]
    rows += [
        (4, symbol_heavy_text, "en", "news"),
        (5, long_word_text, "de", "rare"),
        (6, long_word_text, None, "rare"),
    ]
    rows += [(7, generate_text(0, 80).upper(), "en", "news")]
    rejected_df = quality.evaluate_quality(documents(spark, rows), min_peers=30).filter(
        "NOT kept"
    )
    expected = [(2, "word_length"), (4, "symbols"), (6, "word_length"), (7, "capitals")]
    assert collect_sorted_rows(rejected_df, "doc_id", "broken_rules") == expected


def test_merged_sketches_approximate_global_quantiles(spark):
    values_df = spark.range(5000).select(
        (F.col("id") % 7).alias("part"), F.exp(F.randn(0)).alias("value")
    )
    merged_df = quantiles.merge(
        quantiles.sketch(values_df, ["part"], F.col("value")), []
    )
    actual = quantiles.quantiles(merged_df, [], low=0.05, middle=0.5, high=0.99).first()
    expected = np.quantile(
        [row.value for row in values_df.collect()],
        [0.05, 0.5, 0.99],
        method="inverted_cdf",
    )
    assert actual["count"] == 5000 and actual[1:] == pytest.approx(
        expected, rel=quantiles.RELATIVE_ERROR
    )


def test_filters_rows_independently_of_doc_id(spark):
    valid_text = generate_text(1, 80)
    docs_df = documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (1, "short"),
            (None, valid_text),
            (None, None),
        ],
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
    ]


def test_measure_avoids_python_udfs_and_shuffles_and_splits_text_once(spark, small_dir):
    metrics_df = quality.measure(spark.read.parquet(f"{small_dir}/documents.parquet"))
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_remove(split(") == plan.count("sort_array(") == 1


def test_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
