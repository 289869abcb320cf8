"""Tests for repeated span removal, checked against a brute-force comparison of all sliding windows."""

import random

import pytest

from quayside.llm import repeats
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def deduplicate_by_brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
        yield doc_id, len(remaining_words) + len(removed_indices), len(
            removed_indices
        ), remaining_words


@pytest.mark.parametrize("period", repeats.DIFFERENCE_COVERS)
def test_difference_cover_generates_every_offset(period):
    cover = repeats.DIFFERENCE_COVERS[period]
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )


@pytest.mark.parametrize("window", [2, 13, 50])
def test_finds_window_length_spans_at_every_offset(spark, window):
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40_000), generate_text(0, 30_000)]
    for offset in range(64):
        passage = generate_text(1000 + offset, window + rng.choice([-1, 0, 0, 1]))
        texts.append(f"{generate_text(2000 + offset, rng.randint(0, 40))} {passage}")
        texts.append(f"{generate_text(3000 + offset, offset)}\n{passage} end")
    texts += [" ".join(rng.choices("ab", [9, 1], k=120)) for _ in range(20)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, texts[5]),
        (3, texts[3]),
        (3, texts[9]),
        (-1, "x " * 200),
    ]

    result_rows = repeats.find_repeated_spans(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_by_brute_force(rows, window), key=repr
    )
    assert all(
        sum(span.length for span in row.removed_spans) == row.n_removed
        for row in result_rows
    )


def test_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, " a b  c\n"),
            (2, "x\n\na b c y\tz a b c"),
            (3, "a b c"),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = repeats.remove_repeated_spans(docs_df, window=3)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, " a b  c\n"),
        (2, "x\n\ny\tz"),
        (4, None),
        (5, ""),
    ]


def test_empty_input(spark):
    assert repeats.find_repeated_spans(documents(spark, [])).collect() == []
