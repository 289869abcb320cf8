"""Toxicity lexicon: a short built-in word list, plus terms learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import map_batches
from quayside.llm.words import WordBatch

# Common English insults and profanity.
INSULTS = tuple("""
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking idiot idiotic
    idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly worthless
    """.split())

# A term is a whole word or a prefix (stem). Stems also match inflections not seen in the training data.
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-likelihood ratios for a learned term to count as weak, strong and certain evidence.
GRADE_THRESHOLDS = (6.0, 12.0, 30.0)

MAX_TERMS = 50_000

# A stem counts once per distinct word, up to this cap per document. A term's total must exceed the cap to be learned.
_MAX_OCCURRENCES_PER_DOCUMENT = 3

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"
_END_OF_WORD = " "


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _extract_terms(normalized_words: pa.Array) -> pa.Array:
    """Return the whole words, followed by their stems of each length. A stem is null if the word is too short."""
    lengths = pc.utf8_length(normalized_words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, stem_length),
            pc.utf8_slice_codeunits(normalized_words, 0, stem_length),
            None,
        )
        for stem_length in STEM_LENGTHS
    ]
    return pa.concat_arrays(
        [pc.binary_join_element_wise(normalized_words, _END_OF_WORD, ""), *stems]
    )


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms``, each graded by the number of ``GRADE_THRESHOLDS`` it meets."""

    terms: pa.Array
    grades: np.ndarray

    def grade(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the highest grade among each word's terms, or 0 if none match."""
        term_indices = (
            pc.index_in(_extract_terms(normalized_words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return (
            np.append(self.grades, 0)[term_indices]
            .reshape(len(STEM_LENGTHS) + 1, -1)
            .max(axis=0)
        )


def _count_term_occurrences(batch: pa.RecordBatch, folds: int) -> dict:
    """Count each term's occurrences in a batch, by label (clean or toxic) and fold."""
    words = WordBatch(batch["text"])
    normalized_words = normalize_words(words.distinct).dictionary_encode()
    terms = _extract_terms(normalized_words.dictionary).dictionary_encode(
        null_encoding="encode"
    )
    term_ids_by_word = (
        terms.indices.to_numpy().astype(np.int64).reshape(len(STEM_LENGTHS) + 1, -1)
    )

    word_doc_keys = (
        normalized_words.indices.to_numpy().astype(np.int64)[words.codes] * len(batch)
        + words.owners
    )
    word_ids, doc_indices = np.divmod(pc.unique(word_doc_keys).to_numpy(), len(batch))
    term_doc_keys, occurrences = np.unique(
        term_ids_by_word[:, word_ids] * len(batch) + doc_indices, return_counts=True
    )
    term_ids, doc_indices = np.divmod(term_doc_keys, len(batch))

    counts = np.zeros((2 * folds, len(terms.dictionary)), np.int64)
    label_fold_indices = batch["label"].to_numpy() * folds + batch["fold"].to_numpy()
    np.add.at(
        counts,
        (label_fold_indices[doc_indices], term_ids),
        np.minimum(occurrences, _MAX_OCCURRENCES_PER_DOCUMENT),
    )
    return {"term": terms.dictionary} | dict(
        zip(_count_column_names(folds), counts, strict=True)
    )


def _count_column_names(folds: int) -> list[str]:
    return [f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(folds)]


def _association_score(folds: list[int], toxic_prior: float) -> Column:
    """Return a term's log-likelihood ratio over ``folds``, or 0 if it is rare or not mostly in toxic documents."""
    n_clean, n_toxic = (
        sum(F.col(f"{label}_{fold}") for fold in folds) for label in ("clean", "toxic")
    )
    llr_components = [
        F.when(count > 0, count * F.ln(count / (n_clean + n_toxic) / prior)).otherwise(
            0.0
        )
        for count, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    ]
    is_predictive = (n_toxic > _MAX_OCCURRENCES_PER_DOCUMENT) & (
        n_toxic >= (n_clean + n_toxic) * (1 + toxic_prior) / 2
    )
    return F.when(is_predictive, sum(llr_components)).otherwise(0.0)


def learn_lexicons(
    examples: DataFrame, folds: int, toxic_prior: float
) -> tuple[Lexicon, list[Lexicon]]:
    """Learn one lexicon from all ``examples`` and an out-of-fold lexicon for each fold.

    ``examples`` has ``text``, ``label`` (0 or 1) and ``fold`` columns. Terms are counted in Spark, and
    only the ``MAX_TERMS`` highest-scoring ones are collected to the driver.
    """
    count_columns = _count_column_names(folds)
    schema = ", ".join(["term string", *(f"{name} long" for name in count_columns)])
    counts_df = map_batches(
        examples.select("text", "label", "fold"),
        partial(_count_term_occurrences, folds=folds),
        schema,
    )
    counts_df = (
        counts_df.dropna()
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    fold_subsets = [
        [fold for fold in range(folds) if fold != held_out]
        for held_out in (None, *range(folds))
    ]
    scored_df = counts_df.select(
        "term",
        F.array(
            *(_association_score(subset, toxic_prior) for subset in fold_subsets)
        ).alias("evidence"),
    )
    max_score = F.array_max("evidence")
    top_terms = (
        scored_df.filter(max_score >= GRADE_THRESHOLDS[0])
        .orderBy(max_score.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )

    terms = top_terms["term"].combine_chunks().cast(pa.string())
    scores = (
        top_terms["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(fold_subsets))
    )
    full_lexicon, *fold_lexicons = (
        Lexicon(terms, np.searchsorted(GRADE_THRESHOLDS, column, "right"))
        for column in scores.T
    )
    return full_lexicon, fold_lexicons
