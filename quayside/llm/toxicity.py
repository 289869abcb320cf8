"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

Part of the lexicon is learned from the labels, so training features use out-of-fold lexicons.
Otherwise, target leakage would make the trees rely on the lexicon more than unseen documents justify.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside import schemas
from quayside.llm import minhash
from quayside.llm.arrays import covered
from quayside.llm.lexicon import (
    GRADE_THRESHOLDS,
    INSULTS,
    Lexicon,
    normalize_words,
    learn_lexicons,
)
from quayside.llm.tasks import batch_column
from quayside.llm.words import WordBatch
from quayside.operators.ranking import top_k
from quayside.session import store
from quayside.sources.tables import create_local_df

logger = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

# Second-person forms in English, German, French, Spanish and Portuguese.
SECOND_PERSON_PRONOUNS = (
    "you your you're yours yourself u ur du dich dir dein deine tu toi ton vous votre tú usted eres você vocês"
).split()
MAX_PRONOUN_DISTANCE = 5

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^(\pL[._-]){3}"
_FOLDS = 5

# Isotonic regression is a step function. Blending in this share of the raw probability breaks ties within a step.
_UNCALIBRATED_SHARE = 0.02

_WORD_ARRAY_TYPE = ArrayType(schemas.STRING)
_SAVED_MODEL_SCHEMA = schemas.columns(
    toxic_share=schemas.DOUBLE,
    insults=_WORD_ARRAY_TYPE,
    terms=_WORD_ARRAY_TYPE,
    grades=ArrayType(schemas.LONG),
)


def _deobfuscate(normalized_words: pa.Array) -> pa.Array:
    without_separators = pc.replace_substring_regex(normalized_words, "[._-]", "")
    return reduce(
        lambda words, pair: pc.replace_substring(words, *pair),
        LEETSPEAK_MAP.items(),
        without_separators,
    )


def _locate_feature_words(
    words: WordBatch, lexicon: Lexicon, insults: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the indices of the matching words for each feature category."""

    def find_indices(distinct_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(distinct_mask).take(words.codes))

    normalized = normalize_words(words.distinct)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, _deobfuscate(normalized.filter(is_obfuscated))
    )
    is_insult = np.asarray(pc.is_in(normalized, pa.array(insults, pa.string())))
    grades = lexicon.grade(normalized)

    pronoun_indices = find_indices(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))
    )
    doc_indices = words.owners[pronoun_indices]
    is_near_pronoun = covered(
        len(words),
        np.maximum(pronoun_indices - MAX_PRONOUN_DISTANCE, words.offsets[doc_indices]),
        np.minimum(
            pronoun_indices + MAX_PRONOUN_DISTANCE + 1, words.offsets[doc_indices + 1]
        ),
    )
    # Trees break ties between equally good splits by feature order, so list the strongest signal first.
    abusive = {
        f"abusive_{grade}": find_indices(is_insult | (grades > grade))
        for grade in reversed(range(len(GRADE_THRESHOLDS)))
    }
    return abusive | {
        "listed": find_indices(is_insult),
        "second_person": pronoun_indices,
        "addressed_abuse": abusive["abusive_1"][is_near_pronoun[abusive["abusive_1"]]],
        "capitals": find_indices(
            pc.and_(
                pc.utf8_is_upper(words.distinct),
                pc.greater(pc.utf8_length(normalized), 1),
            )
        ),
        "exclaimed": find_indices(pc.match_substring_regex(words.distinct, "[!?]")),
        "punctuated": find_indices(pc.invert(pc.utf8_is_alnum(words.distinct))),
        "disguised": find_indices(is_obfuscated),
    }


def _extract_batch_features(
    texts: pa.Array, lexicon: Lexicon, insults: Sequence[str]
) -> pa.Array:
    """Compute the density of each word category. Lexicon categories get a second feature that excludes
    the first match, since a single match is weak evidence in a short text."""
    words, feature_counts = WordBatch(texts), []
    for category, indices in _locate_feature_words(words, lexicon, insults).items():
        counts = np.diff(np.searchsorted(indices, words.offsets))
        feature_counts += (
            [counts, np.maximum(counts - 1, 0)]
            if category.startswith("abusive")
            else [counts]
        )
    densities = np.column_stack(feature_counts) / np.maximum(words.counts, 1)[:, None]
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(feature_counts),
        densities.ravel(),
    )


def features(
    text: Column | str, lexicon: Lexicon, insults: Sequence[str] = INSULTS
) -> Column:
    return batch_column(
        partial(_extract_batch_features, lexicon=lexicon, insults=insults),
        "array<double>",
        text,
    )


def _with_tree_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "tree_score", vector_to_array(F.col("probability"))[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. If trained without both classes, it scores every text as ``toxic_share``."""

    toxic_share: float
    insults: Sequence[str] = INSULTS
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def _scored_rows(self, docs: DataFrame) -> DataFrame:
        df = docs.select(F.struct("*").alias("row"), "text")
        if self.trees is None:
            return df.withColumn("score", F.lit(self.toxic_share))
        df = df.withColumn(
            "features", array_to_vector(features("text", self.lexicon, self.insults))
        )
        df = self.calibration.transform(_with_tree_score(self.trees, df))
        calibrated = F.col("calibrated")
        return df.withColumn(
            "score",
            calibrated + _UNCALIBRATED_SHARE * (F.col("tree_score") - calibrated),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with values from 0 to 1, without a shuffle.

        The score depends only on the full ``text``. A null text is scored as an empty one, whose
        features are all 0. Duplicate rows are preserved, and other columns pass through.
        """
        scored_row = F.col("row").withField("score", F.col("score"))
        return self._scored_rows(docs).select(scored_row.alias("row")).select("row.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return (
            self._scored_rows(docs).filter(F.col("score") < threshold).select("row.*")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later corpora can be scored consistently."""
        terms = grades = None
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
            terms = self.lexicon.terms.to_pylist()
            grades = self.lexicon.grades.tolist()
        create_local_df(
            spark,
            [(self.toxic_share, self.insults, terms, grades)],
            _SAVED_MODEL_SCHEMA,
        ).write.parquet(f"{folder}/words")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        saved = spark.read.parquet(f"{folder}/words").first()
        if saved.terms is None:
            return cls(saved.toxic_share, saved.insults)
        return cls(
            saved.toxic_share,
            saved.insults,
            Lexicon(
                pa.array(saved.terms, pa.string()), np.array(saved.grades, np.int64)
            ),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts by id hash. The limit bounds the broadcast join, which avoids shuffling the corpus."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).cast("long").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return top_k(texts, ["doc_id"], [F.xxhash64("text")], 1).drop("position")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates: examples that share a MinHash signature chunk with a smaller ``doc_id``.

    Otherwise, every word of a heavily duplicated toxic text would be learned as an insult.
    """
    n_chunks = 8
    signature = F.slice(minhash.sketch("text", 3)["signature"], 1, n_chunks)
    buckets = examples.select("doc_id", F.posexplode(signature)).groupBy("pos", "col")
    bucket_min_ids = buckets.agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(F.col("count") >= n_chunks)
    )
    return examples.join(
        F.broadcast(store(canonical_ids, "original-examples")), "doc_id", "left_semi"
    )


def _train_gbt(examples: DataFrame) -> GBTClassificationModel:
    """Fit shallow trees with a minimum leaf size to avoid overfitting the few mislabelled documents."""
    n_examples, n_toxic = examples.agg(F.count("*"), F.sum("label")).first()
    min_leaf_size = max(1, min(max(10, n_examples // 100), n_toxic // 3))
    classifier = GBTClassifier(
        maxIter=20,
        maxDepth=2,
        stepSize=0.2,
        maxBins=256,
        minInstancesPerNode=min_leaf_size,
        seed=0,
    )
    return classifier.fit(examples)


def _calibrate(
    gbt_model: GBTClassificationModel, examples: DataFrame
) -> IsotonicRegressionModel:
    """Fit the isotonic calibration. Added identity points preserve the raw score in ranges with no examples."""
    identity_points = examples.sparkSession.range(11, numPartitions=1).select(
        F.col("id") / 10, F.col("id") / 10
    )
    points = (
        _with_tree_score(gbt_model, examples)
        .select("tree_score", "label")
        .union(identity_points)
    )
    return IsotonicRegression(featuresCol="tree_score", predictionCol="calibrated").fit(
        points
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Train on the full texts of up to ``max_examples`` documents that have a ``toxic`` value in ``labels``.

    Null labels and ids are skipped, each id contributes one example, and conflicting labels resolve to toxic.
    Four of five folds train the trees (all five if those four lack a class), and the fifth calibrates them.
    """
    examples = _deduplicate_examples(
        store(_sample_examples(docs, labels, max_examples), "labelled-examples")
    )
    examples = examples.withColumn("fold", F.pmod(F.hash("doc_id"), _FOLDS))
    toxic_share = examples.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < toxic_share < 1:
        logger.warning(
            "the labels lack toxic or clean documents, so every text will score %s",
            toxic_share,
        )
        return ToxicityModel(toxic_share)

    lexicon, fold_lexicons = learn_lexicons(examples, _FOLDS, toxic_share)
    folds = [
        examples.filter(F.col("fold") == fold).withColumn(
            "features", features("text", out_of_fold_lexicon, insults)
        )
        for fold, out_of_fold_lexicon in enumerate(fold_lexicons)
    ]
    # Boosting runs hundreds of tiny jobs. A single sorted partition keeps them fast and deterministic.
    dataset = (
        reduce(DataFrame.union, folds)
        .drop("text")
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    dataset = (
        store(dataset, "example-features")
        .coalesce(1)
        .withColumn("features", array_to_vector(F.col("features")))
    )
    train_set = dataset.filter("fold > 0")
    gbt_model = _train_gbt(
        train_set if train_set.select("label").distinct().count() == 2 else dataset
    )
    return ToxicityModel(
        toxic_share,
        insults,
        lexicon,
        gbt_model,
        _calibrate(gbt_model, dataset.filter("fold = 0")),
    )
