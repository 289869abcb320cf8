"""Quality rules with thresholds derived from the corpus, per language and source. No Python UDFs are used.

Long words are normal in German, and symbols are normal in technical writing, so a document is
rejected only if one of its metrics lies far outside the quartiles of its peer group. Unlike a fixed
percentile cutoff, this drops nothing from a clean source. The trade-off is that a defect affecting
more than a quarter of a source is treated as normal for that source.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import quantiles
from quayside.llm.words import WHITE_SPACE, split_words
from quayside.operators.joins import join_on_keys, join_lookup
from quayside.session import store

# The two fixed rules that apply to every source.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# How many interquartile ranges a metric may lie beyond a quartile.
IQR_MULTIPLIER = 4.0

# Smaller (lang, source) groups fall back to language thresholds, or to corpus thresholds if the language is too rare.
MIN_PEERS = 100

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PEER_GROUP_KEYS = ("lang", "source")


class QualityRule(NamedTuple):
    """A rule on the ratio of ``part`` to ``whole``. ``least_spread`` is a floor on the interquartile range,
    since most documents in a source may have exactly the same value, such as zero symbols.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.025),
    "capitals": QualityRule("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.1),
}


def _count_matches(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _sorted_trigrams(words: Column) -> Column:
    count = F.size(words) - 2
    shifted = [
        F.slice(words, i + 1, count).alias(name)
        for i, name in enumerate(("first", "second", "third"))
    ]
    return F.when(
        count > 1,
        F.sort_array(
            F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("start"))
        ),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams, which are adjacent in the sorted input."""

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        equal = (
            (left["first"] == right["first"])
            & (left["second"] == right["second"])
            & (left["third"] == right["third"])
        )
        return F.when(
            equal,
            F.array(
                *(
                    trigram["start"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_duplicate_positions
    )
    return F.when(trigrams.isNull(), 0).otherwise(
        F.size(F.array_distinct(F.flatten(F.array_compact(positions))))
    )


def _row_fingerprint() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id``.

    A null flag is included because hashing the fields alone would ignore which of them is null.
    """
    return F.xxhash64("text", "lang", F.isnull("lang"), "source")


def measure(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules, and ``base_failed`` from the two fixed rules, without a shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    # Project each array before using it, so that it is computed only once.
    tokenized = docs.select(
        "doc_id",
        _row_fingerprint().alias("version"),
        *(F.col(name).cast("string") for name in _PEER_GROUP_KEYS),
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    ).withColumn("triples", _sorted_trigrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_matches(F.col("text"), r"#*$%&|<>"),
        "n_capitals": _count_matches(F.col("text"), r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("triples")),
    }
    metrics = tokenized.select(
        "doc_id",
        "version",
        *_PEER_GROUP_KEYS,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return metrics.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
    )


def _rule_ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.part, rule.whole)


def build_metric_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the documents that pass the fixed rules.

    Sketches from several runs can be unioned and treated as those of a single corpus.
    """
    ratios = [
        F.struct(F.lit(name).alias("rule"), _rule_ratio(rule).alias("value"))
        for name, rule in RULES.items()
    ]
    unpivoted = metrics.filter(~F.col("base_failed")).select(
        *_PEER_GROUP_KEYS, F.inline(F.array(*ratios))
    )
    return quantiles.sketch(unpivoted, [*_PEER_GROUP_KEYS, "rule"], F.col("value"))


def _compute_group_limits(
    sketches: DataFrame, group_keys: tuple[str, ...], iqr_multiplier: float
) -> DataFrame:
    keys = [*group_keys, "rule"]
    quartiles = quantiles.quantiles(
        quantiles.merge(sketches, keys), keys, lower=0.25, upper=0.75
    )
    limits = []
    for name, rule in RULES.items():
        q1, q3 = (
            F.max(F.when(F.col("rule") == name, F.col(quartile)))
            for quartile in ("lower", "upper")
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        lower_bound = q1 - margin if rule.two_sided else F.lit(0.0)
        limits.append(
            F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(name)
        )
    return quartiles.groupBy(*group_keys).agg(
        F.max("count").alias("documents"), F.struct(*limits).alias("limits")
    )


def compute_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Return a ``limits`` struct per ``lang`` and ``source``, with ``low`` and ``high`` bounds under each rule name."""
    eligible_limits = F.when(F.col("documents") >= min_peers, F.col("limits"))
    source_limits = _compute_group_limits(
        sketches, _PEER_GROUP_KEYS, iqr_multiplier
    ).select(*_PEER_GROUP_KEYS, eligible_limits.alias("of_source"))
    language_limits = _compute_group_limits(sketches, ("lang",), iqr_multiplier).select(
        "lang", eligible_limits.alias("of_language")
    )
    corpus_limits = (
        _compute_group_limits(sketches, (), iqr_multiplier).select("limits").scalar()
    )
    return join_on_keys(source_limits, language_limits, ["lang"]).select(
        *_PEER_GROUP_KEYS,
        F.coalesce("of_source", "of_language", corpus_limits).alias("limits"),
    )


def _apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float, min_peers: int
) -> DataFrame:
    metrics = store(measure(docs), "quality-measures")
    sketches = store(build_metric_sketches(metrics), "quality-sketches")
    limits = store(
        compute_thresholds(sketches, iqr_multiplier, min_peers), "quality-thresholds"
    )
    violations = [
        F.when(
            ~_rule_ratio(rule).between(
                F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high")
            ),
            name,
        )
        for name, rule in RULES.items()
    ]
    return (
        join_lookup(
            metrics, limits, _PEER_GROUP_KEYS, check_unique=False, null_keys_match=True
        )
        .withColumn("broken_rules", F.concat_ws(",", *violations))
        .withColumn("kept", ~F.col("base_failed") & (F.col("broken_rules") == ""))
    )


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the ``broken_rules`` names for every row.

    Each text is read once, in full. A null or empty text has no words and fails. A null language or
    source forms its own group, limits are inclusive, and duplicate rows are each counted and
    evaluated. Other columns are ignored.
    """
    return _apply_quality_rules(docs, iqr_multiplier, min_peers).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, with all their columns."""
    rejected = (
        _apply_quality_rules(docs, iqr_multiplier, min_peers)
        .filter(~F.col("kept"))
        .select("doc_id", "version")
    )
    rows = docs.select(
        "doc_id", _row_fingerprint().alias("version"), F.struct("*").alias("row")
    )
    return join_on_keys(rows, rejected, ["doc_id", "version"], "left_anti").select(
        "row.*"
    )
