"""Tests for the toxicity model on unseen documents. The abusive sentences are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import jobs, toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train on lexicon terms and variants of the made-up insult "zgrub". One toxic text has many near-duplicates."""
    toxic_phrases = {
        0: "you stupid idiot",
        1: "zgrub{0} zgrubby zgrub{0}s",
        5: "worthless scum",
    }
    rows = [
        (
            seed,
            f"{generate_text(seed, 60)} {toxic_phrases.get(seed % 10, '').format(chr(97 + seed % 7))}",
        )
        for seed in range(400)
    ]
    near_duplicates = [(seed, f"{rows[0][1]} copy{seed}") for seed in range(400, 440)]
    label_rows = [
        (seed, int(seed % 10 in toxic_phrases or seed >= 400)) for seed in range(440)
    ] + [(None, 1), (2, None), (0, 0)]
    return toxicity.train(
        documents(spark, rows + near_duplicates), labels(spark, label_rows)
    )


def test_detects_learned_stems_and_obfuscations_without_flagging_clean_context(
    spark, model
):
    suffixes = [
        "zgrubxyz Zgrubqq, zgrubzz!",
        "you STUP1D id1ot",
        "m.o.r.o.n and l0ser",
        "",
        "thank you kindly",
    ]
    rows = [
        (doc_id, f"{generate_text(900 + doc_id, 60)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    docs = documents(spark, [*rows, (5, generate_text(0, 60))])
    clean_df = model.drop_toxic(docs)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(3,), (4,), (5,)]


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    long_text = f"{generate_text(5, 40_000)} {'you idiot ' * 2000}"
    docs = documents(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text]],
    )
    scored_rows = model.score(docs).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[""] < 0.5 < scores[long_text]
    assert model.score(documents(spark, [])).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(
        spark,
        [
            (1, f"{generate_text(1, 60)} zgruba zgrubb zgrubc"),
            (2, generate_text(2, 60)),
        ],
    )
    model.save(spark, str(tmp_path))
    assert collect_sorted_rows(
        toxicity.ToxicityModel.load(spark, str(tmp_path)).score(docs)
    ) == collect_sorted_rows(model.score(docs))


def test_single_class_labels_give_constant_score_and_warning(spark, caplog):
    docs = documents(spark, [(1, "you idiot"), (2, None)])
    assert collect_sorted_rows(
        toxicity.train(docs, labels(spark, [(2, 0)])).score(docs), "score"
    ) == [(0.0,), (0.0,)]
    assert "lack toxic or clean" in caplog.text


def test_held_out_scores_are_accurate_despite_flipped_labels(
    spark, medium_dir, tmp_path
):
    true_labels_df = jobs.read_table(spark, medium_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels_df = true_labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    scored_pdf = (
        jobs.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(true_labels_df, "doc_id")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        scored_pdf.score[scored_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.9
    assert np.mean(toxic_scores >= 0.5) > 0.7 and np.mean(clean_scores >= 0.5) < 0.03
    assert np.mean((scored_pdf.score - scored_pdf.toxic) ** 2) < 0.04
