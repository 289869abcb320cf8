"""End-to-end pipeline tests on a corpus with cases for each stage. The toxic sentence is synthetic."""

import pytest

import corpus_pipeline
from quayside.session import store
from tests.llm.corpus import documents, get_reference_token_ids, generate_text, unpack

SHARED_PASSAGE = generate_text(999, 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 90) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 90)} you stupid idiot"
    for doc_id in range(100, 130)
}
LOW_QUALITY_DOCS = {
    200: None,
    201: "",
    202: "too short",
    203: "again and " * 50,
    204: generate_text(204, 90).replace(" ", " | "),
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: f"{CLEAN_DOCS[2]} more"}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(doc_id, 90)}\n{SHARED_PASSAGE}" for doc_id in (400, 401)
}
LONG_DOCS = {500: generate_text(500, 20_000)}


def write_tables(spark, input_dir, rows):
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 125
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | LONG_DOCS
        | {None: generate_text(600, 90)}
    )
    docs_df = input_df = write_tables(
        spark, tmp_path, [*texts.items(), (3, CLEAN_DOCS[3])]
    )

    for (name, stage), dropped_docs in zip(
        corpus_pipeline.STAGES[:-1],
        [TOXIC_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, {}],
        strict=True,
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_docs
        }
        assert docs_df.dtypes == input_df.dtypes and {
            row.doc_id for row in docs_df.collect()
        } == set(texts)

    texts[401] = generate_text(401, 90)
    assert docs_df.count() == len(texts)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs_df.collect()
    )

    packed_ids = dict.fromkeys(texts, b"")
    for chunk in (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        packed_ids[chunk.doc_id] += chunk.ids
    assert list(map(unpack, packed_ids.values())) == [
        [*ids, 2] for ids in get_reference_token_ids(texts.values())
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_fully_filtered_input_produces_no_chunks(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
