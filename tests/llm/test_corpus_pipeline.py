"""Tests for the pipeline that turns documents into packed sequences."""

import corpus_pipeline
from tallyplane.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences, expected_chunks
from tests.test_executor_loss import losing_shuffle_output

LANGS = ["en", "de", "fr"] * 10 + [None, "en"]
CLEAN_TEXTS = [
    generate_text(seed, 50 + 40 * seed, lang or "de")
    for seed, lang in enumerate(LANGS[:-1])
]
CLEAN_TEXTS.append(generate_text(99, 30_000))
# Deliberately corrupted versions of clean texts, followed by exact and near duplicates.
LOW_QUALITY_TEXTS = [
    CLEAN_TEXTS[0].replace(" ", "## "),
    CLEAN_TEXTS[1].upper(),
    *EDGE_CASE_TEXTS,
]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[5],
    f"{CLEAN_TEXTS[6]} One more line.",
    CLEAN_TEXTS[9].title(),
]


def make_raw_documents(spark):
    texts = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *DUPLICATE_TEXTS, CLEAN_TEXTS[2]]
    langs = LANGS + [None] * (len(texts) - len(LANGS))
    return make_documents_df(spark, texts, [*range(len(texts) - 1), 2], langs)


def assert_clean_texts_packed(result_df):
    rows = result_df.collect()
    expected = list(expected_chunks(enumerate(CLEAN_TEXTS), 2048))
    assert sorted((*row[:4], row.ids) for row in rows) == expected
    count_sequences([(row.sequence_id, row.offset, row.length) for row in rows], 2048)


def test_stages_filter_documents_and_preserve_schema(spark):
    docs_df = with_conflicting_columns(make_raw_documents(spark))
    row_counts = []
    *filter_stages, (_, last_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, ""))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
        row_counts.append(docs_df.count())
    assert row_counts == [len(CLEAN_TEXTS) + 4, len(CLEAN_TEXTS) + 4, len(CLEAN_TEXTS)]
    assert_clean_texts_packed(last_stage(spark, docs_df, ""))


def test_language_filter_drops_texts_with_no_detected_language(spark):
    docs_df = make_documents_df(
        spark, [*CLEAN_TEXTS[:6], "1 2 3", None], langs=LANGS[:8]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(6))


def test_pipeline_recovers_from_lost_shuffle_output(spark, tmp_path):
    make_raw_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    with losing_shuffle_output(spark, interval=0.6):
        assert_clean_texts_packed(corpus_pipeline.run(spark, str(tmp_path)))


def test_cli_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/tables/documents.parquet")
    corpus_pipeline.main([f"{tmp_path}/tables", f"{tmp_path}/sequences"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (
        sequences_df.columns == ["sequence_id", "ids", "doc_ids", "lengths"]
        and sequences_df.isEmpty()
    )
