"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import os

import duckdb
import pytest

import corpus_pipeline
from featurelab.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, split_words
from tests.llm.test_tokens import reference_token_ids

SQL = {
    queries.exact_dedup: queries_sql.EXACT_DUPLICATES,
    queries.jaccard_join: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.substring_dedup: queries_sql.TEXTS_WITHOUT_REPEATED_PASSAGES,
}

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(os.path.join(sample_dir, "documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(SQL[query])
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir).collect()
    counts = [
        (
            row.doc_id,
            len(row.text.encode()),
            len(reference_token_ids("byte_bpe_50k.json", row.text)),
        )
        for row in docs
    ]
    expected = [(*row, row[2] > 512) for row in counts]
    assert sort_rows(queries.token_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    texts = {i: " ".join(f"the {i} wind {k}" for k in range(20)) for i in range(30)}
    texts |= {
        40: None,
        41: "1 2 3",
        42: texts[0].replace(" ", "\n"),
        43: texts[1] + " the end",
    }
    rows = [
        (i, text, "en" if i % 9 else None, "big" if i % 10 else None, len(text or ""))
        for i, text in texts.items()
    ]
    docs_df = make_documents_df(spark, rows + rows[:2], SCHEMA)
    stage_inputs = []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def capture_input(stage_fn):
        def wrapper(spark, input_df, sf_dir):
            assert input_df.columns == docs_df.columns
            stage_inputs.append(input_df.collect())
            return stage_fn(spark, input_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    _, language_filtered, exact_deduped, near_deduped, mixed = stage_inputs
    assert sorted(row.doc_id for row in language_filtered) == sorted(
        [*range(30), 0, 1, 42, 43]
    )
    assert sorted(row.doc_id for row in exact_deduped) == [*range(30), 43]
    assert sorted(row.doc_id for row in near_deduped) == list(range(30))
    assert sorted(row.doc_id for row in mixed if row.source is None) == sorted(
        [0, 10, 20] * 3
    )
    assert sum(len(split_words(row.text)) for row in mixed) == 30 * 80
    lengths = [
        (row.doc_id, len(reference_token_ids("word_bpe_49k.json", row.text)) + 1)
        for row in mixed
    ]
    assert sort_rows((row.doc_id, row.length) for row in chunks) == sort_rows(lengths)


def test_language_filter_does_not_empty_unlabeled_corpus(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    expected = [
        row for row in docs_df.collect() if any(map(str.isalpha, row.text or ""))
    ]
    filtered_df = corpus_pipeline.filter_languages(spark, docs_df, str(tmp_path))
    assert sort_rows(filtered_df.collect()) == sort_rows(expected)


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.collect() == [] and "sequence_id" in chunks_df.columns
