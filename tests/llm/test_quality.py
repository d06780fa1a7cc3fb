import numpy as np
import pytest

from featurelab.llm import quality, queries
from featurelab.llm.additive_model import BoostingParams, fit_additive_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000))
    labels = ((features[1] > 0) ^ (features[3] > 0)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probability(features[:, 4000:]) > 0.5) == labels[4000:])

    assert (
        held_out_accuracy(
            fit_additive_model(
                features[:, :4000], labels[:4000], BoostingParams(n_pairs=0)
            )
        )
        < 0.6
    )
    model = fit_additive_model(
        features[:, :4000], labels[:4000], BoostingParams(n_pairs=1)
    )
    assert (
        list(model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
        and held_out_accuracy(model) > 0.97
    )


def test_text_features_match_hand_computed_values(spark):
    rows = [
        (0, "other words"),
        (1, "BUY now now $5.\nBUY now now $5.\nThanks"),
        (2, None),
        (3, " \n"),
    ]
    _, actual, null_row, blank_row = (
        quality.text_features(make_documents_df(spark, rows).coalesce(1))
        .drop("doc_id")
        .collect()
    )
    totals = {
        "short_words": 8,
        "long_words": 0,
        "alphabetic_words": 7,
        "upper_case_words": 2,
        "capitalised_words": 1,
    }
    totals |= dict.fromkeys(quality.WORD_KINDS, 2) | {
        "mean_word_length": 30,
        "word_length_variance": 8,
    }
    totals |= {
        "distinct_words": 4,
        "commonest_word": 4,
        "doubled_words": 2,
        "repeated_trigrams": 2,
    }
    expected = {"n_words": 9, "words_per_line": 3, "repeated_lines": 1 / 3} | {
        k: n / 9 for k, n in totals.items()
    }
    assert actual.asDict() == pytest.approx(expected)
    assert set(null_row) == set(blank_row) == {0.0}


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, monkeypatch):
    rows = [
        (i, " ".join(random_words(i, 40, 1000 if i % 2 else 2))) for i in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (300, " ".join(random_words(0, 500_000)))]
    labels = [(i, i % 2) for i in range(100)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 1),
        (150, 7),
        (5000, 0),
    ]
    features_df = quality.text_features(make_documents_df(spark, rows))
    training_sizes = []

    def fit_spy(matrix, *args):
        training_sizes.append(matrix.shape[1])
        return fit_additive_model(matrix, *args)

    monkeypatch.setattr(quality, "fit_additive_model", fit_spy)
    quality.train_quality_model(
        features_df, make_documents_df(spark, labels, LABELS_SCHEMA)
    )
    model = quality.train_quality_model(
        features_df, make_documents_df(spark, labels, LABELS_SCHEMA), max_examples=60
    )
    scores = quality.score_quality(features_df, model).collect()
    assert training_sizes == [99, 60]
    assert sort_rows([row.doc_id] for row in scores) == sort_rows(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score > 0.7 for row in scores[100:200]] == [False, True] * 50


def test_handles_empty_labels_and_empty_documents(spark):
    features_df = quality.text_features(make_documents_df(spark, EDGE_CASE_ROWS))
    model = quality.train_quality_model(
        features_df, make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score for row in quality.score_quality(features_df, model).collect()
    } == {0.5}
    assert (
        quality.score_quality(
            quality.text_features(make_documents_df(spark, [])), model
        ).collect()
        == []
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
