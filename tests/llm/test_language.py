import math
from collections import Counter

import pytest
import regex

from featurelab.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_executed_plan,
)

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The thing with the weather, they think, is the wind.", "en"),
    (2, "Die Zeitung und die Schule sind schön; die Küche nicht.", "de"),
    (3, "Кошка спит на окне", "ru"),
    (4, "zzzz zzzz", None),
    (5, None, "fr"),
    (6, "123", "es"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        make_documents_df(spark, TRAINING_ROWS, SCHEMA)
    )


def features(word):
    padded = f" {word} "
    ngrams = [
        [padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (5, 4, 3, 2)
    ]
    return [[padded], *ngrams, list(word)]


def extract_letter_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def reference_backoff(text):
    counts = {lang: [Counter() for _ in range(6)] for lang in ("de", "en", "ru")}
    for _, training_text, lang in TRAINING_ROWS[:3]:
        for word in extract_letter_words(training_text):
            for level, ngrams in enumerate(features(word)):
                counts[lang][level].update(ngrams)
    words = extract_letter_words(text)
    scores = dict.fromkeys(counts, 0.0)
    n_known = 0
    for word in words:
        for level, ngrams in enumerate(features(word)):
            if known := [
                ngram
                for ngram in ngrams
                if any(ngram in levels[level] for levels in counts.values())
            ]:
                for lang, levels in counts.items():
                    log_probs = [
                        math.log(
                            max(levels[level][ngram] / levels[level].total(), 1e-7)
                        )
                        for ngram in known
                    ]
                    scores[lang] += sum(log_probs) / len(log_probs) / len(words)
                n_known += 1
                break
    if not words:
        return "und", 0.0
    best = max(scores, key=scores.get)
    return best, n_known / len(words) / sum(
        math.exp(score - scores[best]) for score in scores.values()
    )


def test_scores_match_reference_backoff(spark, model):
    texts = [
        "THE WIND!",
        "Schulzeitungen",
        "окно",
        "thinking die",
        "q",
        "́",
        "wind" * 20_000,
        "the " * 300,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    predictions = language.identify_languages(
        make_documents_df(spark, rows), model
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert (row.lang_pred, row.score) == pytest.approx(
            reference_backoff(text), abs=1e-5
        )


def test_long_text_is_not_truncated(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "the wind " * 300_000 + "die Schule " * 600_000)]
    )
    assert language.identify_languages(docs_df, model).first().lang_pred == "de"


def test_filter_keeps_full_rows_of_known_languages_without_shuffle(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "the wind"), (1, "the wind"), (2, None), (3, "42"), (4, "中文")]
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs_df.where("doc_id = 1").collect()
    )
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_empty_training_and_prediction_inputs(spark, model):
    empty_df = make_documents_df(spark, [], SCHEMA)
    assert language.identify_languages(empty_df, model).collect() == []
    empty_model = language.train_language_model(empty_df)
    assert language.identify_languages(
        make_documents_df(spark, [(1, "the wind")]), empty_model
    ).collect() == [(1, "und", 0.0)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions_df.where("held_out").collect()
    ]
    assert len(is_correct) > 150 and sum(is_correct) > 0.97 * len(is_correct)
