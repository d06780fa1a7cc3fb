from collections import Counter

import pytest

from featurelab import RequestError
from featurelab.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    assign_weights_round_robin,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_words,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 12 + ["Z", "é", "é", "a"]
ROWS = [
    (i, " \n".join(random_words(i, 1 + i % 50)), SOURCES[i % 16]) for i in range(800)
]
ROWS += [(*row, None) for row in EDGE_CASE_ROWS] + [
    (1000, "", "blank"),
    (1001, "long " * 60_000, "hot"),
]


def test_shortfall_of_capped_sources_is_redistributed_iteratively():
    config = MixConfig({"a": 1, "b": 1, "c": 1, None: 1})
    sizes = {"a": 10, "b": 90, "c": 500, None: 300, "unweighted": 100}
    assert config.targets(sizes) == {
        "a": 30,
        "b": 270,
        "c": 350,
        None: 350,
        "unweighted": 0,
    }
    assert MixConfig({"a": 1}, n_words=1000, max_epochs=2).targets({"a": 10}) == {
        "a": 20
    }
    with pytest.raises(RequestError):
        MixConfig({"a": -1})


def test_plan_samples_each_source_in_hash_order(spark):
    docs_df = make_documents_df(spark, ROWS, SCHEMA)
    weights = assign_weights_round_robin(docs_df, (1, 2, 3))
    assert list(weights.items()) == [
        ("Z", 1),
        ("a", 2),
        ("blank", 3),
        ("hot", 1),
        ("é", 2),
        (None, 3),
    ]
    plan = plan_mix(docs_df.repartition(5), MixConfig(weights, seed=7)).collect()
    hashed_rows = docs_df.selectExpr(
        "doc_id", "text", "xxhash64(7, doc_id, coalesce(text, ''))"
    ).collect()
    hashes = {
        (doc_id, len(split_words(text))): doc_hash
        for doc_id, text, doc_hash in hashed_rows
    }
    plan.sort(key=lambda row: (hashes[row.doc_id, row.size], -row.taken))
    sizes = [(doc_id, len(split_words(text)), source) for doc_id, text, source in ROWS]
    assert sort_rows((row.doc_id, row.size, row.source) for row in plan) == sort_rows(
        sizes
    )
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    for source in weights:
        rows = [row for row in plan if row.source == source]
        assert rows[0].source_size == sum(row.size for row in rows)
        budget = round(rows[0].target)
        expected_taken = [0] * len(rows)
        for index in list(range(len(rows))) * 3:
            expected_taken[index] += (n_words := min(rows[index].size, budget))
            budget -= n_words
        assert budget == 0 and expected_taken == [row.taken for row in rows]


def test_mixed_document_word_counts_match_plan(spark):
    docs_df = make_documents_df(spark, ROWS, SCHEMA)
    config = MixConfig({"hot": 1, "a": 1, None: 1}, n_words=4001)
    mixed_df = mix_documents(docs_df, config)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in ROWS
        )
    assert (
        actual_counts == planned_counts
        and actual_counts.total() == 4001
        and mixed_df.columns == docs_df.columns
    )


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [], SCHEMA)
    config = MixConfig(assign_weights_round_robin(empty_df, (1, 2)))
    assert (
        plan_mix(empty_df, config).collect()
        == mix_documents(empty_df, config).collect()
        == []
    )
