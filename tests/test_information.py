"""Test information-theoretic selection criteria against reference implementations on edge-case inputs."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from hypothesis.extra.numpy import arrays

from featurelab import frames
from featurelab.errors import RequestError
from featurelab.functions import cooccurrence
from featurelab.operators import greedy
from featurelab.operators.greedy import CRITERIA, select_by_information
from featurelab.operators.ranking import with_row_number
from tests import brute_force
from tests.made_up import make_sparse_examples


def make_noisy_label_features(n_rows, n_features, n_labels=2):
    rng = np.random.default_rng(n_features)
    labels = rng.integers(n_labels, size=n_rows)
    noise = rng.integers(-1, 3, (n_rows, n_features)) * (
        rng.random((n_rows, n_features)) < 0.4
    )
    return (
        np.where(
            rng.random(noise.shape) < rng.random(n_features) ** 4,
            labels[:, None],
            noise,
        ),
        labels,
    )


def assert_selection_matches_brute_force(spark, features, labels, methods, k, beta=1.0):
    selected = select_by_information(
        make_sparse_examples(spark, features, labels), methods, k, beta=beta
    )
    for method in methods:
        expected = brute_force.select_features_greedily(
            features, labels, method, k, beta
        )
        assert [entry.feature for entry in selected[method]] == [
            feature for feature, _ in expected
        ]
        assert [entry.score for entry in selected[method]] == pytest.approx(
            [score for _, score in expected], abs=2e-9
        )


def test_selection_handles_multiclass_labels_and_all_distinct_feature(spark):
    features, labels = make_noisy_label_features(200, 9, n_labels=4)
    features = np.column_stack([features, np.arange(200) / 7])
    assert_selection_matches_brute_force(
        spark, features, labels * 2.5 - 1, CRITERIA, 5, beta=0.3
    )


def test_selection_is_independent_of_lookahead_and_broadcast(spark, monkeypatch):
    monkeypatch.setattr(greedy, "MAX_LOOK_AHEAD", 1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_selection_matches_brute_force(
        spark, *make_noisy_label_features(150, 8), CRITERIA, 3
    )


def test_finds_best_feature_outside_most_relevant_candidates(spark):
    labels = np.arange(120) % 2
    duplicates = np.tile(
        np.where(np.arange(120) < 100, labels, 1 - labels)[:, None], 25
    )
    features = np.column_stack([duplicates, np.arange(120) < 2]).astype(int)
    assert_selection_matches_brute_force(spark, features, labels, ["mifs"], 2)
    assert brute_force.select_features_greedily(features, labels, "mifs", 2)[1][0] == 25


def test_only_synergy_aware_criteria_select_second_xor_feature(spark):
    first, second = np.repeat([[0, 0, 1, 1], [0, 1, 0, 1]], [40, 10, 40, 10], axis=1)
    labels = first ^ second
    weak = np.where(np.arange(100) % 5 < 2, 1 - labels, labels)
    selected = select_by_information(
        make_sparse_examples(spark, np.column_stack([first, weak, second]), labels),
        CRITERIA,
        2,
    )
    assert {
        method for method, ranking in selected.items() if ranking[1].feature == 2
    } == {"jmi", "if"}


def test_unknown_criterion_fails_fast():
    with pytest.raises(RequestError, match="cmim"):
        select_by_information(None, ["mim", "cmim"], 3)


@given(
    arrays(np.int8, (12, 5), elements=strategies.integers(-1, 2)),
    strategies.sampled_from([1, 10, 1000]),
)
@settings(database=None, deadline=None)
def test_pair_count_totals_are_independent_of_chunk_size(matrix, entries_per_chunk):
    labels = matrix[:, 0].astype(float)
    features = matrix[:, 1:].astype(float)
    examples = pa.record_batch(
        {
            "label": labels,
            "features": pa.array(map(np.flatnonzero, features), pa.list_(pa.int32())),
            "feature_values": pa.array(
                [vector[vector != 0] for vector in features], pa.list_(pa.float64())
            ),
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cooccurrence, "ENTRIES_PER_CHUNK", entries_per_chunk)
        batches = list(
            cooccurrence.count_pairs(
                [0, 2], None, [examples[:5], examples[5:6], examples[6:]]
            )
        )
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert sorted(tuple(key) for *key, count in rows for _ in range(count)) == sorted(
        (
            anchor,
            features[row_idx, anchor],
            labels[row_idx],
            feature,
            features[row_idx, feature],
        )
        for row_idx, feature in np.argwhere(features)
        for anchor in (0, 2)
    )


def make_record_batch(features, labels):
    row_indices, col_indices = np.nonzero(features)
    offsets = np.searchsorted(row_indices, np.arange(len(features) + 1))
    return pa.record_batch(
        {
            "label": labels.astype(float),
            "features": pa.ListArray.from_arrays(offsets, col_indices.astype(np.int32)),
            "feature_values": pa.ListArray.from_arrays(
                offsets, features[row_indices, col_indices].astype(float)
            ),
        }
    )


def measure_counting_peak_bytes(anchors, batches):
    tracemalloc.start()
    try:
        n_pairs = sum(
            counts["n_lines"].to_numpy().sum()
            for counts in cooccurrence.count_pairs(anchors, None, batches)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_pairs == len(anchors) * sum(
        len(batch["features"].flatten()) for batch in batches
    )
    return peak


def test_pair_counting_memory_does_not_grow_with_row_count():
    rng = np.random.default_rng(0)
    batch = make_record_batch(
        rng.integers(1, 17, (2_000, 16)), rng.integers(4, size=2_000)
    )
    assert measure_counting_peak_bytes(
        [0, 5], [batch] * 40
    ) < 1.2 * measure_counting_peak_bytes([0, 5], [batch] * 4)


def test_pair_counting_memory_is_bounded_for_large_high_cardinality_batch(monkeypatch):
    monkeypatch.setattr(cooccurrence, "ENTRIES_PER_CHUNK", 10_000)
    monkeypatch.setattr(cooccurrence, "MAX_TALLIED_PAIRS", 30_000)
    batch = make_record_batch(
        np.random.default_rng(0).random((4_000, 100)), np.arange(4_000) % 2
    )
    assert measure_counting_peak_bytes(
        range(20), [batch]
    ) < 1.2 * measure_counting_peak_bytes(range(5), [batch[:400]])


@given(
    arrays(np.int8, (12, 5), elements=strategies.integers(-1, 2)),
    strategies.sampled_from(["MAX_TALLIED_KINDS", "MAX_TALLIED_PAIRS"]),
    strategies.integers(0, 40),
    strategies.sampled_from([None, [], [3]]),
)
@settings(database=None, deadline=None)
def test_pair_count_totals_are_independent_of_flush_threshold(
    matrix, limit_name, limit_value, feature_subset
):
    labels, features = matrix[:, 0], matrix[:, 1:]
    examples = make_record_batch(features, labels)
    totals = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cooccurrence, limit_name, limit_value)
        for counts in cooccurrence.count_pairs(
            [2, 0], feature_subset, [examples[i : i + 2] for i in range(0, 14, 2)]
        ):
            for *key, count in map(dict.values, counts.to_pylist()):
                totals[tuple(key)] += count
    assert dict(totals) == Counter(
        (
            anchor,
            features[row_idx, anchor],
            labels[row_idx],
            feature,
            features[row_idx, feature],
        )
        for row_idx, feature in np.argwhere(features)
        if feature_subset is None or feature in (0, 2, *feature_subset)
        for anchor in (0, 2)
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = with_row_number(
        session.range(1000).selectExpr("id * 7 % 1000 AS value"),
        "rank",
        "value",
        start=1,
    )
    assert sorted(ranked_df.collect()) == [(value, value + 1) for value in range(1000)]
