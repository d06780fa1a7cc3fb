import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from featurelab import RequestError
from featurelab.frames import settings, create_local_dataframe
from featurelab.llm import near_copies
from featurelab.llm.components import connected_components
from featurelab.llm.count_tree import CountTree, count_vectors
from featurelab.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_copies,
    find_similar_pairs,
)
from featurelab.llm.staging import staging
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_words,
    split_words,
)
from tests.llm.test_skew import FIXED_PARTITIONS, count_rows_per_partition


def make_edge_case_corpus():
    """Build clusters near the threshold, a chain, texts dominated by one passage, and a pair with Jaccard exactly 4/5."""
    rng, texts = random.Random(3), []
    for cluster, cluster_size in enumerate([60, 12, 12, 3, 2, 2]):
        for _ in range(cluster_size):
            words = random_words(cluster, 90)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(90)] = f"edit{rng.randrange(3)}"
            texts.append(words)
    texts += [
        random_words("chain", 200)[start : start + 60] for start in range(0, 100, 5)
    ]
    texts += [
        random_words("passage", 50) + random_words(f"own{i}", 1 + i % 14)
        for i in range(40)
    ]
    texts += [random_words("edge", n) for n in (8, 9)] + [
        random_words("short", n) for n in (7, 8)
    ]
    texts += [random_words("long", n) for n in (30_000, 33_000)]
    texts += [
        ["Tiny", "TEXT"],
        ["tiny", "\ntext"],
        ["É"],
        ["é"],
        ["a"] * 4,
        ["a"] * 5,
        ["a"] * 50,
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(shingle_sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (intersection := len(a & b)) and intersection >= threshold * (
            union := len(a) + len(b) - intersection
        ):
            yield i, j, intersection / union


def reference_connected_components(edges):
    components = {}
    for src, dst, *_ in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return components


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SETS_PER_TILE", 5)
    rows = make_edge_case_corpus() + EDGE_CASE_ROWS
    shingle_sets = [shingles(text, 5) for _, text in rows]
    near_groups = reference_connected_components(
        reference_similar_pairs(shingle_sets, Fraction(4, 5))
    )
    exact_groups = reference_connected_components(
        reference_similar_pairs(shingle_sets, 1)
    )
    expected = [
        (
            doc_id,
            len(shingle_sets[i]),
            *(
                min(rows[j][0] for j in groups.get(i, {i}))
                for groups in (near_groups, exact_groups)
            ),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert sort_rows(
        group_near_copies(make_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SETS_PER_TILE", 9)
    rows = make_edge_case_corpus()
    shingle_sets = [shingles(text, 3) for _, text in rows]
    deduplicated_sets = [
        s if shingle_sets.index(s) == i else frozenset()
        for i, s in enumerate(shingle_sets)
    ]
    pairs_df = find_similar_pairs(
        make_documents_df(spark, rows), SimilarityConfig(width=3, threshold=0.85)
    )
    assert sort_rows(pairs_df.collect()) == sort_rows(
        reference_similar_pairs(deduplicated_sets, Fraction(17, 20))
    )


def test_dedup_keeps_one_intact_row_from_large_cluster(spark):
    text = " ".join(random_words(1, 60))
    docs_df = make_documents_df(
        spark,
        [*((i, f"{text} tail{i % 500}") for i in range(10, 800)), *EDGE_CASE_ROWS],
    )
    expected_df = docs_df.where(
        "doc_id IS NULL OR doc_id NOT BETWEEN 11 AND 800"
    ).distinct()
    assert sort_rows(drop_near_duplicates(docs_df).collect()) == sort_rows(
        expected_df.collect()
    )


def test_candidate_searches_for_hot_shingle_are_spread_across_partitions(spark):
    entries_df = spark.range(20_000).selectExpr(
        "7L AS shingle",
        "id AS node",
        "id AS component",
        "id % 4 AS tile",
        "true AS leads",
        "0L AS largest",
    )
    with settings(spark, FIXED_PARTITIONS):
        sizes = count_rows_per_partition(
            near_copies._assign_candidate_tiles(
                entries_df.selectExpr("*", "19999L AS n_guests")
            ),
            "node",
        )
    assert sum(sizes) == 3 * 19_999 and max(sizes) < sum(sizes) / 4


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert group_near_copies(make_documents_df(spark, [])).collect() == []
    with pytest.raises(RequestError):
        SimilarityConfig(threshold=0)


def test_count_tree_finds_points_whose_jaccard_bound_meets_threshold():
    rng = np.random.default_rng(5)
    bases = [rng.integers(0, 2**62, size) for size in rng.integers(1, 900, 40)]
    shingle_sets = [
        base[: max(1, int(len(base) * rng.uniform(0.6, 1)))]
        for base in bases
        for _ in range(7)
    ]
    points = count_vectors(
        np.concatenate(shingle_sets), np.array([len(s) for s in shingle_sets])
    )
    tree = CountTree(points)
    for point in points:
        max_overlap = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            5 * max_overlap >= 4 * (points.sum(axis=1) + point.sum() - max_overlap)
        )
        assert (
            sorted(tree.search(point, Fraction(4, 5))) == list(expected)
            and len(expected) <= 7
        )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 500)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    with staging(spark) as stage:
        actual = dict(
            connected_components(
                create_local_dataframe(spark, edges, "node bigint, other bigint"), stage
            ).collect()
        )
    assert actual == {
        node: min(group)
        for node, group in reference_connected_components(edges).items()
        if node != min(group)
    }
