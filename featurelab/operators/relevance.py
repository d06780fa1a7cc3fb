"""Relevance reports for sparse features: full ranking, redundancy among the top features, and rank stability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from featurelab.frames import aggregate, create_local_dataframe
from featurelab.functions.entropy import round_score
from featurelab.functions.splits import N_FOLDS, fold_index
from featurelab.operators.information import (
    ValueCounts,
    count_values,
    conditional_entropies,
    feature_information,
)
from featurelab.operators.ranking import with_row_number
from featurelab.sources.storage import checkpoint


def rank_features(examples: DataFrame) -> DataFrame:
    """Return ``n_values``, ``entropy``, ``relevance`` and ``rank`` for every feature with a non-zero value."""
    feature_info_df = feature_information(ValueCounts.of(count_values(examples)))
    rounded_exprs = (
        f"{round_score(name)} AS {name}" for name in ("entropy", "relevance")
    )
    scores_df = feature_info_df.selectExpr("feature", "n_values", *rounded_exprs)
    return with_row_number(scores_df, "rank", desc("relevance"), "feature", start=1)


def compute_pairwise_mutual_information(
    examples: DataFrame, n_features: int
) -> DataFrame:
    """Compute mutual information for each pair of the ``n_features`` most relevant features.

    Returns both the unconditional value and the value conditioned on the label. Makes two passes over the examples,
    both of which run eagerly.
    """
    counts = ValueCounts.of(count_values(examples))
    top_features = (
        feature_information(counts)
        .orderBy(expr(round_score("relevance")).desc(), "feature")
        .take(n_features)
    )
    anchors = {row.feature: row.n_values for row in top_features}
    conditional_df = checkpoint(
        conditional_entropies(examples, counts, anchors, list(anchors)).where(
            "feature > anchor"
        )
    )
    rows = [(row.feature, row.entropy, row.entropy_given_label) for row in top_features]
    entropies_df = create_local_dataframe(
        examples.sparkSession,
        rows,
        "feature int, entropy double, entropy_given_label double",
    )
    return conditional_df.join(broadcast(entropies_df), "feature").selectExpr(
        "anchor AS feature_a",
        "feature AS feature_b",
        f"{round_score('greatest(entropy - given_anchor, 0D)')} AS mutual_information",
        f"{round_score('greatest(entropy_given_label - given_both, 0D)')} AS conditional_information",
    )


def compute_rank_stability(examples: DataFrame, n_features: int) -> DataFrame:
    """Select the ``n_features`` most relevant features with each fold held out in turn.

    Returns each feature's selection count (``n_runs``) and its best and worst rank. Values are counted once, grouped by
    fold; each run sums the counts of the folds it does not hold out.
    """
    fold_counts_df = count_values(
        examples.selectExpr("*", f"{fold_index()} AS fold"), by=["fold"]
    )
    exploded_df = fold_counts_df.selectExpr(
        "*", f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold)) AS run"
    )
    run_counts_df = aggregate(
        exploded_df, ["run", "feature", "value", "label"], n_lines="sum(n_lines)"
    )
    feature_info_df = feature_information(ValueCounts.of(run_counts_df, by=["run"]))
    rank_expr = f"row_number() OVER (PARTITION BY run ORDER BY {round_score('relevance')} DESC, feature)"
    top_features_df = feature_info_df.selectExpr(
        "feature", f"{rank_expr} AS rank"
    ).where(f"rank <= {n_features}")
    return aggregate(
        top_features_df,
        ["feature"],
        n_runs="INT(count(*))",
        best_rank="min(rank)",
        worst_rank="max(rank)",
    )
