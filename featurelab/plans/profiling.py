"""Feature profiling ahead of selection: value counts, relevance, redundancy, cardinality and bin edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.frames import cached
from featurelab.functions.entropy import round_score
from featurelab.functions.sparse_vectors import SPARSE_COLUMNS
from featurelab.operators.binning import equal_frequency_edges, feature_cardinality
from featurelab.operators.information import (
    ValueCounts,
    count_values,
    feature_information,
    with_zero_counts,
)
from featurelab.operators.moments import feature_moments
from featurelab.operators.relevance import (
    rank_features,
    compute_pairwise_mutual_information,
)
from featurelab.operators.repeats import find_duplicate_features
from featurelab.operators.sampling import sample_valid_lines
from featurelab.plans.tables import Workspace
from featurelab.sources.sparse import parse_sparse

N_PAIRED_FEATURES = 50
N_FREQUENCY_BINS = 32
SAMPLE_SIZE = 20_000


def feature_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sparse lines by feature, value and label, including implicit zeros."""
    counts = ValueCounts.of(
        count_values(Workspace(spark, data_dir).examples("sparse_lines"))
    )
    return with_zero_counts(counts).select("feature", "value", "label", "n_lines")


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sparse features by their mutual information with the label."""
    return rank_features(Workspace(spark, data_dir).examples("sparse_lines"))


def feature_pair_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise mutual information of the 50 most relevant features to show redundancy and synergy."""
    with cached(
        Workspace(spark, data_dir).examples("sparse_lines").select(*SPARSE_COLUMNS)
    ) as examples:
        return compute_pairwise_mutual_information(examples, N_PAIRED_FEATURES)


def repeated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sparse features that exactly duplicate a lower-indexed one. ``mim`` and lasso would select both copies."""
    return find_duplicate_features(Workspace(spark, data_dir).examples("sparse_lines"))


def lasso_entry_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L1 penalty below which each feature, taken alone, would enter the model.

    Above the highest of these penalties, a lasso fit selects no features.
    """
    moments = feature_moments(
        Workspace(spark, data_dir).examples("sparse_lines")
    ).by_feature
    return moments.selectExpr(
        "feature", f"{round_score('entry_penalty')} AS entry_penalty"
    )


def approx_feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's relevance from a uniform sample of 20,000 lines, to screen a large input cheaply."""
    sample = sample_valid_lines(
        Workspace(spark, data_dir).lines("sparse_lines"), parse_sparse, SAMPLE_SIZE
    )
    feature_stats = feature_information(ValueCounts.of(count_values(sample)))
    return feature_stats.selectExpr(
        "feature", "n_lines AS n_sampled", f"{round_score('relevance')} AS relevance"
    )


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dense feature to identify which need binning before selection."""
    return feature_cardinality(Workspace(spark, data_dir).examples("class_lines"))


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 32 equal-frequency bins for each dense feature."""
    return equal_frequency_edges(
        Workspace(spark, data_dir).examples("regress_lines"), N_FREQUENCY_BINS
    )
