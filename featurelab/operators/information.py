"""Entropy and mutual information of sparse features, in bits. Each distinct value is treated as a category.

Examples have a ``label``, ascending ``features`` and their non-zero ``feature_values``. Only non-zero entries are
counted and zero counts are derived by subtraction, so the cost scales with the entries rather than rows times features.
Every step uses map-side partial aggregation, so a skewed value or label shuffles one row per task, and the values of a
high-cardinality feature are distributed across all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from featurelab.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from featurelab.functions.cooccurrence import PAIR_COUNTS_SCHEMA, count_pairs
from featurelab.functions.entropy import n_log_n
from featurelab.functions.sparse_vectors import (
    ROW_COUNT_FEATURE,
    SPARSE_COLUMNS,
    explode_entries,
)
from featurelab.functions.sql import constant_array, is_in
from featurelab.operators.labels import MAX_LABELS
from featurelab.sources.storage import checkpoint


def count_values(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n_lines``) per ``feature``, non-zero ``value`` and ``label``. Supports streaming DataFrames.

    Rows with the sentinel feature ``ROW_COUNT_FEATURE`` hold the total row count of each label.
    """
    return aggregate(
        explode_entries(examples, *by, "label"),
        [*by, "feature", "value", "label"],
        n_lines="count(*)",
    )


@dataclass(frozen=True)
class ValueCounts:
    """A materialized ``count_values`` result that is safe to reuse, with the row count of each label.

    If the counts are grouped by the integer columns in ``by``, the keys of ``label_sizes`` start with their values.
    """

    table: DataFrame
    label_sizes: Counter[tuple]
    by: Sequence[str] = ()

    @classmethod
    def of(cls, counts: DataFrame, by: Sequence[str] = ()) -> ValueCounts:
        return cls.of_stored(checkpoint(counts), by)

    @classmethod
    def of_stored(cls, counts: DataFrame, by: Sequence[str] = ()) -> ValueCounts:
        """Create an instance from counts that are already cached or written to storage."""
        totals = counts.where(f"feature = {ROW_COUNT_FEATURE}")
        count_struct = f"struct({', '.join([*by, 'label', 'n_lines'])})"
        totals_by_label = aggregate(
            totals, ["label"], sizes=f"collect_list({count_struct})"
        )
        label_sizes: Counter[tuple] = Counter()
        for row in collect_bounded(totals_by_label, MAX_LABELS, "labels"):
            for *group, n_rows in row.sizes:
                label_sizes[tuple(group)] += n_rows
        return cls(counts.where(f"feature != {ROW_COUNT_FEATURE}"), label_sizes, by)


def with_zero_counts(
    counts: ValueCounts, features: Iterable[int] | None = None
) -> DataFrame:
    """Return the value counts of ``features`` (all by default), including the counts of their implicit zeros."""
    nonzero_counts = (
        counts.table
        if features is None
        else counts.table.where(is_in("feature", features))
    )
    labels = constant_array((label for (label,) in counts.label_sizes), "DOUBLE")
    sizes = constant_array(counts.label_sizes.values(), "BIGINT")
    label_sizes = f"explode(map_from_arrays({labels}, {sizes})) AS (label, n_lines)"
    totals = (
        nonzero_counts.select("feature").distinct().selectExpr("feature", label_sizes)
    )
    signed_counts = nonzero_counts.selectExpr(
        "feature", "label", "-n_lines AS n_lines"
    ).union(totals)
    zero_counts = aggregate(
        signed_counts, ["feature", "label"], n_lines="sum(n_lines)", value="0D"
    )
    return nonzero_counts.unionByName(zero_counts.where("n_lines > 0"))


def feature_information(counts: ValueCounts) -> DataFrame:
    """Compute entropy statistics for each feature within each ``counts.by`` group.

    Returns ``n_nonzero``, ``n_values``, ``entropy``, ``entropy_given_label`` and ``relevance``, the difference of the
    two entropies, which is the mutual information with the label. ``n_lines`` is the total row count.
    """
    by, sizes = counts.by, counts.label_sizes.copy()
    for (*group, _), size in counts.label_sizes.items():
        sizes[(*group, None)] += size
    schema = ", ".join(
        [*(f"{column} int" for column in by), "label double", "size bigint"]
    )
    sizes_df = create_local_dataframe(
        counts.table.sparkSession, [(*key, size) for key, size in sizes.items()], schema
    )

    is_total = "label IS NULL AND value IS NULL"
    stats = aggregate(
        _entropy_terms(counts.table, broadcast(sizes_df), by),
        [*by, "feature"],
        n_lines="max(size)",
        n_nonzero=f"sum(n_lines) FILTER (WHERE {is_total})",
        n_values="count_if(label IS NULL AND (value IS NOT NULL OR n_lines < size))",
        entropy="sum(term) FILTER (WHERE label IS NULL) / max(size)",
        entropy_given_label="sum(term) FILTER (WHERE label IS NOT NULL) / max(size)",
    )
    return stats.selectExpr(
        "*", "greatest(entropy - entropy_given_label, 0D) AS relevance"
    )


def conditional_entropies(
    examples: DataFrame,
    counts: ValueCounts,
    anchors: Mapping[int, int],
    features: Sequence[int] | None = None,
) -> DataFrame:
    """Compute each feature's conditional entropy given each anchor, in one pass and without a self-join.

    ``anchors`` maps a few conditioning features to their ``n_values``. For each ``anchor`` and each ``feature`` in
    ``features`` (all by default), returns ``given_anchor``, H(feature | anchor), and ``given_both``,
    H(feature | anchor, label). Subtracting these from ``entropy`` and ``entropy_given_label`` gives the pair's mutual
    information and conditional mutual information, respectively.
    """
    group_keys = ["anchor", "anchor_value"]
    count_partition = partial(count_pairs, list(anchors), features)
    partial_counts = examples.select(*SPARSE_COLUMNS).mapInArrow(
        count_partition, PAIR_COUNTS_SCHEMA
    )
    joint_counts = aggregate(
        partial_counts,
        [*group_keys, "label", "feature", "value"],
        n_lines="sum(n_lines)",
    )

    anchor_counts = with_zero_counts(counts, anchors).selectExpr(
        "feature AS anchor",
        "value AS anchor_value",
        "explode(array(label, NULL)) AS label",
        "n_lines",
    )
    sizes = aggregate(anchor_counts, [*group_keys, "label"], size="sum(n_lines)")
    sizes = broadcast_if_small(
        sizes, sum(anchors.values()) * (len(counts.label_sizes) + 1)
    )
    n_rows = max(counts.label_sizes.total(), 1)
    return aggregate(
        _entropy_terms(joint_counts, sizes, group_keys),
        ["anchor", "feature"],
        given_anchor=f"sum(term) FILTER (WHERE label IS NULL) / {n_rows}",
        given_both=f"sum(term) FILTER (WHERE label IS NOT NULL) / {n_rows}",
    )


def _entropy_terms(
    joint_counts: DataFrame, sizes: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute terms that sum to a feature's entropy within a group, multiplied by the group's ``size``.

    Groups are defined by ``group_keys`` and ``label``; a null label is the rollup over all labels. The term with a null
    ``value`` covers the implicit zeros and the group total. Within a label it also covers the non-zero values, each of
    which is one row of ``joint_counts``. In the rollup, each value is summed across labels and gets its own term. A
    group in which the feature is always 0 produces no terms, as its entropy is 0.
    """
    keys = [*group_keys, "feature"]
    sums = joint_counts.groupingSets(
        [[*keys, "label"], [*keys, "value"], keys], *keys, "label", "value"
    ).agg(
        expr("sum(n_lines) AS n_lines"),
        expr(f"sum({n_log_n('n_lines')}) AS cell_terms"),
    )
    join_expr = expr(
        " AND ".join(f"cells.{key} <=> sizes.{key}" for key in [*group_keys, "label"])
    )
    term = f"""
        CASE WHEN value IS NOT NULL THEN -{n_log_n("n_lines")}
             ELSE {n_log_n("size")} - {n_log_n("size - n_lines")} - IF(cells.label IS NULL, 0, cell_terms) END"""
    return (
        sums.alias("cells")
        .join(sizes.alias("sizes"), join_expr)
        .selectExpr("cells.*", "size", f"{term} AS term")
    )
