"""Map arbitrary labels to zero-based class indices, ordered by descending frequency and then by ascending label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from featurelab.frames import aggregate, broadcast_if_small
from featurelab.operators.ranking import with_row_number

# Maximum distinct labels for training or feature selection. More indicates a continuous target passed by mistake.
MAX_LABELS = 10_000


def order_labels_by_class_index(label_counts: Mapping[float, int]) -> tuple[float, ...]:
    """Return the labels in class index order, given counts already collected to the driver."""
    return tuple(sorted(label_counts, key=lambda label: (-label_counts[label], label)))


def build_label_index(examples: DataFrame) -> DataFrame:
    """Return ``class_index``, ``label`` and ``n_lines`` for every label in ``examples``, with no cardinality limit."""
    counts = aggregate(examples, ["label"], n_lines="count(*)")
    return with_row_number(counts, "class_index", desc("n_lines"), "label").select(
        "class_index", "label", "n_lines"
    )


def with_class_index(examples: DataFrame, label_index: DataFrame) -> DataFrame:
    """Add ``class_index`` to each example by joining with ``label_index`` on ``label``."""
    return examples.join(
        broadcast_if_small(
            label_index.select("label", "class_index"), label_index.count()
        ),
        "label",
    )
