"""Transformations for sparse examples, stored as sorted ``features`` indices and non-zero ``feature_values``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from featurelab.functions.sql import transform_indices

SPARSE_COLUMNS = ("label", "features", "feature_values")

# Sentinel feature id that cannot occur in the input. It acts as a constant feature present in every row: the row count
# in a table of per-feature counts, or the intercept in a table of coefficients.
ROW_COUNT_FEATURE = -1


def explode_entries(examples: DataFrame, *columns: str) -> DataFrame:
    """Explode examples into one row per entry, with ``columns``, ``feature`` and ``value``.

    Each example also gets a ``ROW_COUNT_FEATURE`` row with value 1, so a single aggregation can count both entries and
    examples, including examples without entries.
    """
    explode_expr = (
        f"posexplode(concat(features, array({ROW_COUNT_FEATURE}))) AS (place, feature)"
    )
    exploded = examples.selectExpr(*columns, "feature_values", explode_expr)
    return exploded.selectExpr(
        *columns, "feature", "coalesce(get(feature_values, place), 1D) AS value"
    )


def dense_values(features: Sequence[int]) -> str:
    """Return SQL for a dense array of the row's values for ``features``, in order, with 0 for missing entries."""

    def lookup_value(feature: int | str) -> str:
        return f"coalesce(get(feature_values, INT(array_position(features, {feature})) - 1), 0D)"

    return f"CAST({transform_indices(features, lookup_value)} AS ARRAY<DOUBLE>)"


def as_ml_vectors(examples: DataFrame, width: int) -> DataFrame:
    """Convert examples to ``label`` and a sparse ``features`` vector of size ``width`` for ``pyspark.ml``."""
    fields = (
        f"'type', 0Y, 'size', {width}, 'indices', features, 'values', feature_values"
    )
    structs = examples.selectExpr("label", f"named_struct({fields}) AS features")
    # Spark SQL cannot cast a struct to a vector, but an identity mapInArrow can reinterpret it as VectorUDT.
    return structs.mapInArrow(
        lambda batches: batches,
        StructType().add("label", "double").add("features", VectorUDT()),
    )
