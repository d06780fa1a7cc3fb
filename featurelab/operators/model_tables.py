"""Flatten a table of saved models into one row per parameter, for inspection and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelab.functions.sparse_vectors import ROW_COUNT_FEATURE


def linear_coefficients(models_df: DataFrame) -> DataFrame:
    """Return ``feature`` and ``coefficient`` for linear models, with the intercept as feature -1."""
    terms_df = models_df.selectExpr(
        "posexplode(concat(intercepts, get(weights, 0))) AS (place, coefficient)"
    )
    return terms_df.selectExpr(f"place + {ROW_COUNT_FEATURE} AS feature", "coefficient")


def naive_bayes_weights(models_df: DataFrame) -> DataFrame:
    """Return ``label``, ``feature``, ``class_index``, ``log_prior`` and ``log_weight`` for naive Bayes models."""
    classes_df = models_df.selectExpr(
        "label_file", "intercepts", "posexplode(weights) AS (class_index, log_weights)"
    )
    weights_df = classes_df.selectExpr(
        "DOUBLE(split_part(label_file, chr(10), class_index + 1)) AS label",
        "class_index",
        "get(intercepts, class_index) AS log_prior",
        "log_weights",
    ).selectExpr(
        "* EXCEPT (log_weights)", "posexplode(log_weights) AS (feature, log_weight)"
    )
    return weights_df.select(
        "label", "feature", "class_index", "log_prior", "log_weight"
    )
