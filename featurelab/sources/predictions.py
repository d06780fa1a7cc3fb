"""Route and read predictions stored as JSON Lines, partitioned by model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

QUARANTINE = "quarantine"

ROUTED_SCHEMA = (
    "line_id bigint, model_id bigint, status string, prediction double, probability array<double>, "
    "file_name string, line_no bigint, line string, folder string"
)


def read_predictions(
    spark: SparkSession, path: str, *, is_classifier: bool, keys: Sequence[str] = ()
) -> DataFrame:
    """Read predictions partitioned by ``model_id``. ``keys`` declares extra columns in DDL, such as ``day date``."""
    schema = ["model_id bigint", "line_id bigint", *keys, "prediction double"]
    if is_classifier:
        schema.append("probability array<double>")
    return (
        spark.read.schema(", ".join(schema))
        .json(path)
        .select(*(field.split()[0] for field in schema))
    )


def route_predictions(scored_df: DataFrame) -> DataFrame:
    """Prepare scored and unscored rows for a single write partitioned by ``folder``.

    Scored rows go to their model's partition. The rest are quarantined with their status, source location and raw text.
    """
    return scored_df.selectExpr(
        "line_id",
        "model_id",
        "status",
        "prediction",
        "probability",
        *(
            f"IF(prediction IS NULL, {name}, NULL) AS {name}"
            for name in ("file_name", "line_no", "line")
        ),
        f"IF(prediction IS NULL, '{QUARANTINE}', concat('model_', STRING(model_id))) AS folder",
    )


def read_routed_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved output of ``route_predictions``. Filtering on ``folder`` enables partition pruning."""
    return spark.read.schema(ROUTED_SCHEMA).json(path)
