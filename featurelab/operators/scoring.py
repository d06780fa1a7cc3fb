"""Score rows of ``features`` with any number of models in one pass, without a join or a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from featurelab.frames import with_columns_evaluated_once, expand_struct
from featurelab.functions import formulas
from featurelab.functions.batch_scoring import OUTCOME, score_dense_features
from featurelab.functions.sql import constant_array, transform_indices, is_in
from featurelab.models.model import Model

SCORED = "scored"
INVALID_LINE, NO_MODEL, NEGATIVE_FEATURE = UNSCORED = (
    "invalid_line",
    "no_model",
    "negative_feature",
)

IS_SCORED = f"status = '{SCORED}'"
HAS_NEGATIVE_FEATURE = "(array_min(features) < 0)"

# Sentinel feature index for the variant in which no feature is replaced.
BASELINE_VARIANT = -1


def score_with_requested_model(
    df: DataFrame, models: Sequence[Model], stand_ins: Sequence[float] | None = None
) -> DataFrame:
    """Score each row with the model identified by its ``model_id``. Null ``features`` mark an invalid line.

    All rows are preserved, with these columns added:

    - ``status``: the first of ``invalid_line``, ``no_model`` and ``negative_feature`` that applies, else ``scored``;
    - ``margin``: a linear model's output, or a binary logistic model's log-odds of class index 1;
    - ``leaf``: the index of the leaf reached in a model's first tree;
    - ``prediction``: a regressor's output, or the label (not the index) of the most probable class, with ties broken by
      the lowest class index;
    - ``probability``: a classifier's probabilities, in ascending label order.

    Pass ``stand_ins``, one replacement value per feature, for feature ablation. Each row is then scored unmodified
    (``BASELINE_VARIANT``) and with each ``feature`` replaced in turn. Each variant produces a row with a ``status`` and
    a ``prediction``, but without ``features``.

    A model's scoring path depends only on its kind, so its scores never depend on the other models in the pass.
    """
    status_df = df.selectExpr("*", f"{_status_sql(models)} AS status")
    sql_models = [model for model in models if formulas.can_express(model)]
    udf_models = [model for model in models if not formulas.can_express(model)]
    if stand_ins is not None:
        return _score_variants(status_df, sql_models, udf_models, stand_ins)
    if not udf_models:
        return _apply_formulas(status_df, sql_models)
    udf_result = score_dense_features(
        udf_models, _model_position(udf_models, IS_SCORED), col("features")
    )
    if not sql_models:
        return expand_struct(status_df, udf_result)
    scored_df = _apply_formulas(
        expand_struct(status_df, struct(udf_result.alias("in_batch"))), sql_models
    )
    return scored_df.withColumns(
        {name: coalesce(name, f"in_batch.{name}") for name in OUTCOME.names}
    ).drop("in_batch")


def score_all_models_with_status(
    df: DataFrame, models: Sequence[Model], stand_ins: Sequence[float] | None = None
) -> DataFrame:
    """Like ``score_with_requested_model``, but score one copy of each valid row per model.

    Invalid rows are not replicated per model and get a null ``model_id``.
    """
    model_id_expr = (
        f"explode_outer(IF(features IS NULL, NULL, {_ids(models)})) AS model_id"
    )
    return score_with_requested_model(
        df.drop("model_id").selectExpr("*", model_id_expr), models, stand_ins
    )


def score_all_models(
    df: DataFrame, models: Sequence[Model], stand_ins: Sequence[float] | None = None
) -> DataFrame:
    """Return one row per model and scorable input row, or per model and scorable variant if ``stand_ins`` is given."""
    return score_all_models_with_status(df, models, stand_ins).where(IS_SCORED)


def explode_variants(
    df: DataFrame, stand_ins: Sequence[float], condition: str = "true"
) -> DataFrame:
    """Explode each row into a ``BASELINE_VARIANT`` and one variant per ``feature``, replaced using ``stand_ins``.

    A variant's ``features`` are null unless it satisfies ``condition``.
    """
    original_df = df.withColumnRenamed("features", "original")
    replacements = constant_array(stand_ins, "DOUBLE")
    variants_df = original_df.selectExpr(
        "*", f"explode(sequence({BASELINE_VARIANT}, {len(stand_ins) - 1})) AS feature"
    )
    features_expr = transform_indices(
        range(len(stand_ins)),
        lambda i: f"IF(feature = {i}, get({replacements}, {i}), get(original, {i}))",
    )
    return variants_df.selectExpr(
        "* EXCEPT (original)",
        f"IF({condition}, {features_expr}, NULL)::ARRAY<DOUBLE> AS features",
    )


def build_prediction_column(model: Model) -> Column:
    """Return the model's prediction for ``features``, or null if unscorable. Multiple such columns share one pass."""
    return score_dense_features(
        [model], F.expr(f"INT({can_score_sql(model)})"), col("features")
    )["prediction"]


def can_score_sql(model: Model) -> str:
    """Return a SQL predicate for whether ``model`` would give a row's ``features`` the status ``scored``."""
    has_expected_size = f"size(features) <=> {model.n_features}"
    return (
        f"{has_expected_size} AND NOT {HAS_NEGATIVE_FEATURE}"
        if model.takes_counts
        else has_expected_size
    )


def _ids(models: Sequence[Model]) -> str:
    return constant_array((model.model_id for model in models), "BIGINT")


def _model_position(models: Sequence[Model], condition: str) -> Column:
    return F.expr(f"IF({condition}, array_position({_ids(models)}, model_id), 0)")


def _case_by_model_sql(
    models: Sequence[Model],
    id_col: str,
    formula: Callable[[Model], object],
    sql_type: str,
) -> str:
    """Build a CASE expression that selects a model's formula by ``id_col``, or null if no model matches."""
    ids_by_formula: dict[object, list[int]] = {}
    for model in models:
        ids_by_formula.setdefault(formula(model), []).append(model.model_id)
    branches = " ".join(
        f"WHEN {is_in(id_col, ids)} THEN {expr}" for expr, ids in ids_by_formula.items()
    )
    return f"CASE {branches} END" if models else f"CAST(NULL AS {sql_type})"


def _requires_counts_sql(models: Sequence[Model]) -> str:
    return is_in("model_id", (model.model_id for model in models if model.takes_counts))


def _status_sql(models: Sequence[Model]) -> str:
    expected_size = _case_by_model_sql(
        models, "model_id", lambda model: model.n_features, "INT"
    )
    return f"""
        CASE WHEN features IS NULL OR size(features) != {expected_size} THEN '{INVALID_LINE}'
             WHEN {expected_size} IS NULL THEN '{NO_MODEL}'
             WHEN {_requires_counts_sql(models)} AND {HAS_NEGATIVE_FEATURE} THEN '{NEGATIVE_FEATURE}'
             ELSE '{SCORED}' END"""


def _score_variants(
    status_df: DataFrame,
    sql_models: list[Model],
    udf_models: list[Model],
    stand_ins: Sequence[float],
) -> DataFrame:
    """Score all of a row's ablation variants in one Python UDF call, then explode them into rows.

    A variant's feature array is built only for SQL formulas, or when a negative feature could change its status.
    """
    should_score = f"status IN ('{SCORED}', '{NEGATIVE_FEATURE}')"
    udf_predictions = lit(None).cast("array<double>")
    if udf_models:
        udf_predictions = score_dense_features(
            udf_models,
            _model_position(udf_models, should_score),
            col("features"),
            stand_ins,
        )["predictions"]
    is_sql_model = is_in("model_id", (model.model_id for model in sql_models))
    has_negative_replacement = is_in(
        "feature", (feature for feature, value in enumerate(stand_ins) if value < 0)
    )
    needs_recheck = f"{_requires_counts_sql(udf_models)} AND ({has_negative_replacement} OR NOT {IS_SCORED}) AND {should_score}"
    variants_df = explode_variants(
        status_df.withColumn("in_batch", udf_predictions),
        stand_ins,
        f"{is_sql_model} OR {needs_recheck}",
    )
    # This also keeps features and formulas in separate generated methods, each small enough for the JVM to compile.
    checked_df = with_columns_evaluated_once(
        variants_df,
        own_status=f"IF({needs_recheck}, {_status_sql(udf_models)}, status)",
    )
    scored_df = _apply_formulas(
        checked_df.withColumn("status", col("own_status")), sql_models
    )
    prediction = F.expr(
        f"coalesce(prediction, IF({IS_SCORED}, get(in_batch, feature + 1), NULL)) AS prediction"
    )
    return scored_df.select(*status_df.drop("features").columns, "feature", prediction)


def _apply_formulas(status_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    classifiers = [model for model in models if model.is_classifier]
    margin_formula = partial(
        formulas.margin,
        as_loop=sum(model.n_features for model in models) > formulas.MAX_COEFFICIENTS,
    )
    return status_df.selectExpr(
        "*",
        f"IF({IS_SCORED}, model_id, NULL) AS scored_by",
        f"{_case_by_model_sql(models, 'scored_by', margin_formula, 'DOUBLE')} AS margin",
        "INT(NULL) AS leaf",
        f"{_case_by_model_sql(models, 'scored_by', formulas.prediction, 'DOUBLE')} AS prediction",
        f"{_case_by_model_sql(classifiers, 'scored_by', formulas.probability, 'ARRAY<DOUBLE>')} AS probability",
    ).drop("scored_by")
