"""Hyperparameter grid search with cross-validation. Folds are assigned by ``line_no``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from featurelab.errors import InputError
from featurelab.frames import aggregate, cached, run_concurrently
from featurelab.functions import splits
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.operators import ridge
from featurelab.operators.evaluation import ACCURACY, RMSE
from featurelab.operators.examples import TRAINING_COLUMNS, get_feature_count
from featurelab.operators.scoring import score_with_requested_model
from featurelab.operators.training import TrainingResult, fit

# Each fold requires another forest fit, so use the low default of ``CrossValidator`` in ``pyspark.ml``.
N_FOREST_FOLDS = 3


class ForestParams(NamedTuple):
    depth: int
    n_trees: int

    def applied_to(self, recipe: TrainingConfig) -> TrainingConfig:
        return recipe.with_settings(maxDepth=self.depth, numTrees=self.n_trees)


def tune_ridge(
    examples_df: DataFrame, penalties: Sequence[float], n_folds: int = splits.N_FOLDS
) -> tuple[TrainingResult, dict[float, float]]:
    """Return the linear model refitted on all rows with the best penalty, and the validation RMSE of each penalty.

    Ties go to the strongest penalty. A single pass covers all folds, all penalties and the final model, unless there
    are too many features to compute co-moments, in which case each model is fitted separately.
    """
    grid = {
        penalty: TrainingConfig.parse("linear").with_settings(regParam=penalty)
        for penalty in penalties
    }
    examples_df, n_features = _assign_folds(examples_df, n_folds), get_feature_count(
        examples_df
    )

    def select_best_config(rmse_by_penalty: dict[float, float]) -> TrainingConfig:
        return grid[
            min(
                rmse_by_penalty,
                key=lambda penalty: (rmse_by_penalty[penalty], -penalty),
            )
        ]

    if n_features > ridge.MAX_FEATURES:
        with cached(examples_df):
            rmse_by_penalty = _cross_validate(examples_df, grid, RMSE)
            return (
                fit(examples_df, select_best_config(rmse_by_penalty)),
                rmse_by_penalty,
            )
    moments = ridge.FoldMoments.of(examples_df, n_features, n_folds=n_folds)
    _validate_fold_count(len(moments.by_fold))
    rmse_by_penalty = {penalty: moments.held_out_rmse(penalty) for penalty in penalties}
    return (
        TrainingResult(
            moments.model(select_best_config(rmse_by_penalty)),
            moments.n_lines,
            {},
            moments.left_out,
        ),
        rmse_by_penalty,
    )


def tune_forest(
    examples_df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    params: str = "{}",
    n_folds: int = N_FOREST_FOLDS,
) -> tuple[TrainingResult, dict[ForestParams, float]]:
    """Return the best forest classifier refitted on all rows, and the validation accuracy per depth and tree count.

    ``params`` holds additional overrides. Ties go to the lowest depth, then the fewest trees.
    """
    base_config = TrainingConfig.parse("forest_classifier", params)
    param_combinations = (
        ForestParams(*values) for values in product(depths, tree_counts)
    )
    grid = {
        forest_params: forest_params.applied_to(base_config)
        for forest_params in param_combinations
    }
    with cached(_assign_folds(examples_df, n_folds)) as examples_df:
        accuracies = _cross_validate(examples_df, grid, ACCURACY)
        best_params = min(
            accuracies,
            key=lambda forest_params: (-accuracies[forest_params], forest_params),
        )
        return fit(examples_df, grid[best_params]), accuracies


def _cross_validate[Cell](
    examples_df: DataFrame, grid: Mapping[Cell, TrainingConfig], metric_sql: str
) -> dict[Cell, float]:
    """Fit one model per config and held-out fold concurrently on the cached input, then evaluate all in one pass."""
    folds = [fold for (fold,) in examples_df.select("fold").distinct().collect()]
    _validate_fold_count(len(folds))
    grid_keys = list(grid)

    def fit_candidate(model_id: int) -> Model:
        fold, grid_index = divmod(model_id, len(grid_keys))
        return fit(
            examples_df.where(f"fold != {fold}"),
            grid[grid_keys[grid_index]],
            model_id,
            cache=False,
        ).model

    model_ids = [
        fold * len(grid_keys) + grid_index
        for fold in folds
        for grid_index in range(len(grid_keys))
    ]
    candidates = run_concurrently(examples_df.sparkSession, fit_candidate, model_ids)
    exploded_df = examples_df.selectExpr(
        "*", f"explode(sequence(0, {len(grid_keys) - 1})) AS cell"
    )
    scored_df = score_with_requested_model(
        exploded_df.selectExpr("*", f"fold * {len(grid_keys)} + cell AS model_id"),
        candidates,
    )
    return {
        grid_keys[grid_index]: metric_value
        for grid_index, metric_value in sorted(
            aggregate(scored_df, ["cell"], result=metric_sql).collect()
        )
    }


def _assign_folds(examples_df: DataFrame, n_folds: int) -> DataFrame:
    return examples_df.selectExpr(
        f"{splits.fold_index(n_folds)} AS fold", *TRAINING_COLUMNS
    )


def _validate_fold_count(n_folds: int) -> None:
    if n_folds < 2:
        raise InputError(
            f"cross-validation needs lines in at least two folds, but found {n_folds}"
        )
