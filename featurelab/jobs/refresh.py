"""Retrain saved models on new data, and promote the challengers that outperform them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from featurelab.errors import NoExamplesError
from featurelab.frames import run_concurrently
from featurelab.functions.splits import IS_TEST_ROW
from featurelab.models.model import Model
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.evaluation import compute_errors
from featurelab.operators.examples import TRAINING_COLUMNS
from featurelab.operators.training import fit_models
from featurelab.sources.model_store import save_models
from featurelab.sources.versions import VersionStore


class ModelComparison(NamedTuple):
    """Test results for a saved model and its challenger. With no test rows, errors are None and the model is kept."""

    model_id: int
    n_train: int
    n_test: int
    old_error: float | None
    new_error: float | None
    replaced: bool


def refresh_models(
    models_by_dataset: Mapping[DataFrame, Sequence[Model]], registry: VersionStore
) -> list[ModelComparison]:
    """Train a challenger for each model with its kind's defaults, and publish the better of the two under the same id.

    The keys of ``models_by_dataset`` are labelled examples, split 80/20 into training and test sets. The selected
    models, each with its own labels, are saved as one new ``registry`` snapshot, which ``predict`` accepts as a model
    path. Previously saved models are never modified, and an interrupted or rejected run publishes nothing.
    """
    results_per_dataset = run_concurrently(
        registry.spark,
        lambda item: _evaluate_challengers(*item),
        models_by_dataset.items(),
    )
    results = list(chain.from_iterable(results_per_dataset))
    with registry.snapshot() as snapshot_path:
        save_models(
            registry.spark, [best_model for _, best_model in results], snapshot_path
        )
    return [comparison for comparison, _ in results]


def _evaluate_challengers(
    examples: DataFrame, models: Sequence[Model]
) -> list[tuple[ModelComparison, Model]]:
    """Train one challenger per model kind, then evaluate challengers and saved models in one pass over the test set."""
    model_names = sorted({model.name for model in models})
    training_examples = examples.where(f"NOT {IS_TEST_ROW}").select(*TRAINING_COLUMNS)
    challengers = fit_models(
        training_examples, [TrainingConfig.parse(name) for name in model_names]
    )
    if untrained := set(model_names) - {
        challenger.model.name for challenger in challengers
    }:
        raise NoExamplesError(
            f"no line is left to train {', '.join(sorted(untrained))} on"
        )

    candidates = [*(challenger.model for challenger in challengers), *models]
    indexed_models = [
        replace(model, model_id=index) for index, model in enumerate(candidates)
    ]
    metrics = {
        index: (n, error)
        for index, n, error in compute_errors(
            examples.where(IS_TEST_ROW), indexed_models
        ).collect()
    }
    results = []
    for index, model in enumerate(models, start=len(challengers)):
        challenger = challengers[model_names.index(model.name)]
        (n_test, old_error), (_, new_error) = metrics.get(
            index, (0, None)
        ), metrics.get(challenger.model.model_id, (0, None))
        is_better = n_test > 0 and new_error < old_error
        best_model = (
            replace(challenger.model, model_id=model.model_id) if is_better else model
        )
        results.append(
            (
                ModelComparison(
                    model.model_id,
                    challenger.n_lines,
                    n_test,
                    old_error,
                    new_error,
                    is_better,
                ),
                best_model,
            )
        )
    return results
