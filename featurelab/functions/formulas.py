"""Linear and binary logistic models as Spark SQL, so that parsing and scoring run in the same generated JVM code."""

from __future__ import annotations

from featurelab.functions.sql import array, constant_array, double
from featurelab.models.model import Model

# Unrolling more terms alongside the parser makes the generated method too large for the JVM to compile.
MAX_COEFFICIENTS = 32

# Class probabilities of a binary logistic model. The positive class has index 1.
POSITIVE_PROBABILITY = "1 / (1 + exp(-margin))"
NEGATIVE_PROBABILITY = "1 / (1 + exp(margin))"


def can_express(model: Model) -> bool:
    """Return whether the model is a single weighted sum and can therefore be expressed in SQL."""
    return model.name == "linear" or model.gives_log_odds


def margin(model: Model, *, as_loop: bool) -> str:
    """Return SQL for the intercept plus the weighted sum of ``features``.

    The looped and unrolled forms sum in the same order, so their results are bit-identical.
    """
    (intercept,), (weights,) = model.intercepts, model.weights
    if as_loop:
        terms = f"zip_with({constant_array(weights, 'DOUBLE')}, features, (weight, x) -> weight * coalesce(x, 0D))"
        return f"{double(intercept)} + aggregate({terms}, 0D, (total, term) -> total + term)"
    # Non-nullable terms generate much shorter code.
    terms = (
        f"{double(weight)} * coalesce(get(features, {feature}), 0D)"
        for feature, weight in enumerate(weights)
    )
    return f"{double(intercept)} + ({' + '.join(['0D', *terms])})"


def prediction(model: Model) -> str:
    """Return SQL that derives the predicted value or label from ``margin``."""
    if not model.is_classifier:
        return "margin"
    negative, positive = map(double, model.labels)
    return f"IF(margin > {double(model.decision_margin)}, {positive}, {negative})"


def probability(model: Model) -> str:
    """Return SQL that derives both class probabilities from ``margin``, in ascending label order."""
    by_label = dict(
        zip(model.labels, (NEGATIVE_PROBABILITY, POSITIVE_PROBABILITY), strict=True)
    )
    return array(by_label[label] for label in sorted(by_label))
