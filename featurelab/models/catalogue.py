"""The eight model kinds and the parameters that a training request may set. Names follow ``pyspark.ml``."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field, replace

from featurelab.errors import RequestError

ParameterValue = int | float | str


@dataclass(frozen=True)
class Parameter:
    """Base class for model parameters. Used directly, it defines a parameter that requests cannot override."""

    default: ParameterValue | None = None

    def convert(self, value: object) -> ParameterValue | None:
        """Convert the JSON ``value`` to the parameter's type, or return ``None`` if it is invalid."""
        return None

    def describe(self) -> str:
        return "cannot be set"


@dataclass(frozen=True)
class IntegerParameter(Parameter):
    low: int = 0
    high: int = 2**31 - 1

    def convert(self, value: object) -> int | None:
        return value if type(value) is int and self.low <= value <= self.high else None

    def describe(self) -> str:
        return f"must be an integer from {self.low} to {self.high}"


@dataclass(frozen=True)
class IntervalParameter(IntegerParameter):
    """A positive interval in steps, or -1 to disable."""

    low: int = -1

    def convert(self, value: object) -> int | None:
        return super().convert(value) or None

    def describe(self) -> str:
        return "must be a positive integer, or -1 for never"


@dataclass(frozen=True)
class DecimalParameter(Parameter):
    """A float from 0 to ``high`` inclusive, with an optional exclusive lower bound ``above``."""

    high: float = math.inf
    above: float | None = None

    def convert(self, value: object) -> float | None:
        in_range = type(value) in (int, float) and 0 <= value <= min(
            self.high, sys.float_info.max
        )
        return (
            float(value)
            if in_range and (self.above is None or value > self.above)
            else None
        )

    def describe(self) -> str:
        lower = "at least 0" if self.above is None else f"above {self.above:g}"
        return f"must be a number that is {lower}" + (
            f" and at most {self.high}" if self.high < math.inf else ""
        )


@dataclass(frozen=True)
class ChoiceParameter(Parameter):
    choices: tuple[str, ...] = ()

    def convert(self, value: object) -> str | None:
        return value if value in self.choices else None

    def describe(self) -> str:
        return f"must be one of: {', '.join(self.choices)}"


@dataclass(frozen=True)
class ModelKind:
    """A model kind and its parameters. Project-level ``presets`` override defaults, and requests override both."""

    name: str
    is_classifier: bool
    parameters: dict[str, Parameter]
    presets: dict[str, ParameterValue] = field(default_factory=dict)


_REGULARISED_PARAMS = {
    "regParam": DecimalParameter(0.0),
    "elasticNetParam": DecimalParameter(0.0, high=1),
    # 10x tighter than Spark's 1e-6, for six-digit probabilities. Below this, rounding noise stalls the solver.
    "tol": DecimalParameter(1e-7),
    "maxIter": IntegerParameter(100),
    "weightCol": ChoiceParameter(None, ("weight",)),
    "fitIntercept": Parameter(),
    "standardization": Parameter(),
}
_REGULARISATION_PRESET = {"regParam": 0.1}
_CLASSIFIER_PARAMS = {"thresholds": Parameter()}
_LOGISTIC_PARAMS = {"threshold": DecimalParameter(0.5, high=1)}
_NAIVE_BAYES_PARAMS = {
    "smoothing": DecimalParameter(1.0),
    "modelType": ChoiceParameter("multinomial", ("multinomial", "bernoulli")),
}
_TREE_PARAMS = {
    "maxDepth": IntegerParameter(5, high=30),
    "maxBins": IntegerParameter(32, low=2),
    "minInstancesPerNode": IntegerParameter(1, low=1),
    "minInfoGain": DecimalParameter(0.0),
    "seed": IntegerParameter(1, low=-(2**63), high=2**63 - 1),
}
_CLASSIFICATION_TREE_PARAMS = (
    _TREE_PARAMS
    | _CLASSIFIER_PARAMS
    | {"impurity": ChoiceParameter("gini", ("gini", "entropy"))}
)
_REGRESSION_TREE_PARAMS = _TREE_PARAMS | {
    "impurity": ChoiceParameter("variance", ("variance",))
}
_SUBSAMPLING_PARAMS = {"subsamplingRate": DecimalParameter(1.0, high=1, above=0)}
_FOREST_PARAMS = {
    "numTrees": IntegerParameter(20, low=1),
    "featureSubsetStrategy": ChoiceParameter(
        "auto", ("auto", "all", "onethird", "sqrt", "log2")
    ),
}
_BOOSTING_PARAMS = {
    "maxIter": IntegerParameter(20, low=1),
    "stepSize": DecimalParameter(0.1, high=1, above=0),
    "lossType": ChoiceParameter("squared", ("squared", "absolute")),
}

MODEL_KINDS = {
    kind.name: kind
    for kind in (
        ModelKind(
            "logistic",
            True,
            _REGULARISED_PARAMS | _CLASSIFIER_PARAMS | _LOGISTIC_PARAMS,
            _REGULARISATION_PRESET,
        ),
        ModelKind("naive_bayes", True, _NAIVE_BAYES_PARAMS | _CLASSIFIER_PARAMS),
        ModelKind("tree_classifier", True, _CLASSIFICATION_TREE_PARAMS),
        ModelKind(
            "forest_classifier",
            True,
            _CLASSIFICATION_TREE_PARAMS | _SUBSAMPLING_PARAMS | _FOREST_PARAMS,
        ),
        ModelKind("linear", False, _REGULARISED_PARAMS, _REGULARISATION_PRESET),
        ModelKind("tree_regressor", False, _REGRESSION_TREE_PARAMS),
        ModelKind(
            "forest_regressor",
            False,
            _REGRESSION_TREE_PARAMS | _SUBSAMPLING_PARAMS | _FOREST_PARAMS,
        ),
        ModelKind(
            "boosted_regressor",
            False,
            _REGRESSION_TREE_PARAMS | _SUBSAMPLING_PARAMS | _BOOSTING_PARAMS,
        ),
    )
}
CLASSIFIERS = tuple(name for name, kind in MODEL_KINDS.items() if kind.is_classifier)
REGRESSORS = tuple(name for name, kind in MODEL_KINDS.items() if not kind.is_classifier)

# Additional estimator parameters that can be passed directly to the training job, but never through a submitted
# request. They have no defaults here, so Spark's defaults apply.
_SOLVER_SETTINGS = {
    "aggregationDepth": IntegerParameter(low=2),
    "maxBlockSizeInMB": DecimalParameter(),
}
_REGRESSION_SETTINGS = {
    "solver": ChoiceParameter(None, ("auto", "normal", "l-bfgs")),
    "loss": ChoiceParameter(None, ("squaredError", "huber")),
    "epsilon": DecimalParameter(above=1),
}
_TREE_SETTINGS = {
    "maxMemoryInMB": IntegerParameter(),
    "checkpointInterval": IntervalParameter(),
    "minWeightFractionPerNode": DecimalParameter(high=math.nextafter(0.5, 0)),
    "weightCol": _REGULARISED_PARAMS["weightCol"],
}
_BOOSTING_SETTINGS = {
    "featureSubsetStrategy": replace(
        _FOREST_PARAMS["featureSubsetStrategy"], default=None
    ),
    "validationTol": DecimalParameter(),
}
UNLISTED_PARAMS = dict.fromkeys(MODEL_KINDS, _TREE_SETTINGS) | {
    "logistic": _SOLVER_SETTINGS
    | {"family": ChoiceParameter(None, ("auto", "binomial", "multinomial"))},
    "linear": _SOLVER_SETTINGS | _REGRESSION_SETTINGS,
    "naive_bayes": {"weightCol": Parameter()},
    "boosted_regressor": _TREE_SETTINGS | _BOOSTING_SETTINGS,
}


def get_model_kind(name: str | None, *, with_unlisted: bool = False) -> ModelKind:
    """Look up a model kind by exact name, optionally including its ``UNLISTED_PARAMS``."""
    if name not in MODEL_KINDS:
        raise RequestError(
            f"unknown model name {name!r}; choose from {', '.join(MODEL_KINDS)}"
        )
    return (
        replace(
            MODEL_KINDS[name],
            parameters=MODEL_KINDS[name].parameters | UNLISTED_PARAMS[name],
        )
        if with_unlisted
        else MODEL_KINDS[name]
    )
