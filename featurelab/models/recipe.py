"""Parse a model name and a JSON object of parameter overrides into a validated training config."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from typing import NamedTuple

from featurelab.errors import RequestError
from featurelab.models.catalogue import ModelKind, ParameterValue, get_model_kind

APPLIED = "applied"
PRESET = "preset"
IGNORED = "ignored"
UNUSABLE = "unusable"

# No parameter accepts a longer integer, and Python refuses to convert very long ones.
MAX_INTEGER_LENGTH = 20


class ParameterBinding(NamedTuple):
    """The outcome of binding one request parameter. Only applied and preset parameters have a value."""

    param: str
    outcome: str
    value: ParameterValue | None = None


def _parse_overrides(params: str | None) -> dict[str, object]:
    """Parse a strict JSON object, keeping the last value of any duplicate key."""

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= MAX_INTEGER_LENGTH else float(digits)

    try:
        overrides = json.loads(
            params or "", parse_constant=reject_constant, parse_int=parse_integer
        )
    except (ValueError, RecursionError) as error:
        raise RequestError(f"the parameters are not strict JSON: {error}") from error
    if not isinstance(overrides, dict):
        raise RequestError("the parameters are not a JSON object")
    return overrides


def bind_params(kind: ModelKind, params: str | None) -> list[ParameterBinding]:
    """Bind each key of the JSON object ``params`` to a parameter of ``kind``, and add any presets not overridden."""
    overrides = _parse_overrides(params)
    bindings = [
        ParameterBinding(name, PRESET, value)
        for name, value in kind.presets.items()
        if name not in overrides
    ]
    for name, raw_value in overrides.items():
        if name in kind.parameters:
            value = kind.parameters[name].convert(raw_value)
            bindings.append(
                ParameterBinding(name, UNUSABLE if value is None else APPLIED, value)
            )
        else:
            bindings.append(ParameterBinding(name, IGNORED))
    return bindings


@dataclass(frozen=True)
class TrainingConfig:
    """A model kind, its effective ``settings``, and the unknown request keys that were ``ignored``."""

    kind: ModelKind
    settings: dict[str, ParameterValue]
    ignored: tuple[str, ...] = ()

    @classmethod
    def parse(
        cls,
        model_name: str | None,
        params: str | None = "{}",
        *,
        strict: bool = False,
        with_unlisted: bool = False,
    ) -> TrainingConfig:
        """Validate a request before any data is read. With ``strict``, unknown keys are rejected, not ignored."""
        kind = get_model_kind(model_name, with_unlisted=with_unlisted)
        bindings = bind_params(kind, params)
        ignored = tuple(name for name, outcome, _ in bindings if outcome == IGNORED)
        invalid_params = [name for name, outcome, _ in bindings if outcome == UNUSABLE]
        errors = [
            f"{name} {kind.parameters[name].describe()}" for name in invalid_params
        ]
        if strict:
            errors += [f"{kind.name} has no parameter {name!r}" for name in ignored]
        if errors:
            raise RequestError("; ".join(errors))
        defaults = {
            name: param.default
            for name, param in kind.parameters.items()
            if param.default is not None
        }
        return cls(
            kind,
            defaults
            | {name: value for name, _, value in bindings if value is not None},
            ignored,
        )

    def with_settings(self, **settings: ParameterValue) -> TrainingConfig:
        return replace(self, settings=self.settings | settings)

    def multinomial(self) -> TrainingConfig:
        """Configure a logistic model to fit separate coefficients per label, even with only one or two labels."""
        return (
            self.with_settings(family="multinomial")
            if self.kind.name == "logistic"
            else self
        )

    @property
    def is_weighted(self) -> bool:
        return "weightCol" in self.settings
