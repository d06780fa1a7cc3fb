"""Dry-run parameter binding for a table of training requests, without training any models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_type

from featurelab.errors import RequestError
from featurelab.models.catalogue import get_model_kind
from featurelab.models.recipe import bind_params

VALUE_COLUMNS = {int: "integer_value", float: "decimal_value", str: "text_value"}
BINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "param": pa.string(),
            "outcome": pa.string(),
            "integer_value": pa.int64(),
            "decimal_value": pa.float64(),
            "text_value": pa.string(),
        }
    )
)


def _binding_records(model_name: str | None, params: str | None) -> list[dict]:
    try:
        bindings = bind_params(get_model_kind(model_name), params)
    except RequestError:
        return []
    # A JSON key can contain an unpaired surrogate, which UTF-8 cannot encode.
    return [
        {"param": param.encode(errors="backslashreplace"), "outcome": outcome}
        | ({} if value is None else {VALUE_COLUMNS[type(value)]: value})
        for param, outcome, value in bindings
    ]


def _bind_batch(model_names: pa.Array, params: pa.Array) -> pa.Array:
    return pa.array(
        map(_binding_records, model_names.to_pylist(), params.to_pylist()),
        BINDINGS_TYPE,
    )


def bind_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``param`` with its ``outcome``: applied, preset, ignored or unusable.

    Requests with an unknown model or without a strict JSON object produce no rows. Validation uses the same function
    as training, because Spark's JSON functions accept non-standard JSON and cannot distinguish 3 from 3.0.
    """
    bindings = arrow_udf(_bind_batch, from_arrow_type(BINDINGS_TYPE))(
        "model_name", "params"
    )
    return (
        requests.select("request_id", "model_name", "params")
        .distinct()
        .select("request_id", inline(bindings))
    )
