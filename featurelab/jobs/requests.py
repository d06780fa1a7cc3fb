"""Process a table of training requests, running or rejecting each one. Interrupted runs can be resumed."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from contextlib import ExitStack
from itertools import batched

from pyspark.sql import DataFrame, Row

from featurelab.errors import Refusal
from featurelab.frames import cached, run_concurrently
from featurelab.jobs.training import save_training
from featurelab.models.recipe import TrainingConfig
from featurelab.operators.evaluation import compute_errors
from featurelab.operators.examples import TRAINING_COLUMNS
from featurelab.operators.training import fit
from featurelab.sources import storage
from featurelab.sources.model_store import ModelFolder

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "request_id bigint, status string, n_lines bigint, training_error double, reason string"

REQUEST_BATCH_SIZE = 256


def train_requests(
    requests: DataFrame, training_sets: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Run each request (``request_id``, ``model_name``, ``params``) once and return the outcomes.

    ``training_sets`` maps model names to parsed lines. A request's status is ``trained``, with ``n_lines`` and
    ``training_error``, or ``refused``, with a ``reason``. The model is saved to ``models/<id>``. The outcome is written
    last, to ``outcomes/<id>.json``, and a rerun with the same ``output_path`` skips requests that already have one.
    """
    spark = requests.sparkSession
    outcomes_path = storage.join(output_path, "outcomes")
    storage.make_folder(spark, outcomes_path)

    def read_outcomes() -> DataFrame:
        return spark.read.schema(OUTCOME_SCHEMA).json(outcomes_path)

    def process_request(request: Row) -> None:
        model_folder = ModelFolder(
            storage.join(output_path, "models", str(request.request_id))
        )
        try:
            outcome = _run_training_request(request, training_sets, model_folder)
        except Refusal as exc:
            log.info("refused request %d: %s", request.request_id, exc)
            outcome = {"status": "refused", "reason": str(exc)}
        record = json.dumps({"request_id": request.request_id} | outcome)
        storage.write_text(
            spark,
            storage.join(outcomes_path, f"{request.request_id}.json"),
            record + "\n",
        )

    requests = requests.select("request_id", "model_name", "params")
    pending_requests = requests.join(
        read_outcomes(), "request_id", "left_anti"
    ).distinct()
    with ExitStack() as cache_stack:
        for parsed in training_sets.values():
            cache_stack.enter_context(cached(parsed.select(*TRAINING_COLUMNS)))
        for batch in batched(pending_requests.toLocalIterator(), REQUEST_BATCH_SIZE):
            run_concurrently(spark, process_request, batch)
    return read_outcomes().join(requests, "request_id", "left_semi")


def _run_training_request(
    request: Row, training_sets: Mapping[str, DataFrame], model_folder: ModelFolder
) -> dict:
    config = TrainingConfig.parse(request.model_name, request.params)
    parsed = training_sets[config.kind.name].select(*TRAINING_COLUMNS)
    result = fit(parsed, config, request.request_id)
    save_training(parsed.sparkSession, result, *model_folder.paths)
    n_lines, error = (
        compute_errors(parsed, [result.model]).select("n_lines", "error").first()
    )
    return {"status": "trained", "n_lines": n_lines, "training_error": error}
