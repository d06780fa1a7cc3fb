"""The standard tables in a data directory, each stored as ``<name>.parquet``.

- ``sparse_lines``: labelled sparse text, the input to feature selection;
- ``binary_lines``, ``class_lines``, ``regress_lines``: training text for binary, multi-class and regression models;
- ``score_lines``, ``sparse_score_lines``: unlabelled text to be scored, tab-separated or sparse;
- ``saved_models``: models trained on historical data;
- ``train_requests``: submitted training runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from featurelab.models.catalogue import MODEL_KINDS
from featurelab.models.model import Model
from featurelab.sources import storage
from featurelab.sources.lines import IS_VALID, read_lines
from featurelab.sources.model_store import ModelFolder, load_in_groups, load_models
from featurelab.sources.sparse import parse_sparse
from featurelab.sources.tabbed import TabbedLayout, parse_tabbed

log = logging.getLogger(__name__)

N_FEATURES = 16
LAYOUTS = {
    "binary_lines": TabbedLayout(N_FEATURES, labels=(-1.0, 1.0)),
    "class_lines": TabbedLayout(N_FEATURES),
    "regress_lines": TabbedLayout(N_FEATURES),
    "score_lines": TabbedLayout(N_FEATURES, labelled=False),
}
REQUEST_SCHEMA = "request_id bigint, model_name string, params string"


def get_labelled_table(model_name: str) -> str:
    """Return the name of the table used to train and evaluate the given model type."""
    if model_name == "logistic":
        return "binary_lines"
    return "class_lines" if MODEL_KINDS[model_name].is_classifier else "regress_lines"


@dataclass(frozen=True)
class Workspace:
    """Access to a plan's input tables and output directory."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None

    def path(self, table: str) -> str:
        return storage.join(self.data_dir, f"{table}.parquet")

    def lines(self, table: str) -> DataFrame:
        return read_lines(self.spark, self.path(table))

    def parsed(self, table: str) -> DataFrame:
        """Parse all lines of a table, flagging invalid ones with a ``reason``."""
        lines = self.lines(table)
        return (
            parse_sparse(lines)
            if table == "sparse_lines"
            else parse_tabbed(lines, LAYOUTS[table])
        )

    def examples(self, table: str) -> DataFrame:
        """Return the valid parsed lines of a table."""
        return self.parsed(table).where(IS_VALID)

    def models(self, *model_names: str) -> list[Model]:
        return load_models(self.spark, self.path("saved_models"), model_names)

    def model_groups(self, *model_names: str) -> Iterator[list[Model]]:
        return load_in_groups(self.spark, self.path("saved_models"), *model_names)

    def report_on(
        self, build_report: Callable[[list[Model]], DataFrame], *model_names: str
    ) -> DataFrame:
        """Apply ``build_report`` to each group of saved models of the given types and union the results.

        Results are checkpointed between groups so that no query plan contains more than one group of models.
        """
        groups = self.model_groups(*model_names)
        report_df = build_report(next(groups, []))
        for models in groups:
            report_df = storage.checkpoint(report_df).union(build_report(models))
        return report_df

    def models_by_table(self) -> dict[str, list[Model]]:
        """Group all saved models by the labelled table for their model type."""
        by_table: dict[str, list[Model]] = {}
        for model in self.models(*MODEL_KINDS):
            by_table.setdefault(get_labelled_table(model.name), []).append(model)
        return by_table

    def requests(self) -> DataFrame:
        return self.spark.read.schema(REQUEST_SCHEMA).parquet(
            self.path("train_requests")
        )

    def output(self, *path_parts: str) -> str:
        return storage.join(self._output_root, *path_parts)

    def model_folder(self, *path_parts: str) -> ModelFolder:
        return ModelFolder(self.output(*path_parts))

    @cached_property
    def _output_root(self) -> str:
        root = self.output_dir or storage.fresh_folder(self.spark)
        log.info("writing to %s", root)
        return root
