"""Save and load models and their label files.

A model path is a Parquet table with one row per model. Training writes a single-row table, and a model registry uses
the same schema with multiple rows. A label file contains one label per line, in class index order.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from featurelab.errors import InputError
from featurelab.frames import collect_bounded, create_local_dataframe
from featurelab.functions.numbers import LARGEST_EXACT_INTEGER
from featurelab.models.catalogue import MODEL_KINDS
from featurelab.models.model import MAX_SIZE, Model, Node, Tree
from featurelab.sources import storage

# The last two columns are optional.
MODEL_SCHEMA = """
    model_id bigint, model_name string, label_file string, intercepts array<double>, weights array<array<double>>,
    trees array<struct<weight: double, nodes: array<struct<
        feature: int, threshold: double, left_node: int, right_node: int, leaf: array<double>>>>>,
    n_features int, params string
"""

# Fallback feature count for tree models saved without ``n_features``.
DEFAULT_N_FEATURES = 16

# Maximum number of models held in memory at once.
MAX_MODELS = 1_000

# SQL expression that computes ``Model.size`` for a row.
SIZE = f"""
    size(flatten(weights))
    + size(flatten(trees.nodes)) * ({len(Node._fields)}L + regexp_count(label_file, r'\\S+'))
"""


@dataclass(frozen=True)
class ModelFolder:
    """Folder layout for a model and its label file, used by jobs that choose their own output paths."""

    path: str

    @property
    def model_path(self) -> str:
        return storage.join(self.path, "model")

    @property
    def labels_path(self) -> str:
        return storage.join(self.path, "labels.txt")

    @property
    def features_path(self) -> str:
        """Path of the one-line feature selection report that lists the features used by a sparse-input model."""
        return storage.join(self.path, "selected_features.tsv")

    @property
    def paths(self) -> tuple[str, str]:
        return self.model_path, self.labels_path


def format_label_file(labels: Sequence[float]) -> str:
    """Format one label per line: integers without a decimal point, other values at full precision."""
    values = (
        (
            int(label)
            if label.is_integer() and abs(label) < LARGEST_EXACT_INTEGER
            else label
        )
        for label in labels
    )
    return "".join(f"{label}\n" for label in values)


def parse_label_file(text: str) -> tuple[float, ...]:
    try:
        labels = tuple(float(line) for line in text.split())
    except ValueError as error:
        raise InputError(
            f"a label file must hold one number per line: {error}"
        ) from error
    if len(set(labels)) < len(labels):
        raise InputError("a label file must not repeat a label")
    return labels


def save_model(
    spark: SparkSession, model: Model, model_path: str, labels_path: str | None = None
) -> None:
    """Save a model with its effective parameters and, for a classifier, its label file. Overwrites existing output."""
    save_models(spark, [model], model_path)
    if model.is_classifier and labels_path is not None:
        storage.write_text(spark, labels_path, format_label_file(model.labels))


def save_models(spark: SparkSession, models: Sequence[Model], model_path: str) -> None:
    """Save a table of models, each with its own labels."""
    storage.write_folder(
        create_local_dataframe(spark, map(_to_row, models), MODEL_SCHEMA),
        model_path,
        "parquet",
    )


def read_model_table(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(model_path)


def load_models(
    spark: SparkSession,
    model_path: str,
    names: Collection[str] = MODEL_KINDS,
    labels_path: str | None = None,
) -> list[Model]:
    """Load all matching models at once. Raises ``InputError`` if they exceed a single ``load_in_groups`` batch."""
    batches = load_in_groups(spark, model_path, *names, labels_path=labels_path)
    models = next(batches, [])
    if next(batches, None):
        raise InputError(
            f"found more than {MAX_MODELS:,} models or {MAX_SIZE:,} numbers in {model_path}"
        )
    return models


def load_in_groups(
    spark: SparkSession,
    model_path: str,
    *names: str,
    labels_path: str | None = None,
    relabel: bool = False,
) -> Iterator[list[Model]]:
    """Yield models of the given kinds in ID order, in batches bounded by ``MAX_MODELS`` and ``MAX_SIZE``.

    In a multi-model table, each model uses its own labels and ``labels_path`` is ignored. For a single classifier,
    the label file must match the saved labels, unless ``relabel`` is set to override them.
    """
    models_df = read_model_table(spark, model_path)
    index = (
        models_df.selectExpr("model_id", "model_name", f"{SIZE} AS size")
        .toArrow()
        .sort_by("model_id")
        .to_pylist()
    )
    if relabel and len(index) > 1:
        raise InputError(
            f"one label file cannot relabel the {len(index)} models of {model_path}"
        )
    batches, remaining_capacity = [], 0
    for entry in (entry for entry in index if entry["model_name"] in names):
        if (
            not batches
            or entry["size"] > remaining_capacity
            or len(batches[-1]) == MAX_MODELS
        ):
            batches.append([])
            remaining_capacity = MAX_SIZE
        batches[-1].append(entry["model_id"])
        remaining_capacity -= entry["size"]
    for ids in batches:
        models = _collect_models(
            models_df.where(
                col("model_name").isin(*names)
                & col("model_id").between(ids[0], ids[-1])
            )
        )
        use_label_file = labels_path is not None and len(index) == 1
        yield (
            [_with_label_file(spark, *models, labels_path, relabel=relabel)]
            if use_label_file
            else models
        )


def _collect_models(models_df: DataFrame) -> list[Model]:
    return sorted(
        map(_from_row, collect_bounded(models_df, MAX_MODELS, "models")),
        key=lambda model: model.model_id,
    )


def _with_label_file(
    spark: SparkSession, model: Model, labels_path: str, *, relabel: bool
) -> Model:
    if not model.is_classifier:
        return model
    labels = parse_label_file(storage.read_text(spark, labels_path))
    if len(labels) != len(model.labels):
        raise InputError(
            f"model {model.model_id} has {len(model.labels)} classes, but the label file {len(labels)}"
        )
    if labels != model.labels and not relabel:
        raise InputError(
            f"the label file {labels_path} is not the one that model {model.model_id} was saved with"
        )
    return replace(model, labels=labels)


def _to_row(model: Model) -> tuple:
    if model.size > MAX_SIZE:
        raise InputError(
            f"a model of {model.size:,} numbers is too large to score with"
        )
    trees = [
        {"weight": tree.weight, "nodes": [node._asdict() for node in tree.nodes]}
        for tree in model.trees
    ]
    labels = format_label_file(model.labels)
    params = json.dumps(model.params, sort_keys=True)
    return (
        model.model_id,
        model.name,
        labels,
        model.intercepts,
        model.weights,
        trees,
        model.n_features,
        params,
    )


def _from_row(row: Row) -> Model:
    def parse_node(node_row: Row) -> Node:
        return Node(
            node_row.feature,
            node_row.threshold,
            node_row.left_node,
            node_row.right_node,
            tuple(node_row.leaf),
        )

    return Model(
        name=row.model_name,
        n_features=row.n_features
        or (len(row.weights[0]) if row.weights else DEFAULT_N_FEATURES),
        labels=parse_label_file(row.label_file),
        intercepts=row.intercepts,
        weights=row.weights,
        trees=tuple(
            Tree(tuple(map(parse_node, tree.nodes)), tree.weight) for tree in row.trees
        ),
        params=json.loads(row.params or "{}"),
        model_id=row.model_id,
    )
