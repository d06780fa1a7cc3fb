"""Extract the trees of a fitted ``pyspark.ml`` model, whose nodes are only accessible from its saved files."""

from __future__ import annotations

from itertools import groupby

from pyspark.ml import Model as FittedModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from featurelab.errors import RequestError
from featurelab.models.model import MAX_SIZE, Node, Tree
from featurelab.sources import storage

# The fields of Spark's saved tree nodes that are needed for prediction.
NODE_FIELDS = """
    id int, prediction double, impurityStats array<double>, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
"""


def read_trees(
    spark: SparkSession, fitted_model: FittedModel, n_classes: int
) -> tuple[Tree, ...]:
    """Return the trees of a decision tree, random forest or boosted model. ``n_classes`` is 0 for regressors."""
    is_ensemble = hasattr(type(fitted_model), "treeWeights")
    n_nodes = fitted_model.totalNumNodes if is_ensemble else fitted_model.numNodes
    if n_nodes * (len(Node._fields) + n_classes) > MAX_SIZE:
        raise RequestError(
            f"a model of {n_nodes:,} nodes is too large to score with; ask for fewer or smaller trees"
        )
    with storage.scratch_folder(spark) as folder:
        fitted_model.save(folder)
        data_path = storage.join(folder, "data")
        if is_ensemble:
            nodes_df = spark.read.schema(
                f"treeID int, nodeData struct<{NODE_FIELDS}>"
            ).parquet(data_path)
            nodes_df = nodes_df.select("treeID", "nodeData.*")
        else:
            nodes_df = (
                spark.read.schema(NODE_FIELDS)
                .parquet(data_path)
                .withColumn("treeID", lit(0))
            )
        rows = (
            nodes_df.toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
            .to_pylist()
        )
    weights = fitted_model.treeWeights if is_ensemble else [1.0]
    return tuple(
        Tree(tuple(_parse_node(row, n_classes) for row in tree_rows), weights[tree_id])
        for tree_id, tree_rows in groupby(rows, key=lambda row: row["treeID"])
    )


def _parse_node(row: dict, n_classes: int) -> Node:
    if row["leftChild"] < 0:
        return Node.of_leaf(row["impurityStats"] if n_classes else [row["prediction"]])
    split = row["split"]
    return Node(
        split["featureIndex"],
        split["leftCategoriesOrThreshold"][0],
        row["leftChild"],
        row["rightChild"],
    )
