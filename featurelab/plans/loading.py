"""Getting raw lines into shape: typed tables, quarantines, class indices and format conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.functions.numbers import format_double
from featurelab.jobs import ingest
from featurelab.jobs.exports import export_as_sparse
from featurelab.operators.labels import build_label_index, with_class_index
from featurelab.plans.tables import LAYOUTS, N_FEATURES, Workspace
from featurelab.sources.lines import write_lines


def load_sparse_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the feature selection input once and save it as labelled sparse vectors with a common dimension."""
    workspace = Workspace(spark, data_dir, output_dir)
    ingest.ingest_sparse(
        spark, workspace.path("sparse_lines"), workspace.output("sparse_table")
    )
    return ingest.read_sparse_table(spark, workspace.output("sparse_table"))


def load_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the regression training text into a Parquet table of labels, weights and features."""
    return _load_tabbed(
        Workspace(spark, data_dir, output_dir), "regress_lines", "training_table"
    )


def load_scoring_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the scoring text into a Parquet table of feed ids and features for reuse across models."""
    return _load_tabbed(
        Workspace(spark, data_dir, output_dir), "score_lines", "scoring_table"
    )


def reject_sparse_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid sparse lines and return their locations and reasons. With ``strict``, raise if any exist."""
    workspace = Workspace(spark, data_dir, output_dir)
    ingest.quarantine_sparse(
        spark,
        workspace.path("sparse_lines"),
        workspace.output("quarantine"),
        strict=strict,
    )
    return spark.read.parquet(workspace.output("quarantine")).select(
        "line_id", "file_name", "line_no", "reason"
    )


def reject_tabbed_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid training and scoring lines and return the reasons. With ``strict``, raise if any exist."""
    workspace = Workspace(spark, data_dir, output_dir)
    sources = {
        table: (workspace.path(table), layout) for table, layout in LAYOUTS.items()
    }
    ingest.quarantine_tsv(spark, sources, workspace.output("quarantine"), strict=strict)
    return spark.read.parquet(workspace.output("quarantine")).select(
        "source", "line_id", "reason", "bad_cell"
    )


def label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the class labels by descending frequency and write them as text in that order."""
    workspace = Workspace(spark, data_dir, output_dir)
    label_index_df = build_label_index(workspace.examples("class_lines"))
    labels_df = label_index_df.orderBy("class_index").selectExpr(
        f"{format_double('label')} AS line"
    )
    write_lines(labels_df, workspace.output("labels"))
    return label_index_df


def index_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each training row's label with its class index and write the index-to-label mapping."""
    examples_df = Workspace(spark, data_dir).examples("class_lines")
    indexed_df = with_class_index(
        examples_df, label_dictionary(spark, data_dir, output_dir)
    )
    return indexed_df.select("line_id", "class_index", "weight", "features")


def export_sparse_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the binary classification training set as sparse text for feature selection."""
    workspace = Workspace(spark, data_dir, output_dir)
    return export_as_sparse(
        workspace.examples("binary_lines"), N_FEATURES, workspace.output("sparse_text")
    )


def _load_tabbed(workspace: Workspace, table: str, output_name: str) -> DataFrame:
    ingest.ingest_tsv(
        workspace.spark,
        workspace.path(table),
        workspace.output(output_name),
        LAYOUTS[table],
    )
    return workspace.spark.read.parquet(workspace.output(output_name))
