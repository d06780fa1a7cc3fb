"""Incremental mutual information between each feature and the label, over a stream of sparse lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featurelab.frames import cached, create_local_dataframe
from featurelab.functions.entropy import round_score
from featurelab.operators.information import (
    ValueCounts,
    count_values,
    feature_information,
)
from featurelab.sources import storage
from featurelab.sources.lines import IS_VALID
from featurelab.sources.sparse import parse_sparse
from featurelab.sources.versions import VersionStore
from featurelab.streaming.inbox import start

SCORES_SCHEMA = "feature int, n_nonzero bigint, relevance double"


def track_relevance(
    lines_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the relevance scores of all features after each micro-batch; see ``read_latest_relevance``.

    The state is a count per feature, non-zero value and label. Counts of zeros are derived from the label totals, so
    a feature that first appears late is correctly treated as 0 in all earlier lines.
    """

    def publish_scores(counts_df: DataFrame, _: int) -> None:
        with cached(counts_df), _get_version_store(
            counts_df.sparkSession, output_path
        ).snapshot() as folder:
            scores_df = feature_information(ValueCounts.of_stored(counts_df))
            scores_df.selectExpr(
                "feature", "n_nonzero", f"{round_score('relevance')} AS relevance"
            ).write.parquet(folder)

    counts_df = count_values(parse_sparse(lines_df).where(IS_VALID))
    return start(
        counts_df.writeStream.outputMode("complete").foreachBatch(publish_scores),
        output_path,
        interval,
    )


def read_latest_relevance(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest published relevance scores, or return an empty DataFrame if there are none."""
    folder = _get_version_store(spark, output_path).latest_snapshot()
    return (
        spark.read.schema(SCORES_SCHEMA).parquet(folder)
        if folder
        else create_local_dataframe(spark, [], SCORES_SCHEMA)
    )


def _get_version_store(spark: SparkSession, output_path: str) -> VersionStore:
    return VersionStore(spark, storage.join(output_path, "scores"))
