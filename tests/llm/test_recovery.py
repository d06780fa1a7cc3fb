"""Test that multi-pass operators recover from losing all executor state and clean up their staging tables."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from featurelab.llm.mixing import MixConfig, plan_mix
from featurelab.llm.near_copies import group_near_copies
from featurelab.llm.repeated_lines import drop_repeated_lines
from featurelab.llm.repeated_passages import drop_repeated_passages
from featurelab.sources import storage
from tests.llm.corpus import make_documents_df, sort_rows, random_words

OPERATORS = {
    "near copies": group_near_copies,
    "lines": drop_repeated_lines,
    "passages": drop_repeated_passages,
    "mix": partial(plan_mix, mix=MixConfig({"a": 1, "b": 2})),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_block_and_shuffle_loss_before_every_pass(
    spark, tmp_path, monkeypatch, name
):
    rows = [
        (i, " ".join(random_words(min(i, 20), 60)) + f"\nend {i}", "ab"[i % 2])
        for i in range(40)
    ]
    docs_df = make_documents_df(
        spark, rows, "doc_id bigint, text string, source string"
    )
    jsc = spark.sparkContext._jsc
    original_fresh_folder = storage.fresh_folder
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        storage,
        "fresh_folder",
        lambda _, inside=None: original_fresh_folder(spark, inside or str(tmp_path)),
    )
    expected = OPERATORS[name](docs_df).collect()

    def inject_executor_loss(action):
        def wrapper(*args):
            spark_env = jsc.sc().env()
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return action(*args)

        return wrapper

    for cls, method_name in (
        (DataFrameWriter, "parquet"),
        (type(docs_df), "checkpoint"),
        (type(docs_df), "collect"),
    ):
        monkeypatch.setattr(
            cls, method_name, inject_executor_loss(getattr(cls, method_name))
        )
    assert sort_rows(OPERATORS[name](docs_df).collect()) == sort_rows(expected)
    assert not list(tmp_path.iterdir()) and spark.conf.getAll == original_conf
