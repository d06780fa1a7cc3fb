"""Tests for the off-heap memory usage of the text operators. All texts are synthetic."""

import platform
import re
from collections import deque
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from featurelab.blocks import BATCH_BYTES_SETTING
from featurelab.llm import language, near_copies, packing, queries
from featurelab.llm.tokenizing import Tokenizer
from tests.llm.corpus import make_documents_df, random_words

needs_glibc = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other C libraries cannot be trimmed"
)


@pytest.fixture
def fussy_docs(spark):
    """Return a single-partition DataFrame with 9 MB of text that raises if sent to Python in large Arrow batches."""

    def reject_large_batches(batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    columns = (
        "id AS doc_id",
        "repeat('the wind ', 500) AS text",
        "'en' AS lang",
        "'web' AS source",
        "4500L AS n_chars",
    )
    docs_df = spark.range(2_000, numPartitions=1).selectExpr(*columns)
    return docs_df.mapInArrow(reject_large_batches, docs_df.schema)


@pytest.mark.parametrize(
    "operator", [near_copies.group_near_copies, queries.packing_list]
)
def test_operators_read_every_text_in_small_batches(spark, fussy_docs, operator):
    original_setting = spark.conf.get(BATCH_BYTES_SETTING, None)
    assert sorted(row.doc_id for row in operator(fussy_docs).collect()) == list(
        range(2_000)
    )
    assert spark.conf.get(BATCH_BYTES_SETTING, None) == original_setting


def test_language_model_training_reads_small_batches(fussy_docs):
    assert language.train_language_model(fussy_docs).languages == ("en",)


def test_pipeline_reads_small_batches(spark, fussy_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_documents", lambda *_: fussy_docs)
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [0]


def measure_retained_mb(map_fn):
    """Return the growth in anonymous RSS, in MB, after an 8 MB task compared with a single-row task."""
    texts = [" ".join(random_words(seed, 800, n_kinds=1_000)) for seed in range(2_000)]
    batch = pa.record_batch(
        {
            "doc_id": range(2_000),
            "document": range(2_000),
            "text": texts,
            "lang": ["en"] * 2_000,
        }
    )

    def measure_rss_after(input_batch):
        deque(map_fn(iter([input_batch])), maxlen=0)
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    baseline_mb = measure_rss_after(batch[:1])
    return measure_rss_after(batch) - baseline_mb


@needs_glibc
def test_word_counting_releases_memory():
    assert measure_retained_mb(language._count_words) < 10


@needs_glibc
def test_shingling_and_tokenizing_release_memory(spark, monkeypatch):
    docs_df = make_documents_df(spark, [])
    tokenizer = Tokenizer.load(spark, "word_bpe_49k.json", by_words=True)
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, map_fn, schema: map_fn)
    assert measure_retained_mb(near_copies._shingle_documents(docs_df, 5, 1)) < 10
    assert (
        measure_retained_mb(packing.tokenize_and_chunk(docs_df, tokenizer, 4096, 1))
        < 10
    )
