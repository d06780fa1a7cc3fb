import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from featurelab.frames import settings
from featurelab.llm.exact_copies import (
    STATE_STORE,
    drop_exact_duplicates,
    read_duplicates,
    track_duplicates,
)
from featurelab.sources import storage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_words

FIRST_BATCH = [
    (50, "one two"),
    (51, "one\ttwo"),
    (52, "One two"),
    (53, " one two"),
    (54, "alone"),
    *EDGE_CASE_ROWS,
]
SECOND_BATCH = [
    (5, "one \r\n two"),
    (6, "\n\none two"),
    (7, "one two"),
    (8, "long " * 99_999),
    (9, "long\n" * 99_999),
]
SECOND_BATCH += [
    (10, "long " * 99_998 + "last "),
    *((i, "many") for i in range(100, 500)),
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    groups_with_min = [
        (ids, min(ids, key=lambda doc_id: (doc_id is None, doc_id)))
        for ids in groups.values()
    ]
    return sort_rows(
        (doc_id, min_id, len(ids), doc_id == min_id)
        for ids, min_id in groups_with_min
        for doc_id in ids
    )


def read_tracked_duplicates(spark, folder):
    return sort_rows(read_duplicates(spark, folder).drop("digest").collect())


def test_tracks_duplicates_across_batches_despite_digest_collisions(spark, tmp_path):
    inbox = str(tmp_path / "in box")
    folder = str(tmp_path / "copies")
    for batch, all_rows in (
        (FIRST_BATCH, FIRST_BATCH),
        (SECOND_BATCH, FIRST_BATCH + SECOND_BATCH),
    ):
        make_documents_df(spark, batch).write.mode("append").parquet(inbox)
        track_duplicates(
            spark,
            inbox,
            folder,
            digest=lambda text: (length(text) % 3).cast("string").cast("binary"),
        )
        assert read_tracked_duplicates(spark, folder) == reference_exact_duplicates(
            all_rows
        )
    assert list((tmp_path / "copies").rglob("*.sst")), "the state is kept by RocksDB"
    assert (
        all(spark.conf.get(key, None) is None for key in STATE_STORE)
        and not spark.streams.active
    )


def test_batch_retry_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    inbox = str(tmp_path / "inbox")
    folder = str(tmp_path / "copies")
    move = storage.move
    make_documents_df(spark, FIRST_BATCH).write.parquet(inbox)

    def move_then_fail(*args):
        move(*args)
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "move", move_then_fail)
        track_duplicates(spark, inbox, folder)
    track_duplicates(spark, inbox, folder)
    assert read_tracked_duplicates(spark, folder) == reference_exact_duplicates(
        FIRST_BATCH
    )


def test_deduplication_keeps_one_full_row_per_text_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("featurelab.llm.exact_copies.MAX_BROADCAST_ROWS", 0)
    docs_df = make_documents_df(spark, FIRST_BATCH + SECOND_BATCH)
    deduped_df = drop_exact_duplicates(docs_df)
    expected = [
        5,
        6,
        7,
        8,
        10,
        52,
        54,
        100,
        900,
        902,
        903,
        904,
        905,
        906,
        906,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert sort_rows(deduped_df.select("doc_id", "row").collect()) == sort_rows(
        (doc_id, "x") for doc_id in expected
    )
    assert deduped_df.columns == docs_df.columns


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_duplicate_text_is_shuffled_only_once(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    folder = str(tmp_path / "copies")
    rows = [
        (doc_id, " ".join(random_words(doc_id % 20, 10_000, 10**12)))
        for doc_id in range(40)
    ]
    make_documents_df(spark, rows).write.parquet(inbox)
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        track_duplicates(spark, inbox, folder)
    assert read_tracked_duplicates(spark, folder) == reference_exact_duplicates(rows)
    assert (
        0.5
        < (get_shuffle_write_bytes(spark) - bytes_before)
        / sum(len(text) for _, text in rows)
        < 1.2
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_tracks_edge_case_duplicates_within_and_across_batches(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "featurelab.llm.exact_copies.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    inbox = str(tmp_path / "inbox")
    folder = str(tmp_path / "copies")
    for batch in (FIRST_BATCH * 2, SECOND_BATCH + EDGE_CASE_ROWS):
        make_documents_df(spark, batch).write.mode("append").parquet(inbox)
        track_duplicates(spark, inbox, folder)
    assert read_tracked_duplicates(spark, folder) == reference_exact_duplicates(
        FIRST_BATCH * 2 + SECOND_BATCH + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("texts", ["aab", "aabbc"])
def test_hash_key_collisions_do_not_merge_distinct_digests(
    spark, tmp_path, monkeypatch, texts
):
    inbox = str(tmp_path / "inbox")
    folder = str(tmp_path / "copies")
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: length("digest") if cols == ("digest",) else xxhash64(*cols),
    )
    make_documents_df(spark, list(enumerate(texts))).write.parquet(inbox)
    track_duplicates(spark, inbox, folder)
    assert read_tracked_duplicates(spark, folder) == reference_exact_duplicates(
        enumerate(texts)
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
