"""Tests for working directories, caching and overwriting existing output."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from featurelab.blocks import CachedArrowBatches
from featurelab.errors import InputError, RequestError
from featurelab.frames import cached, collect_bounded
from featurelab.sources import storage
from featurelab.sources.versions import VersionStore
from tests.made_up import write_text_file


@pytest.mark.parametrize("name", ["notes.txt", "part-0.snappy.parquet", "day=1"])
def test_write_folder_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("mine")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(RequestError, match="left alone"):
            storage.write_folder(spark.range(1), str(path), "json")
    assert (tmp_path / name).read_text() == "mine"


def test_iter_data_files_recurses_and_expands_globs(spark, tmp_path):
    for name in ("a b/day=1/x.txt", "a b/_SUCCESS", "a b/_temporary/y.txt", "c.txt"):
        write_text_file(tmp_path / name, ["12"])
    assert list(storage.iter_data_files(spark, f"{tmp_path}/a*")) == [
        (f"file:{tmp_path}/a b/day=1/x.txt", 3)
    ]
    assert list(storage.iter_data_files(spark, f"{tmp_path}/missing")) == []


def test_text_file_is_readable_after_manual_edit(spark, tmp_path):
    path = tmp_path / "new folder" / "labels.txt"
    storage.write_text(spark, str(path), "1\n2\n")
    path.write_text("3\n4\n")
    assert storage.read_text(spark, str(path)) == "3\n4\n"
    assert list(path.parent.iterdir()) == [path]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RequestError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_cluster_session({}))


def test_snapshot_is_published_only_when_complete(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    assert versions.latest_snapshot() is None
    with versions.snapshot() as folder:
        storage.write_text(spark, storage.join(folder, "text"), "whole")
    with pytest.raises(InterruptedError), versions.snapshot() as folder:
        storage.write_text(spark, storage.join(folder, "text"), "half")
        raise InterruptedError
    assert Path(versions.latest_snapshot(), "text").read_text() == "whole"


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(InputError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_cached_batches_respect_arrow_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 100_000)

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with CachedArrowBatches.of(session.range(100_000, numPartitions=1)) as cache:
        assert cache.sum(
            lambda batches: np.array([sum(map(len, batches)), 0.0]), 2
        ).tolist() == [100_000, 0]
        assert (
            max(
                size
                for (size,) in cache.table.mapInArrow(
                    get_batch_sizes, "size bigint"
                ).collect()
            )
            < 200_000
        )


@pytest.mark.parametrize("batch_bytes", [None, "1GB"])
def test_batch_size_is_bounded_regardless_of_partition_size(spark, batch_bytes):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if batch_bytes:
        session.conf.set(conf_key, batch_bytes)

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with CachedArrowBatches.of(session.range(2_000_000, numPartitions=1)) as cache:
        assert cache.sum(
            lambda batches: np.array([sum(map(len, batches)), 0.0]), 2
        ).tolist() == [2_000_000, 0]
        assert (
            max(
                size
                for (size,) in cache.table.mapInArrow(
                    get_batch_sizes, "size bigint"
                ).collect()
            )
            < 2_500_000
        )
    assert session.conf.get(conf_key, None) == batch_bytes


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(7)) as outer:
        with cached(outer):
            pass
        assert outer.storageLevel.useMemory
    assert not outer.storageLevel.useMemory
