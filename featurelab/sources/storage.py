"""Utilities for small files and working folders on any Spark-supported file system (local, HDFS, object stores)."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from featurelab.errors import RequestError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's part file extension for each output format.
EXTENSIONS = {"json": "json", "parquet": "parquet", "text": "txt"}
HIDDEN_PREFIXES = (".", "_")


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw file system locally: Hadoop's checksum sidecar files would make a file unreadable once it is edited.
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each non-hidden file under a path or glob. Lazy, since there may be millions."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        yield from _iter_visible_files(fs, status)


def _iter_visible_files(files, status) -> Iterator[tuple[str, int]]:
    if status.isFile():
        yield status.getPath().toString(), status.getLen()
        return
    children = files.listStatusIterator(status.getPath())
    while children.hasNext():
        child = children.next()
        if not child.getPath().getName().startswith(HIDDEN_PREFIXES):
            yield from _iter_visible_files(files, child)


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within the same file system. The destination must not exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or concatenate a folder's files in name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isDirectory(hadoop_path):
        return "".join(
            read_text(spark, join(path, name)) for name in list_names(spark, path)
        )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small file by renaming a temporary file, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def write_folder(
    df: DataFrame, folder: str, file_format: str, *partition_by: str
) -> None:
    """Write ``df`` to ``folder``, overwriting existing output.

    Raises ``RequestError`` if the path contains anything other than Spark output in the same format, to prevent data
    loss when the wrong path is passed.
    """
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, folder)
    output_pattern = re.compile(
        rf"part-.*\.{EXTENSIONS[file_format]}.*|({'|'.join(partition_by)})=.*"
    )
    if fs.isFile(hadoop_path) or not all(
        map(output_pattern.fullmatch, list_names(df.sparkSession, folder))
    ):
        raise RequestError(
            f"{folder} holds something other than earlier {file_format} output, and is left alone"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.format(file_format).partitionBy(*partition_by).save(folder)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RequestError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="featurelab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, inside: str | None = None) -> str:
    """Return a unique folder path under ``inside``, or under the shared folder by default."""
    return join(inside or join(shared_folder(spark), "featurelab"), uuid.uuid4().hex)


@contextmanager
def scratch_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Yield a temporary path from ``fresh_folder`` and delete it on exit."""
    folder = fresh_folder(spark, inside)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
