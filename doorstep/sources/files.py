"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in `folder` non-recursively; return an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when files under `path` are added, removed or rewritten."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(summary.first())).encode()).hexdigest()[:16]
