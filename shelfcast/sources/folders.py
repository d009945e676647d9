"""Path utilities for any Hadoop-compatible file system, and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders made in the current block"
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified URI, which resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. That folder alone is removed when the application ends."""
    scratch_dir = make_folder(
        spark, f"{_checkpoint_folder(spark).rstrip('/')}/shelfcast-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories this thread creates within the ``with`` block when the block exits.

    Streaming jobs need this because they cannot defer cleanup until the application exits.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for file_system, hadoop_path in (
            _resolve_hadoop_path(spark, scratch_dir) for scratch_dir in scratch_dirs
        ):
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result in a scratch Parquet table that survives executor loss.

    Downstream queries get column pruning and accurate size statistics. In a join, the result is therefore broadcast
    only if it is below Spark's broadcast threshold; otherwise it is reshuffled, which lets Spark split skewed keys.
    """
    spark = rows.sparkSession
    path = make_scratch_folder(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _enable_checkpoints(spark: SparkSession) -> None:
    checkpoint_dir = _checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate its lineage.

    Unlike ``materialize``, this preserves partitioning and ordering.
    """
    _enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def cache_blocks(blocks: RDD) -> RDD:
    """Lazily cache iterative training state, uncompressed because every iteration reads all of it."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def checkpoint_blocks(blocks: RDD) -> RDD:
    """Cache iterative training state and checkpoint it to shared storage so lost partitions can be recovered."""
    _enable_checkpoints(SparkSession.active())
    cache_blocks(blocks).checkpoint()
    blocks.count()
    return blocks


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
