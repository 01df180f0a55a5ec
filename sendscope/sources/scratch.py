"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sendscope.session import is_local
from sendscope.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


class ScratchDir:
    """A private scratch directory, deleted on exit when used as a context manager.

    Args:
        compression: The Parquet compression codec; defaults to the session's.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None) -> None:
        self._spark = spark
        self._compression = compression
        self._folder = TemporaryFolder(spark, get_checkpoint_root(spark))

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet once and return a DataFrame that reads the copy.

        Unlike a cache, the copy cannot be recomputed differently after an executor is lost, and
        its size is known exactly, which lets later joins choose their strategy safely.
        """
        path = self.new_path()
        rows.write.parquet(path, compression=self._compression)
        return self._spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._folder.discard()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Return a materialized copy of `rows` that lasts until the application ends."""
    return ScratchDir(rows.sparkSession).materialize(rows)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage that lasts until the application ends."""
    return ScratchDir(spark).new_path()
