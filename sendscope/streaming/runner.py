"""Shared streaming helpers for reading a landing folder and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sendscope.session import is_local, unless_configured
from sendscope.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as "30 minutes". If unset, the job
            processes all available files and then stops, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def read_landing_stream(
    spark: SparkSession, table: str, landing_path: str, trigger_config: Pace
) -> DataFrame:
    """Read the Parquet files arriving in `landing_path` as a stream with the schema of `table`."""
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(landing_path, recursiveFileLookup=True)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream` to `process_batch`.

    `process_batch` must be idempotent, because a micro-batch can be replayed.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, _: int) -> None:
        process_batch(batch_df)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    default_conf = {}
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so it keeps these values after the block.
    with unless_configured(spark, default_conf):
        return writer.option("checkpointLocation", checkpoint).start()
