"""Read and write bucketed Parquet tables, which join on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog, so the files are temporarily registered as a table. The
table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sendscope.session import sortable_split_conf
from sendscope.sources.files import COMPRESSION, Folder

# Metadata key that stores the bucket count on the bucketing column.
BUCKETS = "buckets"

# Without a shuffle, each task writes one file per bucket. These limits prevent many small files.
MAX_FILES_PER_BUCKET, MIN_FILE_ROWS = 100, 10_000


def compute_num_buckets(
    df: DataFrame, rows_per_bucket: int, size: int | None = None
) -> int:
    """Return a bucket count that uses all cores and keeps buckets small, capped at Spark's limit.

    Triggers `df.count()` unless the row count is passed as `size`.
    """
    spark = df.sparkSession
    size = df.count() if size is None else size
    target_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(size / rows_per_bucket)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def can_write_without_shuffle(
    df: DataFrame, buckets: int, size: int | None = None
) -> bool:
    """Return whether `df` can be written `in_place` without producing small or too many files.

    May trigger `df.count()` unless the row count is passed as `size`.
    """
    if buckets > MAX_FILES_PER_BUCKET:
        return False
    return (df.count() if size is None else size) >= buckets**2 * MIN_FILE_ROWS


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read the output of `write_buckets` from `path`, which may be a glob of several directories."""
    with _temp_bucketed_table(spark, path, schema, key, buckets) as table_name:
        return spark.table(table_name).withMetadata(key, {BUCKETS: buckets})


def write_buckets(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int,
    partitioned_by: Sequence[str] = (),
    *,
    in_place: bool = False,
) -> None:
    """Append `df` to `path`, writing one file per bucket and partition, sorted by `key`.

    Args:
        in_place: Skip the shuffle. Up to `buckets` tasks then each write their own set of files.
    """
    spark = df.sparkSession
    with _temp_bucketed_table(
        spark, path, df.schema, key, buckets, partitioned_by
    ) as table_name:
        conformed = df.to(spark.table(table_name).schema)
        output = (
            conformed.coalesce(buckets)
            if in_place
            else conformed.repartition(buckets, key)
        )
        with sortable_split_conf(spark):
            output.write.insertInto(table_name)


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    buckets: int,
    partitioned_by: Sequence[str] = (),
) -> Iterator[str]:
    table_name = f"sendscope_{uuid4().hex}"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
        f" OPTIONS (compression '{COMPRESSION}') {partition_clause}"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION :path",
        args={"path": Folder(spark, path).full_path},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
