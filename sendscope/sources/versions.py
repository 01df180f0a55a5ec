"""Versioned outputs that can be replaced atomically while they are being read.

Plain Parquet has no transactions: overwriting a folder deletes the old files before the new ones
exist. Spark therefore always writes to a new folder, and a small numbered JSON manifest then
records which folders are current:

    <root>/data/written=<random>/...    immutable data files written by Spark
    <root>/_versions/0000000007.json    readers use the highest-numbered manifest

A job that stops before committing the manifest has no visible effect. Each root has one writer at
a time. An application can `release` superseded folders that it wrote itself. It never deletes any
others; `unused_folders` tells a retention job which of those it may remove.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from sendscope.operators.joins import fits_broadcast
from sendscope.operators.signed import WEIGHT_COLUMN, change
from sendscope.session import map_concurrently, sortable_split_conf
from sendscope.sources.buckets import read_buckets, write_buckets
from sendscope.sources.files import COMPRESSION, Folder, ManagedFolder

VersionMetadata = Mapping[str, Any]

# Partition labels for rows with a null date, and for an unpartitioned table.
UNDATED_LABEL = "undated"
UNPARTITIONED_LABEL = "all"

# Retain the current version and the previous one, which readers may still be using.
RETAINED_VERSIONS = 2

# A file is small if it is below both this row count and this fraction of its folder's rows.
SMALL_FILE_ROWS, SMALL_FILE_SHARE = 10_000, 0.25

# Maximum fraction of rows that a write without a shuffle may leave in small files.
MAX_SMALL_FILE_ROW_SHARE = 0.25

_WRITTEN = "written"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Folders written by this application: root -> folder -> target version number.
_managed_folders: dict[str, dict[str, int]] = defaultdict(dict)


@dataclass(frozen=True)
class Version:
    """The manifest of one snapshot: its data folders, layout and commit metadata.

    `changes` lists change data folders in version order. The last entry holds the rows changed by
    this version, or is None if it changed none.
    """

    number: int
    folders: dict[str, str]
    layout: dict[str, Any]
    notes: dict[str, Any] = field(default_factory=dict)
    indexes: dict[str, str] = field(default_factory=dict)
    changes: list[str | None] = field(default_factory=list)

    def all_folders(self) -> set[str]:
        return {
            *self.folders.values(),
            *self.indexes.values(),
            *filter(None, self.changes),
        }

    def differs_from(self, other: Version | None) -> set[str]:
        """Return the partitions added, removed or rewritten between this version and `other`."""
        folders = self.folders
        other_folders = other.folders if other else {}
        return {
            label
            for label in folders | other_folders
            if folders.get(label) != other_folders.get(label)
        }

    def with_metadata_of(self, schema: StructType) -> Version:
        """Return a copy of this table version with the column metadata from `schema`."""
        stored_schema = StructType.fromJson(self.layout["schema"])
        for column in schema:
            stored_schema[column.name].metadata = column.metadata
        return replace(self, layout=self.layout | {"schema": stored_schema.jsonValue()})


@dataclass(frozen=True)
class RowDistribution:
    """Statistics used to decide whether a write can skip the shuffle.

    Attributes:
        size: Total row count.
        strays: Number of rows that an `in_place` write would leave in small files.
        partitions: Labels of the partitions that contain rows.
    """

    size: int
    strays: int
    partitions: list[str]


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: rows go to `<name>=<label>` folders, labeled by a SQL expression.

    Attributes:
        pruned_by: A column that enables partition pruning. Each value gets a subfolder, or the
            partition's own folder if the column is also `name`. Spark then skips files for any
            filter derived from the column, such as one on the week of a date.
        bucketed_by: The bucketing key. Every partition has the same number of `buckets`.
    """

    name: str
    expression: str
    pruned_by: str | None = None
    bucketed_by: str | None = None
    buckets: int = 0

    def label(self) -> Column:
        return expr(f"coalesce(CAST({self.expression} AS STRING), '{UNDATED_LABEL}')")

    def levels(self) -> list[str]:
        """Return the partition columns, outermost first."""
        return list(dict.fromkeys(filter(None, [self.name, self.pruned_by])))

    def with_levels(self, df: DataFrame) -> DataFrame:
        if self.name == self.pruned_by:
            return df
        if self.name in df.columns:
            raise ValueError(f"The column name {self.name} is reserved for partitions")
        return df.withColumn(self.name, self.label())

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition, splitting skewed partitions and coalescing small ones."""
        return (
            self.with_levels(df).hint("rebalance", *self.levels()).select(*df.columns)
        )

    def suits(self, df: DataFrame, stats: RowDistribution | None = None) -> bool:
        """Return whether `df` can be written `in_place` with few rows ending up in small files.

        This holds for a log that is roughly in time order, and for a stored table until rewrites
        have fragmented it. `stats` is computed from `df` if not provided.
        """
        stats = stats or self.spread_of(df)
        return bool(
            stats
            and stats.size
            and stats.strays <= MAX_SMALL_FILE_ROW_SHARE * stats.size
        )

    def spread_of(self, df: DataFrame) -> RowDistribution | None:
        """Compute the row distribution of a file-backed `df` in one scan of the partition column.

        Returns None for a bucketed table, and for a small one, which is cheaper to shuffle than to
        profile.
        """
        if self.bucketed_by or fits_broadcast(df):
            return None
        assignments = self.with_levels(df).select(
            struct(*self.levels()).alias("folder"), spark_partition_id().alias("task")
        )
        file_row_counts = assignments.groupBy("folder", "task").agg(
            count("*").alias("size")
        )
        share_sql = "size / sum(size) OVER (PARTITION BY folder)"
        is_small = expr(
            f"size < {SMALL_FILE_ROWS} AND {share_sql} < {SMALL_FILE_SHARE}"
        )
        label = self.label() if self.name == self.pruned_by else col(self.name)
        totals = file_row_counts.select(
            "folder.*", "size", is_small.alias("small")
        ).agg(
            expr("nvl(sum(size), 0)"),
            expr("nvl(sum(if(small, size, 0)), 0)"),
            collect_set(label),
        )
        with sortable_split_conf(df.sparkSession):
            return RowDistribution(*totals.first())


def partition_by_week(column: str, *, pruned: bool = False) -> Partitioning:
    """Return a weekly partition spec. Set `pruned` only for a date column."""
    return Partitioning(
        "week_of", f"trunc({column}, 'week')", column if pruned else None
    )


def partition_by_day(column: str) -> Partitioning:
    return Partitioning("day_of", f"CAST({column} AS DATE)")


SENDS_BY_DAY = Partitioning("send_date", "send_date", pruned_by="send_date")
CUBE_BY_WEEK = partition_by_week("send_week", pruned=True)


class VersionedOutput:
    """Manages the numbered versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._latest: Version | None = None

    def latest(self) -> Version | None:
        """Return the current version, or None before the first commit."""
        if self._latest is None or self._versions.holds(
            _version_file_name(self._latest.number + 1)
        ):
            names = [name for name in self._versions.names() if name.endswith(".json")]
            if names:
                self._latest = self.version(int(names[-1].removesuffix(".json")))
        return self._latest

    def current(self) -> Version:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return version

    def version(self, number: int) -> Version:
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def exists(self) -> bool:
        return self.latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or an empty dict before the first commit."""
        version = self.latest()
        return version.notes if version else {}

    def new_folder(self, parent: str = "data") -> str:
        """Allocate a unique folder, relative to the root. Spark can read several as one table."""
        return self._claim(f"{parent}/{_WRITTEN}={uuid4().hex}")

    def next_number(self) -> int:
        version = self.latest()
        return version.number + 1 if version else 1

    def commit(self, draft: Version, notes: VersionMetadata | None = None) -> None:
        """Commit `draft`. Raises `FileExistsError` if another writer committed its number first."""
        manifest = json.dumps(
            asdict(draft) | {"notes": dict(notes or {})}, indent=1, default=str
        )
        self._versions.create_text(_version_file_name(draft.number), manifest)
        self._latest = Version(**json.loads(manifest))

    def unused_folders(self, keep: int = RETAINED_VERSIONS) -> list[str]:
        """List the folders referenced only by versions older than the last `keep`."""
        retained_folders = self._needed_folders(keep)
        root = Folder(self.spark, self.root)
        expired_versions = map(self.version, range(1, self.current().number - keep + 1))
        unused = (
            set().union(*(version.all_folders() for version in expired_versions))
            - retained_folders
        )
        return sorted(
            f"{self.root}/{folder}" for folder in unused if root.holds(folder)
        )

    def release(self, keep: int = RETAINED_VERSIONS) -> None:
        """Delete this application's folders that the last `keep` versions no longer reference."""
        retained_folders, owned_folders = (
            self._needed_folders(keep),
            _managed_folders[self.root],
        )
        retained_folders |= {folder.rpartition("/")[0] for folder in retained_folders}
        last_expired = self.current().number - keep
        for folder, number in list(owned_folders.items()):
            if number <= last_expired and folder not in retained_folders:
                ManagedFolder(self.spark, f"{self.root}/{folder}").discard()
                del owned_folders[folder]

    def withdraw(self, folder: str) -> None:
        """Delete a folder that this application allocated with `new_folder` but will not commit."""
        del _managed_folders[self.root][folder]
        ManagedFolder(self.spark, f"{self.root}/{folder}").discard()

    def _needed_folders(self, keep: int) -> set[str]:
        if keep < 1:
            raise ValueError("The current version must be kept")
        retained_versions = map(
            self.version, range(1, self.current().number + 1)[-keep:]
        )
        return set().union(*(version.all_folders() for version in retained_versions))

    def _claim(self, folder: str, number: int | None = None) -> str:
        _managed_folders[self.root][folder] = number or self.next_number()
        return folder


class VersionedTable(VersionedOutput):
    """A Parquet table that supports replacing multiple partitions atomically."""

    def partitioning(self) -> Partitioning:
        spec = self.current().layout["partitioning"]
        if spec is None:
            raise ValueError(f"The table in {self.root} is not partitioned")
        return Partitioning(**spec)

    def partitions(self) -> list[str]:
        return sorted(self.current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the labels of the partitions that `df` would be written to."""
        return [
            row[0]
            for row in df.select(self.partitioning().label()).distinct().collect()
        ]

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read `version` (default: current). With `partitions`, only their folders are listed."""
        version = version or self.current()
        schema = StructType.fromJson(version.layout["schema"])
        folders = [
            folder
            for label, folder in version.folders.items()
            if partitions is None or label in partitions
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        partitioning = version.layout["partitioning"] or {}
        if bucket_key := partitioning.get("bucketed_by"):
            pattern = f"{self.root}/{{{','.join(folders)}}}"
            return read_buckets(
                self.spark, pattern, schema, bucket_key, partitioning["buckets"]
            )
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not partitioning.get("pruned_by"):
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = StructType([*schema]).add(_WRITTEN, "string")
        if partitioning["name"] not in schema.names:
            read_schema.add(partitioning["name"], "string")
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.root}/data"
        )
        return reader.parquet(*paths).to(schema)

    def create(self, schema: StructType, partitioning: Partitioning) -> VersionedTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.commit(Version(1, {}, _build_table_layout(schema, partitioning)))
        return self

    def draft(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        *,
        in_place: bool = False,
    ) -> Version:
        """Stage `df` as the next version without committing it, so it can be validated first.

        Args:
            in_place: Whether to write without a shuffle; see `Partitioning.suits`.
        """
        number = self.next_number()
        layout = _build_table_layout(df.schema, partitioning)
        return Version(number, self._write(df, partitioning, in_place), layout)

    def overwrite(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        notes: VersionMetadata | None = None,
    ) -> VersionedTable:
        """Overwrite the entire table with `df`."""
        self.commit(self.draft(df, partitioning), notes)
        return self

    def draft_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        base: Version | None = None,
        *,
        in_place: bool = False,
    ) -> Version:
        """Stage an uncommitted version of `base` with `partitions` overwritten by `df`.

        Partitions that receive no rows are dropped. New columns are null in untouched partitions.
        """
        base = base or self.current()
        base_schema = StructType.fromJson(base.layout["schema"])
        schema = StructType(
            [*base_schema, *df.drop(*base_schema.names).schema.toNullable()]
        )
        written = (
            self._write(df.to(schema), self.partitioning(), in_place)
            if partitions
            else {}
        )
        unexpected = sorted(set(written) - set(partitions))
        if unexpected:
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {unexpected}"
            )
        unchanged = {
            label: folder
            for label, folder in base.folders.items()
            if label not in partitions
        }
        layout = base.layout | {"schema": schema.jsonValue()}
        return Version(
            self.next_number(), unchanged | written, layout, indexes=base.indexes
        )

    def draft_adding(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        base: Version | None = None,
        touched: Collection[str] | None = None,
    ) -> Version:
        """Stage a rewrite of the affected partitions, applying `merge_fn` to their rows plus `df`.

        Args:
            touched: The partitions that the rows of `df` belong to, if already known.
        """
        if touched is None:
            touched = self.partitions_of(df)
        combined_df = self.read(touched, base).unionByName(df, allowMissingColumns=True)
        return self.draft_partitions(merge_fn(combined_df), touched, base)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        notes: VersionMetadata | None = None,
    ) -> VersionedTable:
        """Overwrite `partitions` with `df` without rewriting any other partition."""
        self.commit(self.draft_partitions(df, partitions), notes)
        return self

    def follow(
        self,
        source: VersionedTable,
        transform: Callable[[DataFrame], DataFrame],
        *,
        row_by_row: bool = False,
    ) -> None:
        """Refresh this table to equal `transform(source)`, recomputing only changed partitions.

        `transform` must process each partition independently and preserve the partition column.
        Set `row_by_row` if it also processes each row independently. The write can then skip the
        shuffle, and a partition is not rewritten if `transform` filters out all its changed rows.
        """
        last_version = self.notes().get("source_version")
        notes = {"source_version": source.current().number}
        changed_partitions = (
            None if last_version is None else source.changed_since(last_version)
        )
        if changed_partitions == set():
            return
        partitioning = source.partitioning()
        inserted_df = None
        if row_by_row and changed_partitions and partitioning == self.partitioning():
            if (changes := source.changes_since(last_version)) is not None:
                changed_partitions, inserted_df = self._affected_by(changes, transform)
        if inserted_df is None:
            df = transform(source.read(changed_partitions))
            # These rows inherit the source's file layout, which the source keeps from fragmenting.
            in_place = (
                row_by_row and not partitioning.bucketed_by and not fits_broadcast(df)
            )
        else:
            df = self.read(changed_partitions).unionByName(
                inserted_df, allowMissingColumns=True
            )
            in_place = partitioning.suits(df)
        if changed_partitions is None:
            self.commit(self.draft(df, partitioning, in_place=in_place), notes)
        else:
            self.commit(
                self.draft_partitions(df, changed_partitions, in_place=in_place), notes
            )

    def changed_since(self, number: int) -> set[str]:
        """Return the partitions added, rewritten or removed after version `number`."""
        return self.current().differs_from(self.version(number))

    def changes_since(
        self, number: int, version: Version | None = None
    ) -> DataFrame | None:
        """Return the signed row changes since version `number`. Only keyed tables track these."""
        return None

    def _affected_by(
        self, changes: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> tuple[set[str], DataFrame | None]:
        """Return the partitions affected by source `changes`, plus the new rows if insert-only."""
        deleted_df, inserted_df = (
            transform(changes.filter(predicate).drop(WEIGHT_COLUMN))
            for predicate in (f"{WEIGHT_COLUMN} < 0", f"{WEIGHT_COLUMN} > 0")
        )
        delta_df = change(deleted_df, inserted_df).select(
            self.partitioning().label(), WEIGHT_COLUMN
        )
        partition_weights = delta_df.distinct().collect()
        is_insert_only = {weight for _, weight in partition_weights} == {1}
        return {label for label, _ in partition_weights}, (
            inserted_df if is_insert_only else None
        )

    def _write(
        self, df: DataFrame, partitioning: Partitioning | None, in_place: bool
    ) -> dict[str, str]:
        folder = self.new_folder()
        number = self.next_number()
        path = f"{self.root}/{folder}"
        if partitioning is None:
            df.write.parquet(path, compression=COMPRESSION)
            return {UNPARTITIONED_LABEL: folder}
        if not (in_place or partitioning.bucketed_by):
            df = partitioning.gathered(df)
        df = partitioning.with_levels(df)
        partition_cols = partitioning.levels()
        if bucket_key := partitioning.bucketed_by:
            write_buckets(
                df,
                path,
                bucket_key,
                partitioning.buckets,
                partition_cols,
                in_place=in_place,
            )
        else:
            with sortable_split_conf(df.sparkSession):
                df.write.parquet(
                    path, partitionBy=partition_cols, compression=COMPRESSION
                )
        prefix, written = f"{partitioning.name}=", {}
        for name in Folder(self.spark, path).names():
            if name.startswith(prefix):
                label = name.removeprefix(prefix).replace(
                    _HIVE_DEFAULT_PARTITION, UNDATED_LABEL
                )
                written[label] = self._claim(f"{folder}/{name}", number)
        return written


class DatasetBundle(VersionedOutput):
    """Named datasets, such as the sections of a report, published in one atomic commit."""

    def names(self) -> list[str]:
        return list(self.current().layout)

    def read(self, name: str) -> DataFrame:
        version = self.current()
        schema = StructType.fromJson(version.layout[name])
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/{version.folders[name]}"
        )

    def publish(
        self, datasets: Mapping[str, DataFrame], notes: VersionMetadata | None = None
    ) -> DatasetBundle:
        """Replace all previously published datasets with `datasets`."""
        number = self.next_number()
        parent = self.new_folder()
        folders = {name: f"{parent}/{name}" for name in datasets}
        map_concurrently(
            self.spark,
            lambda name: datasets[name].write.parquet(f"{self.root}/{folders[name]}"),
            datasets,
        )
        schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
        self.commit(Version(number, folders, schemas), notes)
        return self

    def export_csv(self, target: str) -> None:
        """Export each dataset as CSV to a new folder `<target>/<name>`, for spreadsheet users."""
        map_concurrently(
            self.spark,
            lambda name: write_csv(self.read(name), f"{target}/{name}"),
            self.names(),
        )


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV with a header. Whitespace is kept, as it distinguishes some sources."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def create_null_row_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a single-row DataFrame with `schema` in which every column is null."""
    return spark.range(1, numPartitions=1).select(
        *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_null_row_df(spark, schema).limit(0)


def _build_table_layout(
    schema: StructType, partitioning: Partitioning | None
) -> dict[str, Any]:
    """Build the layout metadata. The `lineage` ID is stable until the next full overwrite."""
    return {
        "lineage": uuid4().hex,
        "schema": schema.toNullable().jsonValue(),
        "partitioning": asdict(partitioning) if partitioning else None,
    }


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
