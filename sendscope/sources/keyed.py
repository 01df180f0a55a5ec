"""Upsert batches into a partitioned table by key and record changes for downstream consumers.

Ids do not encode dates, and dates get corrected, so a batch alone cannot identify the partitions
that hold its existing rows. A narrow *index* beside the table provides that lookup: an ordinary
bucketed Spark table of key hashes and partition labels, which a batch joins without shuffling the
index. It is append-only and written before the rows are committed, so it may list an extra
partition, which costs a read, but never misses one. A table bucketed by its key needs no index.

Existing rows that a batch does not affect are copied to the new files without being shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from sendscope.operators.joins import KEY_SHARES, fits_broadcast, find_hot_keys
from sendscope.operators.metrics import union_all
from sendscope.operators.screening import (
    hash_keys,
    find_duplicate_hashes,
    split_by_bloom_filter,
    find_shared_hashes,
)
from sendscope.operators.signed import WEIGHT_COLUMN, scale_weights
from sendscope.session import run_concurrently, sortable_split_conf
from sendscope.sources.buckets import (
    BUCKETS,
    compute_num_buckets,
    can_write_without_shuffle,
    read_buckets,
    write_buckets,
)
from sendscope.sources.files import COMPRESSION
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import (
    RETAINED_VERSIONS,
    VersionMetadata,
    Partitioning,
    RowDistribution,
    Version,
    VersionedTable,
    create_empty_df,
)

# A task sorts this many entries to write or join a bucket, in about 340 MB and without spilling.
KEYS_PER_BUCKET = 4_000_000

# Each merge adds a file to every bucket, so the indexes are rebuilt after this many merges.
MERGES_PER_INDEX = 200

# Up to this many keys are looked up with an IN filter, which enables bucket pruning.
MAX_LISTED_KEYS = 1000

# Takes a whole row as a struct and returns the aggregate that produces a key's merged row. If it is
# order-independent and idempotent, late or replayed batches do not affect the result.
Combine = Callable[[Column], Column]

_INDEX_SCHEMA = StructType().add("key_hash", "long").add("label", "string")


class KeyedTable(VersionedTable):
    """A table whose rows are identified by the non-null `keys`.

    Args:
        indexed: The columns to index on a full write; defaults to the first key. Every merge
            maintains all of the table's existing indexes.
        tracked: Number of versions of change history available to `changes_since`.
        keep: Number of versions that stay readable after a merge; see `release`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        indexed: Sequence[str] | None = None,
        tracked: int = 0,
        keep: int = RETAINED_VERSIONS,
    ) -> None:
        super().__init__(spark, root)
        self.keys = list(keys)
        self.indexed = list(keys[:1] if indexed is None else indexed)
        self._tracked, self._keep = tracked, keep

    def is_started(self) -> bool:
        """Return whether the table exists and has not been overwritten by a non-keyed writer."""
        return self.exists() and "indexed_in" in self.current().layout

    def create(self, schema: StructType, partitioning: Partitioning) -> KeyedTable:
        if not self.is_started():
            self.overwrite(create_empty_df(self.spark, schema), partitioning)
        return self

    def draft(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        *,
        in_place: bool = False,
        index_from: DataFrame | None = None,
        size: int | None = None,
    ) -> Version:
        """Write `rows` and their indexes as an uncommitted version.

        Args:
            index_from: A cheaper source of the same keys to build the indexes from.
            size: The row count of `rows`, if already known.
        """
        if partitioning is None:
            raise ValueError("A keyed table must be partitioned")
        write_data = partial(super().draft, rows, partitioning, in_place=in_place)
        index_source = rows if index_from is None else index_from
        return self._with_new_indexes(
            index_source, partitioning, self.indexed, write_data, size
        )

    def draft_merged(
        self,
        rows: DataFrame,
        incoming: DataFrame,
        combine: Combine,
        partitioning: Partitioning,
        *,
        in_place: bool = False,
        picks: bool = False,
    ) -> Version:
        """Draft the result of upserting `incoming` into `rows`, writing each row only once."""
        draft_rows = partial(
            super().draft, partitioning=partitioning, in_place=in_place
        )
        repartition = partitioning.gathered if in_place else _identity

        def write_data() -> Version:
            with ScratchDir(self.spark, COMPRESSION) as scratch:
                hashes = None
                if _requires_shuffle(rows, incoming, self.keys):
                    hashes = scratch.materialize(
                        find_shared_hashes(rows, incoming, self.keys[0])
                    )
                matched, unmatched = _split_by_match(
                    rows, incoming, self.keys, hashes, repartition
                )
                candidates, unique = self._to_combine(incoming, matched, scratch, picks)
                if in_place and picks and not partitioning.suits(incoming):
                    unique = repartition(unique)
                to_merge = union_all([matched, candidates])
                merged_row = combine(struct(*to_merge.columns)).alias("row")
                merged = to_merge.groupBy(*self.keys).agg(merged_row).select("row.*")
                return draft_rows(union_all([unmatched, repartition(merged), unique]))

        all_rows = union_all([rows, incoming])
        return self._with_new_indexes(all_rows, partitioning, self.indexed, write_data)

    def add_index(self, column: str) -> None:
        """Add an index on `column`, backfilling it in one scan without rewriting existing rows."""
        if column not in self.indexed:
            self.indexed.append(column)
        if not self.is_started() or column in (base := self.current()).indexes:
            return
        added = {column: self.new_folder(f"keys/{column}")}
        (write,) = self._entries(
            self.read(), self.partitioning(), added, base.layout["buckets"]
        )
        write()
        self.commit(
            replace(self._same_rows(), indexes=base.indexes | added), base.notes
        )

    def rearrange(self, partitioning: Partitioning) -> None:
        """Rewrite the table with `partitioning`. Downstream consumers see no changes."""
        base = self.current()
        draft = self.draft(self.read(), partitioning)
        layout = draft.layout | {"lineage": base.layout["lineage"]}
        self.commit(
            replace(draft, layout=layout, changes=self._changes_with(None)), base.notes
        )

    def index_entries(
        self, lookup: DataFrame, column: str, version: Version | None = None
    ) -> DataFrame:
        """Return the index entries (`key_hash`, partition `label`) matching `lookup`'s `column`."""
        version = version or self.current()
        path = f"{self.root}/{version.indexes[column]}"
        buckets = version.layout["buckets"]
        index = read_buckets(self.spark, path, _INDEX_SCHEMA, "key_hash", buckets)
        hashes = hash_keys(lookup, column)
        literals = [f"{row.key_hash}L" for row in hashes.take(MAX_LISTED_KEYS + 1)]
        if len(literals) > MAX_LISTED_KEYS:
            return _filter_by_keys(index, hashes, ["key_hash"])
        return index.filter(
            f"key_hash IN ({', '.join(literals)})" if literals else "false"
        )

    def partitions_with(
        self, lookup: DataFrame, column: str, version: Version | None = None
    ) -> set[str]:
        """Return the partitions that may contain any value of `lookup`'s `column`."""
        version = version or self.current()
        if column not in version.indexes or not version.folders:
            return set(version.folders)
        return _collect_partition_labels(self.index_entries(lookup, column, version))

    def rows_with(
        self,
        lookup: DataFrame,
        columns: list[str],
        version: Version | None = None,
        labels: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows matching `lookup` on `columns`, pruning partitions by the first column.

        Args:
            labels: The only partitions to search. Rows are prefiltered by the index entries of
                those partitions, so other lookup values, however many, add no false positives.
        """
        version = version or self.current()
        column = columns[0]
        entries = None
        if labels is None:
            labels = self.partitions_with(lookup, column, version)
        elif labels and column in version.indexes and version.folders:
            entries = self.index_entries(lookup, column, version).filter(
                col("label").isin(*labels)
            )
            labels = _collect_partition_labels(entries)
        return _split_by_match(self.read(labels, version), lookup, columns, entries)[0]

    def copy_rows_with(self, lookup: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Materialize the rows whose keys appear in `lookup`.

        Most keys of a large batch are new, so rows are prefiltered only by keys found in the index.
        """
        version, column = self.current(), self.keys[0]
        is_indexed = column in version.indexes and version.folders
        if not is_indexed or fits_broadcast(lookup.select(*self.keys)):
            return scratch.materialize(self.rows_with(lookup, self.keys))
        entries = scratch.materialize(self.index_entries(lookup, column))
        matched, _ = _split_by_match(
            self.read(_collect_partition_labels(entries)), lookup, self.keys, entries
        )
        return scratch.materialize(matched)

    def changes_since(
        self, number: int, version: Version | None = None
    ) -> DataFrame | None:
        """Return the signed change rows from version `number` to `version` (default: current).

        Return None if that exceeds the tracked history, or an untracked write happened in between.
        """
        version = version or self.current()
        offset = len(version.changes) - (version.number - number)
        if offset < 0:
            return None
        schema = StructType.fromJson(version.layout["schema"]).add(
            WEIGHT_COLUMN, "long"
        )
        paths = [
            f"{self.root}/{folder}" for folder in version.changes[offset:] if folder
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def upsert(
        self,
        rows: DataFrame,
        combine: Combine,
        notes: VersionMetadata | None = None,
        existing: DataFrame | None = None,
        *,
        picks: bool = False,
    ) -> KeyedTable:
        """Merge existing and incoming `rows` into one row per key, and write those that changed.

        Args:
            rows: The incoming batch. It is read several times, so it should be backed by files.
            existing: A materialized copy of the table's rows with those keys, if available.
            picks: Whether `combine` returns a key's only row unchanged. Such rows skip the shuffle.
        """
        with ScratchDir(self.spark, COMPRESSION) as scratch, sortable_split_conf(
            self.spark
        ):
            if existing is None:
                existing = self.copy_rows_with(rows, scratch)
            candidates, unique = self._to_combine(rows, existing, scratch, picks)
            to_merge = union_all(
                [existing.withColumn("_stored", lit(True)), candidates]
            )
            row = struct(*to_merge.drop("_stored").columns)
            merged = to_merge.groupBy(*self.keys).agg(
                combine(row).alias("_after"),
                max_by(row, "_stored").alias("_before"),
                count("_stored").alias("_copies"),
            )
            changed = merged.filter("_copies != 1 OR _after != _before")
            after = union_all([changed.select("_after.*"), unique])
            if len(self.keys) == 1:
                # Keys are now unique, so the index write can skip sampling for hot keys.
                after = after.withMetadata(self.keys[0], {KEY_SHARES: {}})
            return self._apply(
                after,
                lambda added: _filter_by_keys(existing, added, self.keys),
                scratch,
                notes,
            )

    def replace_rows(
        self, before: DataFrame, after: DataFrame, notes: VersionMetadata | None = None
    ) -> KeyedTable:
        """Replace `before`, which must hold all existing rows of the affected keys, with `after`.

        Only partitions that lose or gain a row are rewritten. `notes` are merged into the table's.
        """
        with ScratchDir(self.spark, COMPRESSION) as scratch:
            aligned_rows = union_all([before.limit(0), after])
            return self._apply(aligned_rows, lambda _: before, scratch, notes)

    def _to_combine(
        self, rows: DataFrame, existing: DataFrame, scratch: ScratchDir, picks: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Split incoming `rows` into those that need merging and those to insert unchanged."""
        return (
            split_duplicate_candidates(rows, existing, self.keys[0], scratch)
            if picks
            else (rows, rows.limit(0))
        )

    def _apply(
        self,
        after: DataFrame,
        find_replaced: Callable[[DataFrame], DataFrame],
        scratch: ScratchDir,
        notes: VersionMetadata | None,
    ) -> KeyedTable:
        """Commit a version in which `after` replaces the rows returned by `find_replaced`.

        Added and removed rows are written once, then reused by the rewrite and `changes_since`.
        """
        base = self.current()
        notes = {**base.notes, **(notes or {})}
        changes_folder = self.new_folder("changes") if self._tracked else None
        path = f"{self.root}/{changes_folder}" if changes_folder else scratch.new_path()
        added = _write_signed(after, 1, f"{path}/entering")
        removed = _write_signed(find_replaced(added), -1, f"{path}/leaving")
        if distribution := self.partitioning().spread_of(added):
            touched = sorted({*self.partitions_of(removed), *distribution.partitions})
        else:
            touched = self.partitions_of(union_all([removed, added]))
        if touched:
            self.commit(
                self._draft_changes(
                    touched, removed, added, distribution, changes_folder
                ),
                notes,
            )
            self.release(self._keep)
            return self
        if changes_folder:
            self.withdraw(changes_folder)
        if notes != base.notes:
            self.commit(self._same_rows(), notes)
        return self

    def _same_rows(self) -> Version:
        return replace(
            self.current(), number=self.next_number(), changes=self._changes_with(None)
        )

    def _draft_changes(
        self,
        touched: list[str],
        removed: DataFrame,
        added: DataFrame,
        distribution: RowDistribution | None,
        record: str | None,
    ) -> Version:
        base = self.current()
        partitioning = self.partitioning()
        steps = [partial(self._rewrite, touched, removed, added, distribution)]
        needs_reindex = base.number - base.layout["indexed_in"] >= MERGES_PER_INDEX
        if not needs_reindex:
            buckets = base.layout["buckets"]
            size = distribution.size if distribution else None
            steps += self._entries(added, partitioning, base.indexes, buckets, size)
        draft = replace(
            run_concurrently(self.spark, *steps)[0], changes=self._changes_with(record)
        )
        if needs_reindex:
            written = self.read(version=draft)
            return self._with_new_indexes(
                written, partitioning, base.indexes, lambda: draft
            )
        return draft

    def _rewrite(
        self,
        touched: list[str],
        removed: DataFrame,
        added: DataFrame,
        distribution: RowDistribution | None,
    ) -> Version:
        existing = self.read(touched)
        partitioning = self.partitioning()
        in_place = partitioning.suits(existing)
        repartition = partitioning.gathered if in_place else _identity
        _, unchanged = _split_by_match(existing, removed, self.keys, gather=repartition)
        if in_place and not partitioning.suits(added, distribution):
            added = repartition(added)
        return self.draft_partitions(
            union_all([unchanged, added]), touched, in_place=in_place
        )

    def _changes_with(self, folder: str | None) -> list[str | None]:
        return (
            [*self.current().changes, folder][-self._tracked :] if self._tracked else []
        )

    def _with_new_indexes(
        self,
        rows: DataFrame,
        partitioning: Partitioning,
        columns: Iterable[str],
        write_data: Callable[[], Version],
        size: int | None = None,
    ) -> Version:
        indexes = {column: self.new_folder(f"keys/{column}") for column in columns}

        def build_indexes() -> int:
            if not indexes:
                return 0
            row_count = rows.count() if size is None else size
            buckets = compute_num_buckets(rows, KEYS_PER_BUCKET, row_count)
            run_concurrently(
                self.spark,
                *self._entries(rows, partitioning, indexes, buckets, row_count),
            )
            return buckets

        draft, buckets = run_concurrently(self.spark, write_data, build_indexes)
        layout = draft.layout | {"buckets": buckets, "indexed_in": draft.number}
        return replace(draft, layout=layout, indexes=indexes)

    def _entries(
        self,
        rows: DataFrame,
        partitioning: Partitioning,
        indexes: dict[str, str],
        buckets: int,
        size: int | None = None,
    ) -> list[Callable[[], None]]:
        """Return one callable per index that appends the entries for `rows` to it.

        Duplicate entries are harmless, so only those that would skew a bucket are deduplicated.
        """

        def write_entries(column: str) -> None:
            entry_cols = xxhash64(column), partitioning.label()
            entries = rows.select(*entry_cols)
            in_place = False
            if not fits_broadcast(rows):
                key = col(column).cast("string")
                is_hot = key.isNull() | key.isin(
                    list(find_hot_keys(rows, column, buckets))
                )
                regular, hot = (
                    rows.filter(cond).select(*entry_cols) for cond in (~is_hot, is_hot)
                )
                # Deduplication leaves just one entry per hot key and partition.
                entries = regular.union(hot.distinct().repartition(1))
                in_place = can_write_without_shuffle(rows, buckets, size)
            path = f"{self.root}/{indexes[column]}"
            index_df = entries.toDF(*_INDEX_SCHEMA.names)
            write_buckets(index_df, path, "key_hash", buckets, in_place=in_place)

        return [partial(write_entries, column) for column in indexes]


def split_duplicate_candidates(
    rows: DataFrame, others: DataFrame, column: str, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates on `column` and rows that are definitely unique.

    Values are compared across both `rows` and `others`, shuffling only their hashes. A small batch
    is treated entirely as possible duplicates, since shuffling it is cheaper than checking it.
    """
    if fits_broadcast(rows):
        return rows, rows.limit(0)
    keys_df = rows.select(column).union(others.select(column))
    return split_by_bloom_filter(
        rows, {column: scratch.materialize(find_duplicate_hashes(keys_df, column))}
    )


def _write_signed(rows: DataFrame, weight: int, path: str) -> DataFrame:
    """Write `rows` with the given `weight`, and read them back without the weight column."""
    scale_weights(rows, weight).write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _collect_partition_labels(entries: DataFrame) -> set[str]:
    return {row.label for row in entries.select("label").distinct().collect()}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _requires_shuffle(rows: DataFrame, lookup: DataFrame, columns: list[str]) -> bool:
    """Return whether `_filter_by_keys` has to shuffle `rows`."""
    is_bucketed = BUCKETS in rows.schema[columns[0]].metadata
    return not is_bucketed and not fits_broadcast(lookup.select(*columns))


def _split_by_match(
    rows: DataFrame,
    lookup: DataFrame,
    columns: list[str],
    hashes: DataFrame | None = None,
    gather: Callable[[DataFrame], DataFrame] = _identity,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that match `lookup` and the rest, shuffling very few of the rest.

    Args:
        hashes: The `hash_keys` of first-column values that can match; by default all of `lookup`'s.
        gather: Applied to the unmatched rows that did have to be shuffled.
    """
    if not _requires_shuffle(rows, lookup, columns):
        return _filter_by_keys(rows, lookup, columns), _filter_by_keys(
            rows, lookup, columns, "left_anti"
        )
    if hashes is None:
        hashes = hash_keys(lookup, columns[0])
    else:
        lookup, _ = split_by_bloom_filter(lookup.select(*columns), {columns[0]: hashes})
    candidates, unmatched = split_by_bloom_filter(rows, {columns[0]: hashes})
    false_positives = gather(_filter_by_keys(candidates, lookup, columns, "left_anti"))
    return _filter_by_keys(candidates, lookup, columns), unmatched.union(
        false_positives
    )


def _filter_by_keys(
    rows: DataFrame, lookup: DataFrame, columns: list[str], how: str = "left_semi"
) -> DataFrame:
    keys_df = lookup.select(*columns)
    if fits_broadcast(keys_df):
        # Duplicates don't affect semi or anti joins, so a small batch skips the distinct() shuffle.
        keys_df = broadcast(keys_df)
    elif buckets := rows.schema[columns[0]].metadata.get(BUCKETS):
        # Match the bucket count, or Spark shuffles the table when the keys have more partitions.
        keys_df = keys_df.distinct().repartition(buckets, columns[0])
    else:
        keys_df = keys_df.distinct()
    return rows.join(keys_df, columns, how).select(*rows.columns)
