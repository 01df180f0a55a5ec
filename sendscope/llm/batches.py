"""Helpers for passing Spark rows to NumPy in size-bounded Arrow batches and summing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    inline_outer,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from sendscope.llm.arrays import list_array, slices_by_weight, run_offsets

# Small enough that the intermediate arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19

# With Spark's default of 64 MB, each task uses several times that much off-heap memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20

ArrowMapFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. It is not restored, because evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would otherwise hold indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(df: DataFrame, func: ArrowMapFunc, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on text rows with small batches, releasing memory after each task."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def add_text_columns(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], pa.RecordBatch],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Add or replace the columns that `compute_columns` returns for each batch of texts."""

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (compute_columns(texts).to_struct_array() for texts in batches)
        release_memory()

    set_default_arrow_batch_size(docs.sparkSession)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    struct_col = arrow_udf(compute_structs, schema)(
        make_valid_utf8(col("text").cast("string"))
    )
    # A generator expression evaluates the UDF only once, even if later steps filter on its fields.
    return docs.drop(*column_types).select("*", inline_outer(array(struct_col)))


def text_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield slices of `texts` within both limits. An oversized text gets its own slice, unsplit."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_weight(np.maximum(sizes, max_bytes // max_rows), max_bytes)


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 2048,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by row count and by the size of the `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_bytes`."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        """Merge and clear the buffer, keeping no reference so the consumer can free the result."""
        merged = pa.concat_batches(buffer)
        buffer.clear()
        return merged

    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` so no group is split, yielding each batch and its group offsets.

    Unlike a grouped map, this processes thousands of small groups in one call. The caller must
    bound the group size.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(*columns(batch, *keys))[:-1]
        carryover = [batch.slice(offsets[-1])]
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    for batch in carryover:
        yield batch, np.array([0, len(batch)])


TILE_KEYS = ("scope", "query_block", "target_block")


def build_tiles(
    queries: DataFrame, targets: DataFrame, id_col: str, block_size: int
) -> DataFrame:
    """Partition `queries` and `targets` into size-bounded tiles for a blocked cross join per scope.

    Both inputs have the same columns, including `scope` and the scope's `n_queries` and
    `n_targets`. Each query-target pair in a scope appears in exactly one tile. The result is sorted
    by `TILE_KEYS` within partitions, with each tile's targets before its `is_query` rows. Rows with
    the same `id_col` value hash to the same block, so the caller must bound their number.
    """

    def assign_blocks(
        is_query: bool, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        row_counts = {"query_block": col("n_queries"), "target_block": col("n_targets")}
        num_blocks = {
            name: ceil(count / block_size) for name, count in row_counts.items()
        }
        return (queries if is_query else targets).select(
            "*",
            lit(is_query).alias("is_query"),
            pmod(xxhash64(id_col), num_blocks[hashed_col]).alias(hashed_col),
            explode(sequence(lit(0), num_blocks[replicated_col] - 1)).alias(
                replicated_col
            ),
        )

    query_rows = assign_blocks(True, "query_block", "target_block")
    all_rows = query_rows.unionByName(
        assign_blocks(False, "target_block", "query_block")
    )
    tiled = all_rows.drop("n_queries", "n_targets").repartition(*TILE_KEYS)
    return tiled.sortWithinPartitions(*TILE_KEYS, "is_query")


SPARSE_VECTOR_SCHEMA = "position int, value double"


def to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Encode the nonzero entries of a task's partial sum as `SPARSE_VECTOR_SCHEMA` rows."""
    positions = np.flatnonzero(vector).astype(np.int32)
    return pa.record_batch(
        {"position": positions, "value": vector[positions].astype(np.float64)}
    )


def sum_sparse_vectors(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task sparse vectors on the cluster and collect only the total to the driver."""
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total


PIECES = "start long, values array<double>"
PIECE_LENGTH = 2048


def to_dense_batch(vector: np.ndarray, start: int = 0) -> pa.RecordBatch:
    """Encode a dense vector as contiguous chunks in the `PIECES` schema. See `to_sparse_batch`."""
    offsets = np.append(np.arange(0, len(vector), PIECE_LENGTH), len(vector))
    values = list_array(vector.astype(np.float64), offsets)
    return pa.record_batch({"start": start + offsets[:-1], "values": values})


def sum_dense_vectors(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task dense vectors, given as `PIECES` rows. See `sum_sparse_vectors`."""

    def sum_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
        )
        yield to_dense_batch(
            sum(matrix.sum(axis=0) for matrix in matrices), key[0].as_py()
        )

    sums = (
        partial_sums.groupBy("start")
        .applyInArrow(sum_chunks, PIECES)
        .toArrow()
        .sort_by("start")
    )
    return np.array(pc.list_flatten(sums["values"])) if len(sums) else np.zeros(length)
