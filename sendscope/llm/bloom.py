"""Blocked Bloom filters that are built on the cluster and fetched in bounded block ranges.

A key sets one bit in each of the eight 64-bit lanes of a single block, so a probe touches one cache
line (Putze, Sanders and Singler, 2007). Multiple filters (*shards*) are stored contiguously in one
sequence of numbered blocks. Any range of blocks can be probed without loading the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from sendscope.llm.arrays import hash_to_range, splitmix64

LANES = tuple(f"lane_{number}" for number in range(8))
BLOCK_BITS = 64 * len(LANES)
ENTRY_SCHEMA = ", ".join(f"{name} long" for name in ("block", *LANES))

_SALTS = splitmix64(np.arange(len(LANES))) | np.uint64(1)


def build_entries(hashes: np.ndarray, shard: range) -> pa.RecordBatch:
    """Return one row per hash with its block index in `shard` and its bit mask for each lane."""
    lanes = [_bit_mask(hashes, salt).view(np.int64) for salt in _SALTS]
    return pa.record_batch(
        [_block_index(hashes, shard), *lanes], names=["block", *LANES]
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries with a bitwise OR, returning one row per non-empty block."""
    return entries.groupBy("block").agg(*(bit_or(lane).alias(lane) for lane in LANES))


def fetch_block_range(blocks: DataFrame, block_range: range) -> np.ndarray:
    """Collect the merged `blocks` in `block_range` to the driver as a dense array of lanes."""
    table = blocks.filter(
        col("block").between(block_range.start, block_range.stop - 1)
    ).toArrow()
    bits = np.zeros((len(block_range), len(LANES)), np.int64)
    bits[table["block"].to_numpy() - block_range.start] = np.column_stack(
        table.select(LANES).columns
    )
    return bits.view(np.uint64)


def positives(
    hashes: np.ndarray, shard: range, block_range: range, bits: np.ndarray
) -> np.ndarray:
    """Return the indices of the hashes that map into `block_range` and may be in `shard`."""
    block = _block_index(hashes, shard) - block_range.start
    candidates = np.flatnonzero((block >= 0) & (block < len(block_range)))
    for lane, salt in zip(bits.T, _SALTS, strict=True):
        candidates = candidates[
            lane[block[candidates]] & _bit_mask(hashes[candidates], salt) != 0
        ]
    return candidates


def _block_index(hashes: np.ndarray, shard: range) -> np.ndarray:
    return shard.start + hash_to_range(hashes, len(shard))


def _bit_mask(hashes: np.ndarray, salt: np.uint64) -> np.ndarray:
    return np.uint64(1) << (hashes * salt >> 58)
