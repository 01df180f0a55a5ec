"""Bloom filter pre-filtering to avoid shuffling rows that cannot match a join.

A sync or repair affects a small part of the log, but has too many keys to broadcast. A Bloom
filter of those keys has a bounded size and identifies candidate rows without a shuffle. Only the
candidates reach the exact join. More keys cause more false positives but never change the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, xxhash64

KEY_HASH_COLUMN = "key_hash"

# Maximum number of 64-bit words in the Bloom filter table. Each key sets three bits in one word.
FILTER_WORDS = 2**20


def hash_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the hash of `column` for each row as `key_hash`. Nulls are hashed too."""
    return df.select(xxhash64(column).alias(KEY_HASH_COLUMN))


def find_shared_hashes(df: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Return the key hashes present in both inputs, pre-filtering `df` to minimize the shuffle."""
    candidates, _ = split_by_bloom_filter(
        df.select(column), {column: hash_keys(others, column)}
    )
    left, right = (hash_keys(side, column).distinct() for side in (candidates, others))
    return left.join(right, KEY_HASH_COLUMN, "left_semi")


def find_duplicate_hashes(df: DataFrame, column: str) -> DataFrame:
    """Return the key hashes that occur more than once, without shuffling the full rows."""
    return (
        hash_keys(df, column)
        .groupBy(KEY_HASH_COLUMN)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_by_bloom_filter(
    df: DataFrame, hashes_by_column: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match any column's key hashes and rows that definitely do not.

    Neither output is shuffled, and each scans `df` separately.
    """
    joined, conditions = df, []
    for i, (column, hashes_df) in enumerate(hashes_by_column.items()):
        word_col = f"_word_{i}"
        bits_col = f"_bits_{i}"
        hash_expr = f"xxhash64(`{column}`)"
        bloom_filter = hashes_df.groupBy(
            expr(_word_index_expr(KEY_HASH_COLUMN)).alias(word_col)
        ).agg(bit_or(expr(_bit_mask_expr(KEY_HASH_COLUMN))).alias(bits_col))
        joined = joined.join(
            broadcast(bloom_filter),
            expr(f"{_word_index_expr(hash_expr)} = {word_col}"),
            "left",
        )
        conditions.append(
            f"(nvl({bits_col}, 0L) & {_bit_mask_expr(hash_expr)}) = {_bit_mask_expr(hash_expr)}"
        )
    may_match = expr(" OR ".join(conditions))
    candidates, unmatched = (
        joined.filter(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )
    return candidates, unmatched


def _word_index_expr(hash_expr: str) -> str:
    return f"pmod(shiftright({hash_expr}, 18), {FILTER_WORDS})"


def _bit_mask_expr(hash_expr: str) -> str:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    return f"({' | '.join(bit_exprs)})"
