"""Skew-aware joins for data in which a single key accounts for a large share of the rows.

The send log is skewed by design: every manually uploaded contact maps to one catch-all lead, and
a lost import leaves many sends without a lead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from sendscope.functions.rules import map_lookup
from sendscope.session import map_concurrently
from sendscope.sources.buckets import BUCKETS

# Sampling only affects how rows are partitioned, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Maximum number of keys to salt. Less frequent keys are left to AQE skew handling.
MAX_HOT_KEYS = 500

# Maximum number of top keys collected by a multi-column sample, across all columns.
MAX_FETCHED_KEYS = 10_000

# Each split of a hot key fills about one eighth of a shuffle partition.
SPLITS_PER_PARTITION = 8

# A stored table can record up to this many of a column's most frequent values in column metadata.
KEY_SHARES, MAX_NOTED_KEYS = "key_shares", 20

_MAX_CACHE_ENTRIES = 256
_remembered_shares: dict[int, dict[str, float]] = {}

_SALT = "_salt"
_KEEPS_UNMATCHED = {"inner": False, "left_semi": False, "left": True, "left_anti": True}


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of `rows` is within the session's `autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


def key_shares(rows: DataFrame, key: str) -> dict[str, float]:
    """Return the most frequent non-null values of `key` with their relative frequencies.

    Uses column metadata if available; otherwise samples once per table and key and caches the
    result. Stale frequencies can affect performance but not correctness.
    """
    if KEY_SHARES in (metadata := rows.schema[key].metadata):
        return metadata[KEY_SHARES]
    key_df = rows.select(col(key).cast("string"))
    if (shares := _remembered_shares.get(key_df.semanticHash())) is None:
        top_counts = (
            key_df.sample(SAMPLE_FRACTION, seed=0)
            .rollup(key)
            .agg(F.count("*").alias("sampled"), grouping(key).alias("is_total"))
            .filter(col("sampled") >= MIN_SAMPLED_ROWS)
            .orderBy(desc("is_total"), desc("sampled"))
            .take(MAX_HOT_KEYS + 1)
        )
        non_null_counts = (row for row in top_counts[1:] if row[key] is not None)
        shares = {
            row[key]: row.sampled / top_counts[0].sampled for row in non_null_counts
        }
        if len(_remembered_shares) >= _MAX_CACHE_ENTRIES:
            _remembered_shares.clear()
        _remembered_shares[key_df.semanticHash()] = shares
    return shares


def sample_keys(rows: DataFrame, *keys: str) -> None:
    """Sample all `keys` in a single pass over `rows` to warm the `key_shares` cache."""
    key_cols = {key: col(key).cast("string") for key in keys}
    cache_keys = {
        key: rows.select(key_col).semanticHash() for key, key_col in key_cols.items()
    }
    shares: dict[str, dict[str, float]] = {
        key: {}
        for key, cache_key in cache_keys.items()
        if KEY_SHARES not in rows.schema[key].metadata
        and cache_key not in _remembered_shares
    }
    if not shares:
        return
    top_counts = (
        rows.select(*(key_cols[key] for key in shares))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .unpivot([], list(shares), "key", "value")
        .groupingSets([["key", "value"], ["key"]], "key", "value")
        .agg(F.count("*").alias("sampled"), grouping("value").alias("is_total"))
        .filter(col("sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("is_total"), desc("sampled"))
        .take(MAX_FETCHED_KEYS)
    )
    for row in top_counts:
        if row.value is not None and len(shares[row.key]) < MAX_HOT_KEYS:
            shares[row.key][row.value] = row.sampled / top_counts[0].sampled
    if len(top_counts) == MAX_FETCHED_KEYS:
        # Skip columns that the shared limit may have truncated; they are sampled separately later.
        shares = {
            key: freqs for key, freqs in shares.items() if len(freqs) == MAX_HOT_KEYS
        }
    if len(_remembered_shares) >= _MAX_CACHE_ENTRIES:
        _remembered_shares.clear()
    _remembered_shares.update({cache_keys[key]: freqs for key, freqs in shares.items()})


def with_key_frequencies(rows: DataFrame, *keys: str) -> DataFrame:
    """Add top key frequencies to column metadata so readers of a stored copy can skip sampling."""
    column_shares = map_concurrently(rows.sparkSession, partial(key_shares, rows), keys)
    for key, shares in zip(keys, column_shares, strict=True):
        rows = rows.withMetadata(
            key, {KEY_SHARES: dict(list(shares.items())[:MAX_NOTED_KEYS])}
        )
    return rows


def find_hot_keys(
    rows: DataFrame, key: str, num_tasks: int | None = None
) -> dict[str, int]:
    """Map each non-null hot key to the number of splits needed to balance `num_tasks` tasks."""
    num_tasks = num_tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_splits = num_tasks * SPLITS_PER_PARTITION
    splits = {
        value: math.ceil(share * total_splits)
        for value, share in key_shares(rows, key).items()
    }
    return {value: count for value, count in splits.items() if count > 1}


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `facts` to a `lookup` with one row per key, like `facts.join(lookup, on, how)`.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the facts. Otherwise
    both sides are shuffled with salting: hot values of the first join key are found by sampling,
    their fact rows are spread across tasks, and only their lookup rows are replicated. The salt
    comes from the input partition ID, so it splits identical rows and is stable on task retries.

    A lookup bucketed by the join key needs no shuffle, but salting would force one. In that case,
    hot keys use a broadcast join on just their lookup rows, and only the other facts are shuffled.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        sample_from: A DataFrame with the same hot keys as `facts` that is cheaper to scan.
    """
    if how not in _KEEPS_UNMATCHED:
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)

    key = col(keys[0]).cast("string")
    num_buckets = lookup.schema[keys[0]].metadata.get(BUCKETS)
    hot_keys = find_hot_keys(
        facts if sample_from is None else sample_from, keys[0], num_buckets
    )
    if not _KEEPS_UNMATCHED[how]:
        facts = facts.filter(key.isNotNull())
        if not hot_keys:
            return facts.join(lookup, keys, how)
    is_hot = key.isin(list(hot_keys))
    if num_buckets and len(keys) == 1:
        is_null_or_hot = key.isNull() | is_hot
        skewed_df = facts.filter(is_null_or_hot).join(
            broadcast(lookup.filter(is_hot)), keys, how
        )
        return facts.filter(~is_null_or_hot).join(lookup, keys, how).union(skewed_df)
    num_splits = when(is_hot, map_lookup(key, hot_keys)).otherwise(1)
    # Null keys never match, so they can take any salt without replicating lookup rows.
    salt = when(key.isNull(), spark_partition_id()).otherwise(
        spark_partition_id() % num_splits
    )
    salted_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), num_splits - 1)))
    return (
        facts.withColumn(_SALT, salt)
        .join(salted_lookup, [*keys, _SALT], how)
        .drop(_SALT)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
