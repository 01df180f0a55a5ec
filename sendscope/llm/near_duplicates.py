"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents that share an LSH bucket are candidates, but a bucket's pairs are never materialized:

1. Documents with identical shingle sets are deduplicated.
2. Every bucket member is compared with the member that has the smallest id. This connects most
   true groups with a number of comparisons that is linear in the group size.
3. In buckets that still contain multiple groups, each member outside the largest group is
   compared with all the others by sketch, in tiles. Each match is then verified against the
   matched document's *panel*, a bounded subset of its group, so a text is shuffled once per panel
   rather than once per pair.

Bucket sizes are not capped, and every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from sendscope.llm.arrays import (
    binary_rows,
    list_array,
    splitmix64,
    counts_to_offsets,
    run_indices,
    slices_by_weight,
    concat_ranges,
)
from sendscope.llm.batches import (
    TILE_KEYS,
    columns,
    build_tiles,
    map_texts,
    text_chunks,
    select_text_columns,
    rebatch_by_group,
)
from sendscope.llm.superminhash import (
    compute_band_keys,
    max_sketch_distance,
    sketch_distances,
    compute_sketches,
    superminhash,
)
from sendscope.llm.union_find import connected_components
from sendscope.llm.words import shingle_sets
from sendscope.operators.joins import lookup_join
from sendscope.sources.scratch import ScratchDir, materialize

# These only control partitioning and batch sizes; they do not affect results.
PROBES_PER_SLICE = 64
PANEL_SHINGLES = 50_000
TILE_ROWS = 512
MAX_PAIRS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is about 3e-6 at exactly 80% similarity and
    2e-9 at 85%. A lower `min_percent` requires fewer `band_slots` or more bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_slots: int = 6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_slots) < 1:
            raise ValueError("Shingles, bands and band slots must be at least 1")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    `rule.min_percent` percent. `component_id` is the smallest id in the connected component, and
    that document is marked as `kept`.

    Matching is case-insensitive for ASCII letters. Text shorter than a shingle counts as one
    shingle. Null or blank text never matches. Rows with a null id are dropped. Rows that share an
    id are merged, taking the maximum `n_shingles` and minimum `component_id`. Only `doc_id` and
    `text` are read, and empty input produces an empty result.
    """
    docs = select_text_columns(docs).filter("doc_id IS NOT NULL")
    with ScratchDir(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>, sketch binary"
        signatures = map_texts(docs, partial(_compute_signatures, rule), schema)
        signatures = scratch.materialize(
            signatures.withColumn("set_key", F.hex("set_key"))
        )
        first_aggs = [
            first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
        ]
        by_set = signatures.filter("n_shingles > 0").groupBy("set_key")
        unique_sets = scratch.materialize(
            by_set.agg(F.min("doc_id").alias("doc_id"), *first_aggs)
        )

        roots = _find_components(unique_sets, docs, rule, scratch)
        groups = _with_group(unique_sets.select("set_key", "doc_id"), roots).drop(
            "doc_id"
        )
        return materialize(
            lookup_join(
                signatures.select("doc_id", "n_shingles", "set_key"),
                groups,
                "set_key",
                "left",
            )
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(coalesce("group", "doc_id")).alias("component_id"),
            )
            .withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of `docs` per near-duplicate group, preserving all columns.

    Rows with a null id are dropped. Rows that share an id are deduplicated deterministically.
    """
    kept_ids = near_duplicate_groups(docs, rule).filter("kept").select("doc_id")
    kept_rows = docs.join(kept_ids, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    deduped = kept_rows.groupBy("doc_id").agg(
        max_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return deduped.select("row.*").select(*(f"`{name}`" for name in docs.columns))


def _find_components(
    unique_sets: DataFrame, docs: DataFrame, rule: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Find the connected components among documents with distinct shingle sets."""
    entries = unique_sets.select("doc_id", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("panel"), count("*").alias("n_targets")
    )
    collisions = scratch.materialize(
        lookup_join(
            entries, scratch.materialize(buckets.filter("n_targets > 1")), "bucket"
        )
    )
    candidate_ids = scratch.materialize(collisions.select("doc_id").distinct())
    texts = scratch.materialize(
        docs.join(candidate_ids, "doc_id", "left_semi").distinct()
    )

    probes = _split_skewed_panels(collisions.filter("doc_id != panel"), scratch)
    panel_members = probes.selectExpr("panel", "slice", "panel AS doc_id").distinct()
    # Materialize first: two Python UDFs in one stage would double the Python workers per executor.
    edges = scratch.materialize(_verify_candidates(probes, panel_members, texts, rule))
    roots = connected_components(edges, scratch)

    group_members = scratch.materialize(
        _with_group(
            unique_sets.join(candidate_ids, "doc_id", "left_semi").drop(
                "buckets", "set_key"
            ),
            roots,
        )
    )
    unresolved = scratch.materialize(
        _multi_group_bucket_entries(collisions.drop("panel"), group_members, scratch)
    )
    # Keep a panel's members in one block so that a query emits the panel only once per bucket.
    queries = unresolved.filter("asks").withColumn("unit", col("doc_id"))
    tiles = build_tiles(
        queries, unresolved.withColumn("unit", col("panel")), "unit", TILE_ROWS
    )
    sketch_matches = tiles.mapInArrow(
        partial(_filter_candidates, rule), "panel long, doc_id long"
    )
    probes = _split_skewed_panels(sketch_matches, scratch)
    if probes.isEmpty():
        return roots
    panels = unresolved.select("panel", "doc_id").distinct()
    panel_members = probes.select("panel", "slice").distinct().join(panels, "panel")
    edges = scratch.materialize(_verify_candidates(probes, panel_members, texts, rule))
    return connected_components(roots.union(edges), scratch)


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "group"), "doc_id", "left")
    return joined.withColumn("group", coalesce("group", "doc_id"))


def _split_skewed_panels(probes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Deduplicate (`panel`, `doc_id`) pairs and salt skewed panels with a `slice` column."""
    probes = scratch.materialize(probes.select("panel", "doc_id").distinct())
    slice_counts = probes.groupBy("panel").agg(
        ceil(count("*") / PROBES_PER_SLICE).alias("slices")
    )
    skewed_panels = scratch.materialize(slice_counts.filter("slices > 1"))
    return lookup_join(probes, skewed_panels, "panel", "left").select(
        "panel",
        "doc_id",
        expr("pmod(xxhash64(panel, doc_id), coalesce(slices, 1)) AS slice"),
    )


def _multi_group_bucket_entries(
    collisions: DataFrame, group_members: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the entries of buckets that contain multiple groups, as input for `build_tiles`."""
    multi_group_buckets = (
        collisions.join(group_members.select("doc_id", "group"), "doc_id")
        .groupBy("bucket", "group")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, group)).group AS main"),
            expr("sum(n) - max(n) AS n_queries"),
        )
        .filter("n_queries > 0")
    )
    n_panels = F.sum("n_shingles") / PANEL_SHINGLES
    large_groups = (
        group_members.groupBy("group")
        .agg(ceil(n_panels).alias("panels"))
        .filter("panels > 1")
    )
    panel_members = lookup_join(
        group_members, large_groups, "group", "left"
    ).withColumn(
        "panel", expr("xxhash64(group, pmod(hash(doc_id), coalesce(panels, 1)))")
    )
    return (
        lookup_join(collisions, scratch.materialize(multi_group_buckets), "bucket")
        .join(panel_members, "doc_id")
        .selectExpr("*", "bucket AS scope", "group != main AS asks")
        .drop("bucket", "main", "panels")
    )


def _verify_candidates(
    probes: DataFrame,
    panel_members: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Co-locate each slice's panel members and probes with their texts, and return verified edges."""
    members_and_probes = panel_members.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True))
    )
    slices = members_and_probes.join(texts, "doc_id").repartition("panel", "slice")
    sorted_slices = slices.sortWithinPartitions("panel", "slice", "is_probe")
    return map_texts(
        sorted_slices, partial(_verify_probes, rule), "node long, root long"
    )


def _compute_signatures(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        hashes, counts = shingle_sets(chunk["text"], rule.shingle_words)
        signatures = superminhash(hashes, counts, rule.slots)
        set_keys = np.zeros((2, len(counts)), np.uint64)
        for key_half, terms in zip(set_keys, (hashes, splitmix64(hashes)), strict=True):
            np.add.at(key_half, run_indices(counts), terms)
        band_keys = compute_band_keys(signatures, rule.bands)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": counts,
                "set_key": binary_rows(set_keys.T),
                "buckets": list_array(
                    band_keys.ravel(), np.arange(len(band_keys) + 1) * rule.bands
                ),
                "sketch": binary_rows(compute_sketches(signatures)),
            }
        )


def _filter_candidates(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the (panel, query) pairs in each tile that pass the size and sketch distance filters."""
    max_distance = max_sketch_distance(rule.min_percent / 100, rule.slots)
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        n_shingles, group, has_query_role, is_query = columns(
            batch, "n_shingles", "group", "asks", "is_query"
        )
        doc_id, panel = columns(batch, "doc_id", "panel")
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64)
        sketches = np.asfortranarray(sketches.reshape(len(batch), -1))
        tile = run_indices(np.diff(offsets))
        queries = np.flatnonzero(is_query)
        n_targets = np.bincount(tile[~is_query], minlength=len(offsets))[tile[queries]]
        for query_slice in slices_by_weight(n_targets, MAX_PAIRS_PER_BATCH):
            query = np.repeat(queries[query_slice], n_targets[query_slice])
            target = concat_ranges(
                offsets[tile[queries[query_slice]]], n_targets[query_slice]
            )
            sizes = n_shingles[query], n_shingles[target]
            # A pair of queries appears twice, with the roles swapped. Keep only one ordering.
            is_candidate = ~has_query_role[target] | (group[target] < group[query])
            is_candidate &= 100 * np.minimum(*sizes) >= rule.min_percent * np.maximum(
                *sizes
            )
            query = query[is_candidate]
            target = target[is_candidate]
            is_match = sketch_distances(sketches, query, target) <= max_distance
            query, target = query[is_match], target[is_match]
            matches = {"panel": panel[target], "doc_id": doc_id[query]}
            distinct_matches = (
                pa.table(matches)
                .group_by(list(matches), use_threads=False)
                .aggregate([])
            )
            yield from distinct_matches.to_batches()


class _ShingledDoc(NamedTuple):
    panel: int
    slice: int
    is_probe: bool
    doc_id: int
    shingles: np.ndarray


class _PanelIndex:
    """An inverted index over a subset of one group's documents.

    For shingles present in most members (`usual`), the postings list the members that lack the
    shingle instead of those that contain it. The cost of computing a probe's exact intersection
    sizes therefore scales with how much the members differ from each other.
    """

    def __init__(self, members: list[_ShingledDoc]) -> None:
        self.ids = np.array([member.doc_id for member in members])
        self.sizes = np.array([len(member.shingles) for member in members])
        shingles = np.concatenate([member.shingles for member in members])
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_frequent = 2 * counts > len(members)
        self.usual, member_idx, is_rare = (
            distinct[is_frequent],
            run_indices(self.sizes),
            ~is_frequent[inverse],
        )

        is_missing = np.ones((len(self.usual), len(members)), bool)
        is_missing[
            counts_to_offsets(is_frequent)[inverse[~is_rare]], member_idx[~is_rare]
        ] = False
        missing_shingle_idx, missing_member_idx = is_missing.nonzero()
        posting_keys = np.append(shingles[is_rare], self.usual[missing_shingle_idx])
        order = posting_keys.argsort()
        self.listed = posting_keys[order]
        self.members = np.append(member_idx[is_rare], missing_member_idx)[order]
        self.signs = np.where(order < is_rare.sum(), 1.0, -1.0)

    def partners(self, shingles: np.ndarray, min_percent: int) -> np.ndarray:
        starts, ends = (
            self.listed.searchsorted(shingles, side) for side in ("left", "right")
        )
        hits = concat_ranges(starts, ends - starts)
        overlap = np.bincount(self.members[hits], self.signs[hits], len(self.ids))
        overlap += len(np.intersect1d(self.usual, shingles, assume_unique=True))
        return self.ids[
            100 * overlap >= min_percent * (self.sizes + len(shingles) - overlap)
        ]


def _verify_probes(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each probe to one similar member of its panel, if there is one.

    One edge is enough because the panel's members are already connected.
    """

    def iter_shingled_docs() -> Iterator[_ShingledDoc]:
        for chunk in text_chunks(batches):
            hashes, counts = shingle_sets(chunk["text"], rule.shingle_words)
            fields = [chunk[name].to_pylist() for name in _ShingledDoc._fields[:-1]]
            yield from map(
                _ShingledDoc, *fields, np.split(hashes, counts_to_offsets(counts)[1:-1])
            )

    edges = []
    for _, rows in groupby(
        iter_shingled_docs(), key=lambda row: (row.panel, row.slice)
    ):
        members, index = [], None
        for row in rows:
            if not row.is_probe:
                members.append(row)
                continue
            index = index or _PanelIndex(members)
            if len(match_ids := index.partners(row.shingles, rule.min_percent)):
                edges.append((row.doc_id, match_ids.min()))
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"node": nodes, "root": roots})
