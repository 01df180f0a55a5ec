"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours, initialised from random-projection LSH buckets.
NN-descent cannot reach an isolated pair through other vectors, so larger labels, whose buckets are
finer, get more hash tables. Each pass then runs a local join over every vector's neighbours and
reverse neighbours, which compares each vector with its neighbours' neighbours.

A *link* is a pair whose cosine similarity is at least `min_cosine`. When a list holds only links,
there may be more, so its capacity doubles. A vector whose links fill the maximum capacity is
flagged as `crowded`. Its links are counted exactly but not enumerated in full: those within the
component's tight `core` follow from the triangle inequality, and the rest are counted tile by tile.
Nearby vectors from other components are included as candidates, and linked components are merged.

After each pass, recall is measured on a fixed sample of vectors against a brute-force scan, and
more hash tables are generated if it is too low. The search stops once a pass adds almost no links
and both the neighbour lists and the final link counts meet the recall target.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from sendscope.llm.arrays import (
    list_array,
    splitmix64,
    is_run_start,
    run_indices,
    concat_ranges,
    run_offsets,
)
from sendscope.llm.batches import TILE_KEYS, columns, build_tiles, rebatch_by_group
from sendscope.llm.union_find import connected_components
from sendscope.operators.joins import lookup_join
from sendscope.sources.scratch import ScratchDir, materialize

# Target LSH bucket size, and the size above which a candidate group is split into subgroups.
CELL_ROWS, ROOM_ROWS = 128, 512
TILE_ROWS = 1024

# Sentinel thresholds: every cosine passes OPEN, and none passes CLOSED.
OPEN, CLOSED = -2.0, 2.0

# The normal quantile for a one-sided 95% bound.
CONFIDENCE_Z = 1.645

_NEIGHBOURS_TYPE = "array<struct<rank float, other long, cosine double, new boolean>>"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and search parameters for NN-descent.

    Attributes:
        neighbours: Initial neighbour list capacity. It doubles up to `max_neighbours`.
        projections: Number of LSH hash tables generated per round.
        cell_misses: Probability that a pair at `min_cosine` shares no bucket in the initial tables.
        tolerance: The search has converged when a pass adds at most this fraction of the links.
        audit_modulus: Distinct vectors whose id is a multiple of this are compared with every
            vector of their label. The cost is quadratic, so raise it for labels of many millions.
        max_passes: Optional limit on passes. On reaching it, low recall only triggers a warning.
        patience: Number of consecutive passes without new links before low recall raises an error.
    """

    min_cosine: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 64
    projections: int = 12
    cell_misses: float = 0.001
    tolerance: float = 0.0001
    min_recall: float = 0.99
    audit_modulus: int = 50
    max_passes: int | None = None
    seed: int = 0
    patience: int = 10

    def projections_for(self, n_vectors: np.ndarray | int) -> np.ndarray:
        """Return the number of hash tables a label of this size needs to meet `cell_misses`."""
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** _num_hyperplanes(
            n_vectors
        )
        n_tables = math.log(self.cell_misses) / np.log(
            np.maximum(1 - collision_prob, self.cell_misses / 2)
        )
        return np.maximum(np.ceil(n_tables), 1)


@dataclass(frozen=True)
class VectorGroups:
    """Result of a near-duplicate search.

    Attributes:
        groups: Per `vec_id`: `n_links`, `component_id` (the component's smallest id) and `kept`.
        links: `vec_id`, `other` and `cosine` from the distinct vectors' final neighbour lists.
        recall: The lower of two recalls on the audit sample: that of the `n_links` counts, and
            that of the neighbour lists up to their maximum capacity. None if the sample has no
            links, so recall cannot be estimated. Links between exact duplicates are not audited.
        recall_floor: The 95% lower confidence bound on recall.
        audited_links: Number of links between distinct vectors in the audit sample.
        added_by_descent: Number of entries in `links` found through neighbours' neighbours.
    """

    groups: DataFrame
    links: DataFrame
    recall: float | None
    recall_floor: float
    audited_links: int
    added_by_descent: int
    passes: int


def near_duplicate_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> VectorGroups:
    """Link rows with the same `label` whose `embedding`s meet the cosine similarity threshold.

    Similarity is computed in double precision, and only between vectors of the same length. A row
    gets no links if its label is null, or if its vector is null, zero, or has a null or non-finite
    component. Rows with a null `vec_id` are dropped, and duplicate ids are resolved by keeping the
    greatest row. Other columns are not read. Empty input gives no groups and a recall of None.
    Ties between neighbours go to the smaller id.

    Raises:
        RuntimeError: The search has stopped finding links, and its recall is below `min_recall`.
    """
    with ScratchDir(vectors.sparkSession) as scratch:
        rows = scratch.materialize(_rows(vectors))
        graph = scratch.materialize(_init_graph(rows, scratch))
        audit = _RecallAudit(graph, search, scratch)
        max_scope_size = graph.agg(F.max("scope_size")).first()[0] or 1
        n_initial_rounds = math.ceil(
            search.projections_for(max_scope_size) / search.projections
        )
        for round_id in range(n_initial_rounds):
            graph = _refined(
                graph, _cells(graph, search, round_id, as_planned=True), search, scratch
            )
        (n_found, _), round_ids = audit.measure(graph), count(n_initial_rounds)
        recall, added_by_descent, stalled_passes = 1.0, 0, 0
        for passes in count(1):
            n_before_pass = n_found
            if recall < search.min_recall:
                graph = _refined(
                    graph, _cells(graph, search, next(round_ids)), search, scratch
                )
                n_found, _ = audit.measure(graph)
            graph = _refined(graph, _neighbourhoods(graph, search), search, scratch)
            n_before_descent, (n_found, recall) = n_found, audit.measure(graph)
            added_by_descent += n_found - n_before_descent
            converged = n_found - n_before_descent <= search.tolerance * n_found
            is_last_pass = search.max_passes is not None and passes >= search.max_passes
            if is_last_pass or (converged and recall >= search.min_recall):
                links = graph.select(col("id").alias("vec_id"), inline("near"))
                links = links.filter(col("cosine") >= search.min_cosine).drop(
                    "rank", "new"
                )
                links = materialize(links)
                groups = materialize(_build_groups(rows, graph, links, search, scratch))
                recall = min(recall, audit.recall_of(groups))
                if is_last_pass or recall >= search.min_recall:
                    break
            stalled_passes = 0 if n_found > n_before_pass else stalled_passes + 1
            if stalled_passes >= search.patience:
                raise RuntimeError(
                    f"Recall is stuck at {recall:.3f} after {passes} passes"
                )
        if recall < search.min_recall:
            warnings.warn(
                f"Recall is only {recall:.3f} after {passes} passes", stacklevel=2
            )
    recall_stats = (recall, audit.floor(recall)) if audit.n_links else (None, 0.0)
    return VectorGroups(
        groups, links, *recall_stats, audit.n_links, added_by_descent, passes
    )


def _rows(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, and add a `digest` of the label and vector to each valid row."""
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = concat_ws(
        "/", *(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1))
    )
    return (
        vectors.filter("vec_id IS NOT NULL")
        .select(col("vec_id").cast("long"), struct("label", "embedding").alias("row"))
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
        .withColumn("digest", when(is_valid, digest))
    )


def _init_graph(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the distinct vectors with empty neighbour lists. Comparable ones share a `scope`."""
    distinct_vectors = scratch.materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "label", size("embedding").alias("length"))
        .agg(
            *map(
                F.expr,
                ("min(vec_id) id", "count(*) copies", "first(embedding) embedding"),
            )
        )
    )
    scopes = distinct_vectors.groupBy("label", "length").agg(
        F.min("id").alias("scope"), F.count("*").alias("scope_size")
    )
    scoped = lookup_join(
        distinct_vectors, scratch.materialize(scopes), ["label", "length"]
    )
    initial_state = {
        "near": array().cast(_NEIGHBOURS_TYPE),
        "n_listed": lit(0),
        "bar": lit(OPEN),
    }
    return scoped.drop("label", "length").withColumns(initial_state)


def _num_hyperplanes(n_vectors: np.ndarray | int) -> np.ndarray:
    return np.log2(n_vectors / CELL_ROWS).clip(min=0).astype(np.int64)


def _cells(
    graph: DataFrame, search: SearchConfig, round_id: int, as_planned: bool = False
) -> DataFrame:
    """Build candidate groups, keyed by `hub`, from random-hyperplane LSH buckets.

    With `as_planned`, each label uses only as many hash tables as its size requires.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in (
            part for batch in batches for part in _unit_vectors(batch)
        ):
            scope, scope_size = columns(batch, "scope", "scope_size")
            n_bits = _num_hyperplanes(scope_size)
            n_tables = search.projections_for(scope_size)
            for table_id in range(
                round_id * search.projections, (round_id + 1) * search.projections
            ):
                rng = np.random.default_rng([search.seed, table_id])
                planes = rng.normal(size=(n_bits.max(), vectors.shape[1]))
                signature = (
                    (vectors @ planes.T > 0)
                    @ (1 << np.arange(len(planes)))
                    % (1 << n_bits)
                )
                bucket = (
                    splitmix64(splitmix64(scope).view(np.int64) + table_id).view(
                        np.int64
                    )
                    ^ signature
                )
                assignments = pa.record_batch({"hub": bucket, "id": batch["id"]})
                yield (
                    assignments.filter(table_id < n_tables)
                    if as_planned
                    else assignments
                )

    points = graph.select("id", "scope", "scope_size", "embedding")
    return points.mapInArrow(assign_buckets, "hub long, id long").withColumn(
        "new", lit(True)
    )


def _neighbourhoods(graph: DataFrame, search: SearchConfig) -> DataFrame:
    """Build a candidate group from each vector, its neighbours and its reverse neighbours."""
    is_crowded = col("bar") == CLOSED
    neighbours = when(is_crowded, F.slice("near", 1, search.neighbours)).otherwise(
        col("near")
    )
    edges = graph.select("id", is_crowded.alias("crowded"), inline(neighbours))
    stack_expr = (
        "stack(3, id, other, new, if(crowded, NULL, other), id, new, id, id, false)"
    )
    candidates = edges.selectExpr(f"{stack_expr} AS (hub, id, new)").filter(
        "hub IS NOT NULL"
    )
    return candidates.groupBy("hub", "id").agg(bool_or("new").alias("new"))


def _refined(
    graph: DataFrame, candidates: DataFrame, search: SearchConfig, scratch: ScratchDir
) -> DataFrame:
    """Update the neighbour lists with a local join over each group of `candidates`.

    The `bar` column is the cosine a candidate must exceed to enter a vector's list.
    """
    candidates = scratch.materialize(candidates)
    # Skip groups with no new members to avoid shuffling vectors that were already compared.
    active_groups = (
        candidates.groupBy("hub")
        .agg(F.count("*").alias("guests"), bool_or("new").alias("has_news"))
        .filter("has_news AND guests > 1")
        .select("hub", ceil(col("guests") / ROOM_ROWS).alias("rooms"))
    )
    points = graph.selectExpr("id", "scope", "embedding", "bar", "near.other AS known")
    proposals = (
        lookup_join(candidates, scratch.materialize(active_groups), "hub")
        .selectExpr("hub", "pmod(xxhash64(hub, id), rooms) AS room", "id", "new")
        .join(points, "id")
        .repartition("hub", "room")
        .sortWithinPartitions("hub", "room", "scope")
        .mapInArrow(
            partial(_propose_neighbours, search), f"id long, offers {_NEIGHBOURS_TYPE}"
        )
    )
    # A high-degree vector appears in many groups, so collect only its best proposals.
    proposal_rank = row_number().over(
        Window.partitionBy("id").orderBy(F.expr("offers[0].rank"))
    )
    top_proposals = (
        proposals.withColumn("place", proposal_rank)
        .filter(col("place") <= search.max_neighbours)
        .groupBy("id")
        .agg(flatten(collect_list("offers")).alias("offers"))
    )

    old_neighbours = transform("near", lambda entry: entry.withField("new", lit(False)))
    deduplicated = F.expr(
        "filter(near, (entry, at) -> at = 0 OR entry.other != near[at - 1].other)"
    )
    n_links = size(F.filter("near", lambda entry: entry.cosine >= search.min_cosine))
    doublings = greatest(ceil(log2((col("n_listed") + 1) / search.neighbours)), lit(0))
    capacity = least(
        search.neighbours * F.pow(2, doublings), lit(search.max_neighbours)
    )
    threshold = when(col("n_listed") == search.max_neighbours, CLOSED).otherwise(
        coalesce(try_element_at("near", "capacity").cosine, lit(OPEN))
    )
    return scratch.materialize(
        graph.join(top_proposals, "id", "left")
        .withColumn(
            "near", sort_array(concat(old_neighbours, coalesce("offers", array())))
        )
        .withColumn("near", deduplicated)
        .withColumn("n_listed", least(n_links, lit(search.max_neighbours)))
        .withColumn("capacity", capacity.cast("int"))
        .withColumns({"near": F.slice("near", 1, col("capacity")), "bar": threshold})
        .select(*graph.columns)
    )


def _unit_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """For each vector length, yield its rows in input order and their L2-normalised vectors."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = batch.filter(lengths == length)
        vectors = (
            rows["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.sqrt(np.vecdot(vectors, vectors))[:, None]


def _propose_neighbours(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the vectors in each subgroup and yield each one's best matches not yet listed."""
    group_keys = ("hub", "room", "scope")
    for grouped_batch, _ in rebatch_by_group(batches, group_keys):
        for batch, vectors in _unit_vectors(grouped_batch):
            ids, bar, new = columns(batch, "id", "bar", "new")
            matches = []
            for start, end in pairwise(
                run_offsets(*columns(batch, *group_keys)).tolist()
            ):
                group = slice(start, end)
                src, dst, cosine = _local_join(
                    vectors[group], bar[group], new[group], search
                )
                matches.append((ids[group][src], ids[group][dst], cosine))
            src, dst, cosine = map(np.concatenate, zip(*matches, strict=True))

            known_src = ids[run_indices(batch["known"].value_lengths().to_numpy())]
            pair_hash = _pair_hashes(src, dst)
            known_hashes = _pair_hashes(known_src, batch["known"].flatten().to_numpy())
            new_idx = np.flatnonzero(~np.isin(pair_hash, known_hashes))
            # Rank links first, in pseudo-random order, so full lists do not fragment a cluster.
            rank = np.where(
                cosine >= search.min_cosine, -2 - pair_hash / 2.0**64, -cosine
            )
            order = new_idx[np.lexsort((dst[new_idx], rank[new_idx], src[new_idx]))]
            order = order[is_run_start(pair_hash[order])]
            order = order[
                concat_ranges(0, np.diff(run_offsets(src[order])))
                < search.max_neighbours
            ]
            entries = {"rank": np.float32(rank), "other": dst, "cosine": cosine}
            entries = pa.record_batch(entries | {"new": np.ones(len(dst), bool)}).take(
                order
            )
            offsets = run_offsets(src[order])
            proposals = list_array(entries.to_struct_array(), offsets)
            yield pa.record_batch({"id": src[order[offsets[:-1]]], "offers": proposals})


def _local_join(
    vectors: np.ndarray, bar: np.ndarray, new: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cosines = vectors @ vectors.T
    cosines.flat[:: len(vectors) + 1] = OPEN
    is_candidate = (cosines > bar[:, None]) & (new | new[:, None])
    if len(vectors) > 4 * search.neighbours:
        kth_largest = np.partition(cosines, -search.neighbours)[:, -search.neighbours]
        is_candidate &= cosines >= np.minimum(kth_largest, search.min_cosine)[:, None]
    return *is_candidate.nonzero(), cosines[is_candidate]


def _pair_hashes(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(src) + dst.view(np.uint64))


class _RecallAudit:
    """Measures recall on a sample of vectors against link counts from a tiled brute-force scan.

    If the sample has no links, recall is reported as 1, since no link is known to be missing.
    """

    def __init__(
        self, graph: DataFrame, search: SearchConfig, scratch: ScratchDir
    ) -> None:
        self._is_audited = col("id") % search.audit_modulus == 0
        points = graph.selectExpr(
            "id", "scope", "copies", "embedding", "scope_size AS n_targets"
        )
        query_counts = (
            points.filter(self._is_audited)
            .groupBy("scope")
            .agg(F.expr("count(*) n_queries"))
        )
        targets = lookup_join(points, scratch.materialize(query_counts), "scope")
        tiles = build_tiles(targets.filter(self._is_audited), targets, "id", TILE_ROWS)
        schema = "vec_id long, copies long, n_distinct long, n_all long"
        self._truth = scratch.materialize(
            tiles.mapInArrow(partial(_brute_force_scan, search.min_cosine), schema)
            .groupBy("vec_id", "copies")
            .agg(*(F.sum(name).alias(name) for name in ("n_distinct", "n_all")))
        )
        sum_exprs = (
            "1",
            "n_distinct",
            f"least(n_distinct, {search.max_neighbours})",
            "n_all",
        )
        totals = self._truth.selectExpr(
            *(f"nvl(sum({expr}), 0)" for expr in sum_exprs)
        ).first()
        self._n_linked, self.n_links, self._listable, self._with_copies = totals

    def measure(self, graph: DataFrame) -> tuple[int, float]:
        """Return the number of links in all neighbour lists, and the recall on the sample."""
        audited_links = when(self._is_audited, col("n_listed"))
        n_found, n_found_in_sample = graph.agg(
            F.sum("n_listed"), F.sum(audited_links)
        ).first()
        return n_found or 0, n_found_in_sample / self._listable if self.n_links else 1.0

    def recall_of(self, groups: DataFrame) -> float:
        """Return the recall of the final link counts, which are not capped by list capacity."""
        non_duplicate_links = F.expr("sum(n_links - copies + 1)")
        (n_counted,) = (
            groups.join(self._truth, "vec_id").agg(non_duplicate_links).first()
        )
        return n_counted / self._with_copies if self.n_links else 1.0

    def floor(self, recall: float) -> float:
        """Return the Wilson score lower bound on recall.

        A vector's links are found or missed together, so each vector counts as one observation.
        """
        recall = min(recall, 1.0)
        z2_over_n = CONFIDENCE_Z**2 / self._n_linked
        margin = math.sqrt(z2_over_n * recall * (1 - recall) + z2_over_n**2 / 4)
        return (recall + z2_over_n / 2 - margin) / (1 + z2_over_n)


def _brute_force_scan(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        for start, end in pairwise(offsets):
            ((tile, vectors),) = _unit_vectors(batch[start:end])
            ids, copies, is_query = columns(tile, "id", "copies", "is_query")
            is_linked = vectors[is_query] @ vectors[~is_query].T >= min_cosine
            is_linked &= ids[is_query][:, None] != ids[~is_query]
            counts = {
                "n_distinct": is_linked.sum(axis=1),
                "n_all": is_linked @ copies[~is_query],
            }
            result = pa.record_batch(
                {"vec_id": ids[is_query], "copies": copies[is_query]} | counts
            )
            yield result.filter(is_linked.any(axis=1))


def _build_groups(
    rows: DataFrame,
    graph: DataFrame,
    links: DataFrame,
    search: SearchConfig,
    scratch: ScratchDir,
) -> DataFrame:
    roots = connected_components(links.select("vec_id", "other"), scratch).toDF(
        "id", "root"
    )
    points = scratch.materialize(
        graph.join(roots, "id", "left")
        .withColumnRenamed("scope", "label")
        .withColumns({"scope": coalesce("root", "id"), "crowded": col("bar") == CLOSED})
        .select("id", "digest", "copies", "embedding", "label", "scope", "crowded")
    )

    sparse_points = points.filter("NOT crowded").select("id", "copies")
    sparse_counts = (
        links.selectExpr("stack(2, vec_id, other, other, vec_id) AS (id, other)")
        .join(sparse_points, "id", "left_semi")
        .distinct()
        .join(sparse_points.toDF("other", "linked"), "other")
        .select("id", "linked")
    )
    dense_counts = _count_dense_links(points.drop("digest"), search.min_cosine, scratch)
    totals = sparse_counts.union(dense_counts.select("id", "linked")).groupBy("id")
    totals = totals.agg(F.sum("linked").alias("linked"))
    component_edges = (
        dense_counts.filter("home != scope").select("home", "scope").distinct()
    )
    merged_roots = connected_components(component_edges, scratch).toDF("scope", "root")
    by_digest = (
        lookup_join(points, merged_roots, "scope", "left")
        .join(totals, "id", "left")
        .selectExpr(
            "digest",
            "nvl(root, scope) AS scope",
            "nvl(linked, 0) + copies - 1 AS n_links",
        )
    )
    return (
        lookup_join(rows.select("vec_id", "digest"), by_digest, "digest", "left")
        .selectExpr(
            "vec_id", "nvl(n_links, 0) AS n_links", "nvl(scope, vec_id) AS component_id"
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _count_dense_links(
    points: DataFrame, min_cosine: float, scratch: ScratchDir
) -> DataFrame:
    """Count the links that have at least one `crowded` endpoint.

    Returns partial counts in `linked`, to be summed by `id`. `home` is the vector's own component,
    and `scope` is the component in which the links were counted.

    Crowded vectors within half the threshold angle of their centroid form the `core`. They are all
    linked to each other, so a tight cluster of any size needs no pairwise comparisons.
    """

    def dot_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (s, x) -> s + x)"

    def l2_normalise(name: str) -> Column:
        # Scale by the largest component first so that the squares do not overflow or underflow.
        max_abs = f"nullif(double(greatest(array_max({name}), -array_min({name}))), 0)"
        scaled = f"transform(array({max_abs}), top -> transform({name}, x -> x / top))"
        normalised = f"transform(array(sqrt({dot_sql('v', 'v')})), norm -> transform(v, x -> x / norm))[0]"
        return F.expr(f"transform({scaled}, v -> {normalised})[0]")

    centroids = scratch.materialize(
        points.filter("crowded")
        .select("scope", posexplode(l2_normalise("embedding")))
        .groupBy("scope", "pos")
        .agg(F.sum("col").alias("col"))
        .groupBy("scope")
        .agg(F.expr("sort_array(collect_list(struct(pos, col))).col AS centre"))
        .withColumn("centre", l2_normalise("centre"))
    )
    members = scratch.materialize(
        lookup_join(points, centroids, "scope")
        .withColumn("direction", l2_normalise("embedding"))
        .select(
            *points.columns,
            F.expr(f"nvl({dot_sql('direction', 'centre')}, -1) AS centrality"),
        )
    )
    # If the directions cancel out, the centroid is undefined. The radius is then pi, so any works.
    bounding_balls = (
        members.filter("crowded")
        .groupBy("label", "scope")
        .agg(F.expr("acos(greatest(least(min(centrality), 1), -1)) AS radius"))
        .join(
            centroids.withColumn("centre", F.expr("transform(centre, x -> nvl(x, 1))")),
            "scope",
        )
    )
    candidates = _cross_component_candidates(
        points, scratch.materialize(bounding_balls), min_cosine, scratch
    )
    is_central = col("centrality") > math.sqrt((1 + min_cosine) / 2) + 1e-9
    dense = scratch.materialize(
        members.withColumns({"home": col("scope"), "core": col("crowded") & is_central})
        .drop("centrality")
        .unionByName(candidates.withColumn("core", lit(False)))
        .drop("label")
    )
    sizes = dense.groupBy("scope").agg(
        F.expr("count_if(crowded AND home = scope) AS n_queries"),
        F.expr("count_if(NOT core) AS n_targets"),
        F.expr("sum(if(core, copies, 0)) AS core_copies"),
    )
    dense = lookup_join(dense, scratch.materialize(sizes), "scope")
    queries = dense.filter("crowded AND home = scope AND n_targets > 0")
    tiles = build_tiles(queries, dense.filter("NOT core"), "id", TILE_ROWS)
    core_counts = dense.filter("core").selectExpr(
        "id", "home", "scope", "core_copies - copies linked"
    )
    tile_counts = tiles.mapInArrow(
        partial(_count_links, min_cosine), core_counts.schema
    )
    return scratch.materialize(core_counts.union(tile_counts))


def _cross_component_candidates(
    points: DataFrame, bounding_balls: DataFrame, min_cosine: float, scratch: ScratchDir
) -> DataFrame:
    """Replicate each vector into every other component whose crowded vectors it may link to.

    That component becomes the row's `scope`. Its crowded vectors lie within `radius` of `centre`,
    so by the triangle inequality nothing beyond the radius plus the threshold angle links to them.
    """
    sizes = scratch.materialize(
        points.groupBy("label")
        .agg(F.count("*").alias("n_queries"))
        .join(
            bounding_balls.groupBy("label").agg(F.count("*").alias("n_targets")),
            "label",
        )
    )

    def prepare_tile_input(df: DataFrame, *exprs: str) -> DataFrame:
        common_exprs = ("scope AS home", "label AS scope", "n_queries", "n_targets")
        return lookup_join(df, sizes, "label").selectExpr(*exprs, *common_exprs)

    queries = prepare_tile_input(
        points, "id", "cast(embedding AS array<double>) AS embedding", "0D AS radius"
    )
    targets = prepare_tile_input(
        bounding_balls, "scope AS id", "centre AS embedding", "radius"
    )
    tiles = build_tiles(queries, targets, "id", TILE_ROWS)
    candidates = tiles.mapInArrow(
        partial(_filter_by_radius, min_cosine), "id long, scope long"
    )
    return candidates.join(points.withColumnRenamed("scope", "home"), "id")


def _filter_by_radius(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        for start, end in pairwise(offsets):
            ((tile, vectors),) = _unit_vectors(batch[start:end])
            ids, component, radius, is_query = columns(
                tile, "id", "home", "radius", "is_query"
            )
            max_angle = np.minimum(radius[~is_query] + math.acos(min_cosine), math.pi)
            # The tolerance prevents rounding error from excluding a linked vector.
            in_range = (
                vectors[is_query] @ vectors[~is_query].T >= np.cos(max_angle) - 1e-6
            )
            query_idx, ball_idx = (
                in_range & (component[is_query][:, None] != component[~is_query])
            ).nonzero()
            yield pa.record_batch(
                {
                    "id": ids[is_query][query_idx],
                    "scope": component[~is_query][ball_idx],
                }
            )


def _count_links(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each link at both endpoints, unless the pair recurs with query and target swapped."""
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        for start, end in pairwise(offsets):
            ((tile, vectors),) = _unit_vectors(batch[start:end])
            ids, copies, is_query = columns(tile, "id", "copies", "is_query")
            is_crowded, is_core, component, scope = columns(
                tile, "crowded", "core", "home", "scope"
            )
            is_linked = vectors[is_query] @ vectors[~is_query].T >= min_cosine
            is_linked &= ids[is_query][:, None] != ids[~is_query]
            compared_once = (
                is_core[is_query][:, None] & (component == scope)[~is_query]
            ) | ~is_crowded[~is_query]
            counts = np.zeros(len(tile), np.int64)
            counts[is_query] = is_linked @ copies[~is_query]
            counts[~is_query] = copies[is_query] @ (is_linked & compared_once)
            result = pa.record_batch(
                {"id": ids, "home": component, "scope": scope, "linked": counts}
            )
            yield result.filter(np.append(is_linked.any(axis=0), is_linked.any(axis=1)))
