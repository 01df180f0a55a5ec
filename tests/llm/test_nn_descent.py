"""Tests that near-duplicate vector clusters match a brute-force pairwise comparison."""

import duckdb
import numpy as np
import pytest

from sendscope.crosscheck import crosscheck_sql
from sendscope.llm import nn_descent
from sendscope.llm.nn_descent import SearchConfig, near_duplicate_vectors
from sendscope.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import reference_connected_components, with_extra_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        [(i, row, 0) for i, row in enumerate(vectors.tolist())], SCHEMA
    )


def brute_force_clusters(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [(i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()]


def make_near_duplicate_vectors(rng, num_pairs, dim):
    originals = rng.normal(size=(num_pairs, dim))
    return np.vstack([originals, originals + 0.35 * rng.normal(size=originals.shape)])


def test_finds_all_links_for_pairs_clusters_and_duplicates(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(nn_descent, "TILE_ROWS", 100)
    rng = np.random.default_rng(0)
    # The largest cluster has a dense core and a sparse periphery where not all pairs are linked.
    noise_scales = [
        *(np.full(size, 0.1) for size in (9, 40, 65)),
        np.linspace(0.05, 0.22, 600),
    ]
    clusters = [
        rng.choice([-1, 1], 32) + scales[:, None] * rng.normal(size=(len(scales), 32))
        for scales in noise_scales
    ]
    vectors = np.vstack([make_near_duplicate_vectors(rng, 300, 32), *clusters])
    vectors = rng.permutation(np.vstack([vectors, vectors[::50], [vectors[0]] * 100]))
    result = near_duplicate_vectors(make_vectors_df(spark, vectors))
    assert_same_rows(result.groups, brute_force_clusters(vectors))
    assert result.recall == 1
    neighbour_counts = {
        row["count"] for row in result.links.groupBy("vec_id").count().collect()
    }
    assert neighbour_counts == {1, 8, 39, 64}


def test_single_link_merges_dense_clusters_when_neighbour_lists_are_full(spark):
    rng = np.random.default_rng(2)
    # Only the two vectors at 15 and 35 degrees are close enough to link the clusters.
    angles = np.radians([0] * 1000 + [15, 35] + [50] * 1000)
    vectors = 0.001 * rng.normal(size=(len(angles), 16))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    vectors = np.vstack([vectors, vectors[[1000, 1000, 1001]]])
    result = near_duplicate_vectors(make_vectors_df(spark, vectors))
    assert result.links.filter(
        "vec_id IN (1000, 1001) AND other IN (1000, 1001)"
    ).isEmpty()
    assert result.groups.filter("kept").count() == 1
    assert_same_rows(result.groups, brute_force_clusters(vectors))
    assert result.recall == 1


def test_descent_recovers_links_missed_by_cells_and_audit_reports_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "CELL_ROWS", 4)
    vectors = make_near_duplicate_vectors(np.random.default_rng(1), 400, 24)
    total_links = sum(row[1] for row in brute_force_clusters(vectors))

    def search(**options):
        config = SearchConfig(projections=1, cell_misses=1, audit_modulus=1, **options)
        result = near_duplicate_vectors(make_vectors_df(spark, vectors), config)
        assert result.groups.selectExpr("sum(n_links)").first()[
            0
        ] / total_links == pytest.approx(result.recall, abs=0.01)
        return result

    with pytest.warns(UserWarning, match="Recall is only"):
        assert search(max_passes=1).recall < 0.7
    converged = search(tolerance=0.2)
    assert converged.recall >= 0.99 and 0.97 < converged.recall_floor < converged.recall
    assert converged.added_by_descent > 0


def test_descent_finds_most_links_when_neighbourhoods_overlap(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "CELL_ROWS", 1)
    vectors = np.random.default_rng(5).normal(size=(1100, 5))
    config = SearchConfig(projections=2, cell_misses=0.6, min_recall=0)
    result = near_duplicate_vectors(make_vectors_df(spark, vectors), config)
    total_links = sum(row[1] for row in brute_force_clusters(vectors))
    assert (
        result.links.count() > 0.95 * total_links
        and result.added_by_descent > total_links / 3
    )


def test_finds_isolated_pairs_when_audit_sample_has_no_links(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "CELL_ROWS", 2)
    vectors = np.random.default_rng(3).normal(size=(2500, 64))
    for start in range(1, len(vectors), 25):
        basis, _ = np.linalg.qr(vectors[start : start + 2].T)
        vectors[start : start + 2] = [[1, 0], [0.932, np.sqrt(1 - 0.932**2)]] @ basis.T
    result = near_duplicate_vectors(make_vectors_df(spark, vectors))
    assert result.groups.filter("NOT kept").count() >= 99
    assert (result.audited_links, result.recall, result.recall_floor) == (0, None, 0)


def test_projection_count_grows_with_label_size():
    assert SearchConfig().projections_for(
        np.array([200, 135_000, 30_000_000])
    ).tolist() == [1, 22, 57]


def test_query_matches_reference_sql_on_near_duplicates(spark, tmp_path):
    vectors = make_near_duplicate_vectors(np.random.default_rng(4), 350, 32)
    labelled_df = make_vectors_df(spark, np.vstack([vectors, vectors[:51]])).selectExpr(
        "vec_id", "embedding", "int(vec_id % 7 = 1) AS label"
    )
    labelled_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
    )
    expected = connection.sql(crosscheck_sql("near_duplicate_embeddings")).fetchall()
    result_df = near_duplicate_embeddings(spark, str(tmp_path))
    assert result_df.first().audited_links > 5
    assert_same_rows(result_df, expected)


def test_search_redraws_cells_then_raises_when_recall_stays_below_target(
    spark, monkeypatch
):
    draws, link_counts = [], iter(range(1, 7))
    monkeypatch.setattr(
        nn_descent, "_cells", lambda graph, search, draw, **_: draws.append(draw)
    )
    monkeypatch.setattr(nn_descent, "_refined", lambda graph, *_: graph)
    # Three passes add links, so they do not count as converged, and no pass improves recall.
    monkeypatch.setattr(
        nn_descent._RecallAudit, "measure", lambda *_: (next(link_counts, 6), 0.5)
    )
    with pytest.raises(RuntimeError, match="Recall is stuck at 0.500"):
        near_duplicate_vectors(make_vectors_df(spark, np.eye(2)))
    assert draws == list(range(13))


def test_handles_invalid_and_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (24, [1.0, 0.4], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 1.0], 1)] * 2 + [
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    expected += [(vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 32)]
    vectors_df = spark.createDataFrame([*rows, (None, [1.0, 1.0], 1)], SCHEMA)
    result = near_duplicate_vectors(
        with_extra_columns(vectors_df, "id", "scope", "row", "kept")
    )
    assert_same_rows(result.groups, expected)


def test_empty_input_returns_no_groups(spark):
    result = near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert result.groups.isEmpty() and result.recall is None
