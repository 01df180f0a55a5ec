"""Tests that operators stay correct and keep partitions balanced under data skew."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sendscope.operators.components import component_roots
from sendscope.operators.joins import find_hot_keys, lookup_join
from sendscope.operators.running import number_rows, running_total
from sendscope.operators.windows import asc_nulls_last
from sendscope.sources.buckets import read_buckets, write_buckets
from tests.support import (
    NO_COALESCING,
    assert_same_rows,
    configured,
    get_physical_plan,
    get_shuffled_columns,
)


@pytest.fixture
def facts(spark):
    """Return 60,000 rows: a third are duplicates of one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 5000) END AS key"
    return spark.range(60_000, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def lookup(make):
    return make.of(
        "key string, value int", [("hot", -1), *((str(n), n) for n in range(4000))]
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_find_hot_keys_returns_only_frequent_keys(facts):
    assert list(find_hot_keys(facts, "key")) == ["hot"]
    assert find_hot_keys(facts.limit(0), "key") == {}


def test_table_is_sampled_once_per_key_column(facts):
    hot_keys = find_hot_keys(facts, "key")
    with patch.object(type(facts), "sample", side_effect=AssertionError):
        assert find_hot_keys(facts, "key") == hot_keys


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, without_broadcast, how):
    joined = lookup_join(facts, lookup, "key", how)
    assert "Broadcast" not in get_physical_plan(joined)
    assert Counter(joined.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bucketed_join_avoids_lookup_shuffle_and_partition_skew(
    spark, facts, lookup, without_broadcast, tmp_path, how
):
    write_buckets(lookup, tmp_path, "key", 8)
    joined = lookup_join(
        facts, read_buckets(spark, tmp_path, lookup.schema, "key", 8), "key", how
    )
    assert get_shuffled_columns(joined) == [{"key"}]
    assert Counter(joined.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )
    assert largest_task_share(joined) < 1 / 10


def test_lookup_join_supports_non_string_keys(spark, without_broadcast):
    facts = spark.range(20_000).selectExpr("least(id, 100) AS id")
    assert lookup_join(facts, spark.range(50, 101), "id").count() == 19_950


def test_salting_spreads_hot_and_null_keys(spark, facts, lookup, without_broadcast):
    with configured(spark, NO_COALESCING):
        assert largest_task_share(facts.join(lookup, "key", "left")) > 1 / 3
        assert largest_task_share(lookup_join(facts, lookup, "key", "left")) < 1 / 4


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, "key", "full")


def test_running_totals_cross_partition_boundaries(spark, make):
    rng = random.Random(3)
    groups = [None] * 30 + ["big"] * 50 + list("abcdefghij")
    rows = [
        (rng.choice(groups), position, rng.randrange(9))
        for position in [*range(3000), None]
    ]
    totals, expected = defaultdict(int), []
    for group, position, amount in rows:
        totals[group] += amount
        expected.append((group, position, amount, totals[group]))
    rng.shuffle(rows)
    df = make.of("grp string, place int, amount int", rows)
    with configured(spark, NO_COALESCING):
        actual = running_total(
            df, ["grp"], asc_nulls_last("place"), col("amount"), "total"
        )
        assert_same_rows(actual, expected)


def test_row_numbering_distributes_single_group_across_tasks(spark):
    with configured(spark, {**NO_COALESCING, "spark.sql.shuffle.partitions": "32"}):
        numbered = number_rows(spark.range(20_000), [], ["id"], "place")
        assert numbered.filter("place <> id + 1").isEmpty()
        assert largest_task_share(numbered) < 1 / 4


def reference_component_roots(edges):
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += neighbours[node]
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_of_path_star_and_random_graphs(make):
    rng = random.Random(5)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((999, leaf) for leaf in range(200, 400)),
        *((rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(220)),
        (800, 800),
    ]
    actual = component_roots(make.of("a int, b int", edges + edges[:20]), "a", "b")
    assert_same_rows(actual, reference_component_roots(edges))


def test_empty_graph_has_no_component_roots(make):
    assert component_roots(make.of("a int, b int", []), "a", "b").isEmpty()
