"""Tests that connected components computed across partitions match a reference graph search."""

import random

import pytest

from sendscope.llm.union_find import connected_components
from sendscope.sources.scratch import ScratchDir
from tests.llm.corpus import reference_connected_components
from tests.support import NO_BROADCAST, NO_COALESCING, configured, collect_rows

PATH_NODES = random.Random(1).sample(range(-200, 400), 600)
RNG = random.Random(2)
GRAPHS = {
    "long path": list(zip(PATH_NODES, PATH_NODES[1:])),
    "star around the largest node": [(9999, node) for node in range(2000)],
    "sparse with loops": [(RNG.randrange(900), RNG.randrange(900)) for _ in range(500)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_maps_each_node_to_smallest_id_in_its_component(spark, name):
    edges = GRAPHS[name]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(5)
    with configured(spark, NO_BROADCAST | NO_COALESCING), ScratchDir(spark) as scratch:
        actual = collect_rows(connected_components(edges_df, scratch))
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
