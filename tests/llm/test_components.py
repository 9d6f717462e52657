"""Tests for connected components, checked against a reference union-find."""

import random

import numpy as np
import pytest

from hypocaust.llm.components import min_by_component, union_components
from tests.llm.corpus import connected_components


@pytest.mark.side_by_side
def test_handles_chains_stars_self_loops_and_duplicate_edges(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(500, node) for node in range(100, 300)]
    edges = [*chain, *star, (700, 701), (701, 700), (700, 701), (700, 700)]
    nodes = {node for edge in edges for node in edge}
    result_df = min_by_component(
        spark.createDataFrame(
            [(node, node) for node in nodes], "node long, value long"
        ),
        spark.createDataFrame(edges, "a long, b long"),
    )
    assert dict(result_df.collect()) == connected_components(nodes, edges)


@pytest.mark.parametrize("seed", range(5))
def test_incremental_union_uses_smallest_node_as_root(seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    roots = np.arange(200)
    for batch in np.array_split(np.array(edges), 4):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots.tolist())) == connected_components(range(200), edges)
