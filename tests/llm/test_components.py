"""Components of chains, stars and loops."""

from __future__ import annotations

import random

from moodflow.llm.components import connected_components


def test_long_chains_stars_and_single_nodes(spark):
    nodes = random.Random(2).sample(range(-10_000, 10_000), 400)
    chain = [(a, b) for a, b in zip(nodes[:200], nodes[1:200])]
    star = [(nodes[200], x) for x in nodes[201:399]]
    edges = spark.createDataFrame([*chain, *star, (nodes[399], nodes[399]), (None, 5)], "a long, b long")
    expected = {n: min(nodes[:200]) for n in nodes[:200]} | {n: min(nodes[200:399]) for n in nodes[200:399]} | {nodes[399]: nodes[399]}
    assert {r.node: r.component for r in connected_components(edges).collect()} == expected
    assert connected_components(edges.limit(0)).collect() == []
