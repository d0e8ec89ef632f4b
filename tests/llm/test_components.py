"""Components of chains, stars and loops, with edges in one part and in many."""

from __future__ import annotations

import random

import pytest

from sparkfold.llm import components


@pytest.mark.parametrize("most", [500_000, 60])
def test_components_of_made_up_graphs(spark, monkeypatch, most):
    monkeypatch.setattr(components, "EDGES_PER_TASK", most)
    names = random.Random(1).sample(range(1000), 400)
    chain, star, loop = names[:150], names[150:300], names[300:]
    edges = [*zip(chain, chain[1:]), *[(star[0], x) for x in star[1:]], *zip(loop, loop[1:] + loop[:1]), (loop[0], loop[0])]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: min(group) for group in (chain, star, loop) for x in group}


def test_no_edges(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
