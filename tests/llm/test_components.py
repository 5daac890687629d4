"""Groups of linked nodes are the same however many links a task takes at a time."""

import random

import pytest

from quarry.llm.components import components


@pytest.mark.parametrize("at_once", [1 << 20, 20])
def test_groups_match_a_plain_search(spark, at_once):
    pick = random.Random(6)
    links = [(pick.randint(-200, 200), pick.randint(-200, 200)) for _ in range(150)] + [(i, i + 1) for i in range(500, 560)]
    smallest = {node: node for link in links for node in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = components(spark.createDataFrame(links, "a long, b long").repartition(4), at_once).collect()
    assert len(got) == len({r.node for r in got})
    alone = {a for a, b in links if a == b} - {node for a, b in links if a != b for node in (a, b)}
    assert {r.node: r.component for r in got} == {n: s for n, s in smallest.items() if n not in alone}
    assert components(spark.createDataFrame([], "a long, b long"), at_once).count() == 0
