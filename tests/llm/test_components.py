"""Connected components against a plain version, in one task and in rounds."""

from __future__ import annotations

import random

import pytest

from portolan.llm import components


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 40])
def test_components_equal_plain_version(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(5)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(150)] + [(i, i + 1) for i in range(1000, 1100)] + [(7, 7)]
    group = {x: x for edge in edges for x in edge}
    for a, b in edges:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {x: new if g == old else g for x, g in group.items()}
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = components.connected(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()
    assert sorted((r["node"], r["component"]) for r in got) == sorted((x, group[x]) for x in linked)
    assert components.connected(spark.createDataFrame([], "a long, b long")).isEmpty()
