"""Published totals against a solver that tries to work out what is withheld."""

from __future__ import annotations

import random

import numpy as np
import pytest

from portolan.operators.small_groups import further_withheld, totals_without_small_groups


def with_totals(cells: dict[tuple, int]) -> dict[tuple, int]:
    groups = {}
    for (row, column), n in cells.items():
        for key in ((row, column), (row, None), (None, column), (None, None)):
            groups[key] = groups.get(key, 0) + n
    return groups


def recovered(groups: dict[tuple, int], withheld: set[tuple]) -> set[tuple]:
    """The withheld groups whose number follows from the published ones by linear algebra."""
    unknown = sorted(withheld, key=str)
    rows, columns = {r for r, _ in groups}, {c for _, c in groups}
    sums = [[(r, c) for c in columns if (r, c) in groups] for r in rows] + [[(r, c) for r in rows if (r, c) in groups] for c in columns]
    # In each sum the total counts against its parts.
    total = lambda keys: min(keys, key=lambda k: (-groups[k], -sum(side is None for side in k)))
    equations = np.array([[0 if key not in keys else -1 if key == total(keys) else 1 for key in unknown] for keys in sums])
    rank = np.linalg.matrix_rank(equations) if unknown else 0
    return {key for i, key in enumerate(unknown) if np.linalg.matrix_rank(np.vstack([equations, np.eye(len(unknown))[i]])) == rank}


def assert_safe_and_needed(groups: dict[tuple, int], withheld: set[tuple], limit: int = 10) -> None:
    small = {key for key, n in groups.items() if n < limit}
    assert small <= withheld
    assert not small & recovered(groups, withheld)
    for key in withheld - small:
        assert small & recovered(groups, withheld - {key}), f"{key} is withheld needlessly"


@pytest.mark.parametrize("seed", range(150))
def test_no_small_group_can_be_worked_out_and_none_is_withheld_needlessly(seed):
    draw = random.Random(seed)
    few = draw.choice([0.1, 0.3, 0.7])
    cells = {
        (f"s{i}", f"v{j}"): draw.randint(1, 9) if draw.random() < few else draw.randint(10, 500)
        for i in range(draw.randint(1, 8)) for j in range(draw.randint(1, 4)) if draw.random() < 0.8
    }
    groups = with_totals(cells)
    small = {key for key, n in groups.items() if n < 10}
    assert_safe_and_needed(groups, small | further_withheld(groups, 10))


def test_nothing_is_withheld_without_small_groups():
    assert further_withheld(with_totals({("a", "x"): 10, ("b", "x"): 30, ("b", "y"): 12}), 10) == set()


def test_published_table_with_many_rare_labels(spark):
    cells = {("a", "x"): 40, ("a", "y"): 3, ("b", "x"): 25, ("b", "y"): 60, ("c", "y"): 15}
    cells |= {(f"rare {i}", "xyz"[i % 3]): 1 + i % 4 for i in range(40)}
    rows = [key for key, n in cells.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "state string, visa string")
    published = {(r["state"], r["visa"]): r["published"] for r in totals_without_small_groups(df, "state", "visa").collect()}
    groups = with_totals(cells)
    assert published.keys() == groups.keys()
    assert all(n is None or n == groups[key] for key, n in published.items())
    assert_safe_and_needed(groups, {key for key, n in published.items() if n is None})


def test_an_empty_table_publishes_no_small_number(spark):
    df = spark.createDataFrame([], "state string, visa string")
    assert all(r["published"] is None for r in totals_without_small_groups(df, "state", "visa").collect())
