"""Lasting changes of level against every possible split of short series."""

from __future__ import annotations

import math
import random

import pytest

from portolan.operators.lasting_changes import lasting_share_changes


def splits(months: int):
    """Every way to end runs of at least three months, or a single run."""
    def rest(start):
        for end in range(start + 3, months + 1):
            if end == months:
                yield (end,)
            else:
                yield from ((end, *more) for more in rest(end))

    return list(rest(0)) if months >= 6 else [(months,)]


def cheapest(x: list[float]) -> tuple[int, ...]:
    t = len(x)
    v = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / max(t - 1, 1) / 2

    def cost(ends):
        total = 0.0
        for i, j in zip((0, *ends), ends):
            mean = math.fsum(x[i:j]) / (j - i)
            total += math.fsum((value - mean) ** 2 for value in x[i:j]) + 3 * math.log(t) * v
        return round(total / (v or 1), 7)

    return min(splits(t), key=lambda ends: (cost(ends), len(ends), ends))


def staged(spark, counts: dict[str, list[int]], first: int = 2016 * 12 + 8):
    rows = [(state, (first + i) // 12, (first + i) % 12 + 1) for state, ns in counts.items() for i, n in enumerate(ns) for _ in range(n)]
    return spark.createDataFrame(rows, "state_address string, year int, month int")


def assert_best_runs(found, counts: dict[str, list[int]], first: int = 2016 * 12 + 8):
    months = len(next(iter(counts.values())))
    name = lambda i: f"{(first + i) // 12:04d}-{(first + i) % 12 + 1:02d}"
    totals = [sum(ns[i] for ns in counts.values()) for i in range(months)]
    want = {}
    for state, ns in counts.items():
        x = [100 * n / total for n, total in zip(ns, totals)]
        ends = cheapest(x)
        want |= {(state, name(i), name(j - 1)): pytest.approx(sum(x[i:j]) / (j - i)) for i, j in zip((0, *ends), ends)}
    assert {(r["state_address"], r["from_month"], r["to_month"]): r["mean_pct"] for r in found.collect()} == want


@pytest.mark.parametrize("months", [1, 2, 5, 6, 9, 14])
def test_equals_the_best_of_all_splits(spark, months):
    draw = random.Random(months)
    level = lambda a, b, noise: [max(0, (a if i < months // 2 else b) + draw.randint(-noise, noise)) for i in range(months)]
    counts = {"steady": level(40, 40, 3), "jumps": level(10, 45, 2), "wild": level(30, 30, 25), "rare": [1] + [0] * (months - 1)}
    assert_best_runs(lasting_share_changes(staged(spark, counts)), counts)


def test_a_constant_share_is_one_run(spark):
    counts = {"a": [1, 2, 3, 4, 5, 6, 7], "b": [2, 4, 6, 8, 10, 12, 14]}
    assert_best_runs(lasting_share_changes(staged(spark, counts)), counts)


def test_rows_without_a_month_are_left_out(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 2016, 13), ("a", 2016, None)], "state_address string, year int, month int")
    assert lasting_share_changes(df).isEmpty()
