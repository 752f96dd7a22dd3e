"""Change points against trying all ways to cut a series."""

import math
import random
from itertools import combinations

import numpy as np

from folioflow.operators.change_points import change_points, delivery_change_points
from folioflow.sources.tables import SCHEMAS
from tests.helpers import day


def trying_all_cuts(values):
    n = len(values)
    penalty = 3 * sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 * math.log(n)

    def cost(cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        return sum((v - sum(p) / len(p)) ** 2 for p in parts for v in p) + penalty * len(cuts)

    every = [c for k in range(n) for c in combinations(range(1, n), k)]
    least = min(map(cost, every))
    return list(next(c for c in every if cost(c) <= least + 1e-9 * max(1, sum(v * v for v in values))))


def test_cuts_equal_trying_all():
    rng = random.Random(2)
    for _ in range(150):
        values = [rng.choice([10, 200, 1000]) + rng.randint(0, rng.choice([0, 3, 40])) for _ in range(rng.randint(2, 9))]
        values = sorted(values) if rng.random() < 0.5 else values
        assert change_points(np.array(values, float)) == trying_all_cuts(values)
    assert change_points(np.array([5.0] * 50)) == []


def test_a_slowdown_is_found_in_its_run(spark):
    def receipt(run, shard, ms, status=200):
        return run, shard, 0, 100, status, None, day(1), ms

    rows = [receipt(run, 1, 100 + run % 3 + 400 * (run >= 30)) for run in range(10, 50)] + [receipt(run, 2, 100 + run % 3) for run in range(10, 50)]
    rows += [receipt(20, 1, 9000, 500), receipt(10, 3, 5), rows[0]]  # failures and repeated receipts don't count
    found = delivery_change_points(spark.createDataFrame(rows, SCHEMAS["index_receipts"])).collect()
    assert [(r.shard_id, r.run_id) for r in found] == [(1, 30)]
    assert abs(found[0].ms_before - 101) < 1 and abs(found[0].ms_after - 501) < 1
