"""Runs from which a shard's deliveries took longer or shorter than before."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.operators.delivery import clean_receipts


def change_points(values: np.ndarray) -> list[int]:
    """Where a series is best cut into stretches of about equal values: places of first values after a cut.

    The best cuts minimise the squared deviations from the stretches' means plus a penalty for each cut,
    three times the noise (half the mean squared step from value to value) times the logarithm of the
    length. Of equally good cuts the fewest win, then the earliest. A beginning that is already worse than
    the best so far by the penalty can't become the last cut later, so it is dropped.
    """
    n = len(values)
    if n < 2:
        return []
    penalty = 3 * float(np.mean(np.diff(values) ** 2)) / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    tie = 1e-9 * max(float(squares[-1]), 1e-12)
    best = np.full(n + 1, 0.0)
    best[0] = -penalty
    cuts: list[list[int]] = [[]]
    open_ = np.zeros(1, np.int64)
    for end in range(1, n + 1):
        inside = squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        cost = best[open_] + inside
        least = float(cost.min())
        equal = [[*cuts[s], int(s)] if s else [] for s in open_[cost <= least + tie]]
        cuts.append(min(equal, key=lambda c: (len(c), c)))
        best[end] = least + penalty
        open_ = np.r_[open_[cost <= best[end] + tie], end]
    return cuts[n]


def delivery_change_points(receipts: DataFrame) -> DataFrame:
    """Per shard, the runs at which its mean time per accepted request changed, with the means of the
    stretches before and after. One number per run is left of the receipts before a shard is looked at."""
    taken = clean_receipts(receipts).filter(F.col("outcome") == "ok").groupBy("shard_id", "run_id").agg(F.mean("elapsed_ms").alias("ms"))

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("run_id")
        ms = table["ms"].to_numpy()
        cuts = change_points(ms)
        means = [float(part.mean()) for part in np.split(ms, cuts)]
        return pa.table({
            "shard_id": table["shard_id"].take(pa.array(cuts, pa.int64())), "run_id": table["run_id"].take(pa.array(cuts, pa.int64())),
            "ms_before": pa.array(means[:-1], pa.float64()), "ms_after": pa.array(means[1:], pa.float64()),
        })

    return taken.groupBy("shard_id").applyInArrow(find, "shard_id int, run_id long, ms_before double, ms_after double")
