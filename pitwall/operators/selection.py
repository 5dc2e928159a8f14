"""Choosing the best team of a fixed size within a budget, exactly, for many groups at once."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def undominated(price: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
    """Positions, by rising price, of what a best team of ``size`` may need.

    Left out is what at least ``size`` others match in value at the same price
    or less: one of them is always free to take its place.
    """
    kept, best = [], []
    for i in np.lexsort((-value, price)):
        if len(best) == size and value[i] <= best[0]:
            continue
        kept.append(i)
        heapq.heappush(best, value[i])
        if len(best) > size:
            heapq.heappop(best)
    return np.array(kept, np.int64)


def best_team(price: np.ndarray, value: np.ndarray, budget: int, size: int) -> list[int] | None:
    """Positions of the ``size`` members with the largest total value within the budget, at the lowest price for it.

    ``best[n, p]`` is the largest value of n members that cost exactly p. None
    if no team is affordable.
    """
    best = np.full((size + 1, budget + 1), -np.inf)
    best[0, 0] = 0
    steps = []
    for i in (i for i in undominated(price, value, size).tolist() if price[i] <= budget):
        with_it = best[:-1, :budget + 1 - price[i]] + value[i]
        without = best[1:, price[i]:]
        better = with_it > without
        without[better] = with_it[better]
        steps.append((i, np.packbits(better, axis=1)))
    cost = int(best[size].argmax())
    if best[size, cost] == -np.inf:
        return None
    team, left = [], size
    for i, better in reversed(steps):
        at = cost - int(price[i])
        if left and at >= 0 and better[left - 1, at >> 3] >> (7 - (at & 7)) & 1:
            team.append(i)
            cost, left = at, left - 1
    return team


def best_teams(rows: DataFrame, keys: Sequence[str], member: str, price: str, value: str, budget: int, size: int) -> DataFrame:
    """Per group of ``keys`` that can afford one: the best team, as an array ``team`` of the ``member`` column.

    ``price`` is a whole number above 0, such as cents, and ``value`` any
    number; whole values add up exactly to 2^53. The team has the largest sum
    of values, then the smallest sum of prices. NULL prices and values are left
    out, and a team never holds one row twice.

    Only the ``size`` most valuable rows of each price matter, and there are at
    most ``budget`` prices, so what one task gets of a group is bounded.
    """
    keys = list(keys)
    first = Window.partitionBy(*keys, price).orderBy(F.col(value).desc(), F.col(member))
    useful = rows.select(*keys, member, F.col(price).cast("long").alias(price), F.col(value).cast("double").alias(value)) \
        .filter(F.col(price).between(1, budget) & F.col(value).isNotNull()) \
        .withColumn("_place", F.row_number().over(first)).filter(F.col("_place") <= size).drop("_place")

    def choose(group: pa.Table) -> pa.Table:
        team = best_team(group[price].to_numpy(), group[value].to_numpy(), budget, size)
        group = group.combine_chunks()
        chosen = group[member].combine_chunks().take(pa.array(team or [], pa.int64()))
        chosen = chosen.combine_chunks() if isinstance(chosen, pa.ChunkedArray) else chosen
        lists = pa.ListArray.from_arrays(pa.array([0, size] if team else [0], pa.int32()), chosen)
        return pa.table([*(group[k].slice(0, len(lists)) for k in keys), lists], names=[*keys, "team"])

    kinds = {f.name: f.dataType.simpleString() for f in useful.schema}
    schema = ", ".join(f"`{k}` {kinds[k]}" for k in keys)
    return useful.groupBy(*keys).applyInArrow(choose, f"{schema}, team array<{kinds[member]}>")
