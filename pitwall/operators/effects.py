"""Splitting a value into what each of two sides contributes, by least squares."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _groups(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each cell, a number shared by all cells that its two sides connect it to."""
    label = np.arange(len(left))
    while True:
        before = label
        for side in (left, right):
            least = np.full(side.max() + 1, len(side))
            np.minimum.at(least, side, label)
            label = least[side]
        label = label[label]
        if (label == before).all():
            return label


def fit_two_sides(left: np.ndarray, right: np.ndarray, n: np.ndarray, total: np.ndarray,
                  tolerance: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The left and the right effect of each cell, from its number of rows and the total of their values.

    ``left`` and ``right`` number what meets in a cell. Together the effects
    have the smallest sum of squared errors over all rows, and those of the left
    average 0 over the rows of each connected group. Solved by conjugate
    gradients on the normal equations, scaled by the rows of each unknown.
    """
    n_left, n_right = left.max() + 1, right.max() + 1

    def gather(values: np.ndarray) -> np.ndarray:  # from cells to unknowns
        return np.concatenate([np.bincount(left, values, n_left), np.bincount(right, values, n_right)])

    def spread(effects: np.ndarray) -> np.ndarray:  # from unknowns to cells
        return effects[:n_left][left] + effects[n_left:][right]

    scale = gather(n.astype(float))
    effects, residual = np.zeros(n_left + n_right), gather(total)
    enough = tolerance * np.sqrt((residual ** 2 / scale).sum())
    step = residual / scale
    size = (residual * step).sum()
    for _ in range(20 * len(effects)):
        if np.sqrt(size) <= enough:
            break
        change = gather(n * spread(step))
        length = size / (step * change).sum()
        effects, residual = effects + length * step, residual - length * change
        size, last = (residual ** 2 / scale).sum(), size
        step = residual / scale + size / last * step
    one, other, group = effects[:n_left][left], effects[n_left:][right], _groups(left, right)
    middle = (np.bincount(group, n * one) / np.maximum(np.bincount(group, n), 1))[group]
    return one - middle, other + middle


def two_sided_effects(rows: DataFrame, keys: Sequence[str], left: Sequence[str], right: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys`` and combination of ``left`` and ``right`` that occurs: rows, left_effect and right_effect.

    Rows are summed up per combination before they meet, so a group's task gets
    one row for each of those, however many rows there are.
    """
    names = list(dict.fromkeys([*keys, *left, *right]))
    cells = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("double")).alias("total"))

    def number(cells: pa.Table, columns: Sequence[str]) -> np.ndarray:
        places: dict[tuple, int] = {}
        return np.array([places.setdefault(key, len(places)) for key in zip(*(cells[c].to_pylist() for c in columns))])

    def fit(cells: pa.Table) -> pa.Table:
        effects = fit_two_sides(number(cells, left), number(cells, right), cells["rows"].to_numpy(), cells["total"].to_numpy())
        return pa.table([*(cells[c] for c in names), cells["rows"], *map(pa.array, effects)],
                        names=[*names, "rows", "left_effect", "right_effect"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.select(*names).schema)
    return cells.groupBy(*keys).applyInArrow(fit, f"{schema}, rows long, left_effect double, right_effect double")
