"""Weighted linear support-vector classifier, solved to a proven distance from the optimum.

A logarithmic barrier keeps each row's loss above 0 and above what its margin
lacks.  The best loss of a row then has a closed form, so Newton's method needs no
state per row: every step is one pass in which each task sums its rows' value,
gradient and curvature, and only sums of the size of the features squared leave
the executors.  At the least point of a barrier the objective exceeds the optimum
by at most twice the barrier for each row (three times near that point), so the
barrier is lowered until this bound is small.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = 1e-6
MAX_STEPS = 300


def row_sums(x: np.ndarray, y: np.ndarray, cost: np.ndarray, theta: np.ndarray, barrier: float) -> np.ndarray:
    """Value, hinge loss, rows, gradient and curvature, summed over rows and laid end to end."""
    short = 1 - y * (x @ theta)
    root = np.hypot(cost * short, 2 * barrier)
    # Of the two distances, the smaller comes from a difference; its equal quotient is exact.
    over = np.where(short > 0, 2 * barrier + 4 * barrier ** 2 / (root + cost * np.abs(short)),
                    2 * barrier + root - cost * short) / (2 * cost)
    loss = np.where(short > 0, 2 * barrier + root + cost * short,
                    2 * barrier + 4 * barrier ** 2 / (root + cost * np.abs(short))) / (2 * cost)
    slope, rest = barrier / over, barrier / loss
    bend = 1 / (barrier * (slope ** -2 + rest ** -2))
    value = cost * loss - barrier * (np.log(loss) + np.log(over))
    return np.concatenate([[value.sum(), cost @ np.maximum(short, 0), len(x)], -(slope * y) @ x,
                           ((x * bend[:, None]).T @ x).ravel()])


def _sums(df: DataFrame, C: float, theta: np.ndarray, barrier: float) -> np.ndarray:
    size = len(theta)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(3 + size + size * size)
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.stack(batch["features"].to_numpy()), np.ones(len(batch))])
                y = np.where(batch["label"].to_numpy() == 1, 1.0, -1.0)
                total += row_sums(x, y, C * batch["weight"].to_numpy(float), theta, barrier)
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = (df.select("features", "label", "weight").mapInPandas(partial, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(3 + size + size * size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def descend(size: int, barrier: float, gap: float = GAP) -> Generator[tuple[np.ndarray, float], np.ndarray, np.ndarray]:
    """Minimise step by step: yields a point and a barrier, is sent ``row_sums`` over all rows there.

    Returns the coefficients and, last, the free intercept.
    """
    theta, penalised = np.zeros(size), np.append(np.ones(size - 1), 0.0)

    def at(point: np.ndarray) -> Generator:
        total = yield point, barrier
        ridge = 0.5 * point @ (penalised * point)
        return (ridge + total[0], penalised * point + total[3:3 + size],
                np.diag(penalised) + total[3 + size:].reshape(size, size), ridge + total[1], total[2])

    value, gradient, curvature, objective, rows = yield from at(theta)
    least = 1e-6 * objective  # where the classes separate without any cost
    for _ in range(MAX_STEPS):
        move = -np.linalg.solve(curvature, gradient)
        decrement = -gradient @ move
        if decrement <= 0.01 * barrier:
            if 3 * rows * barrier <= gap * max(objective, least):
                return theta
            barrier /= 10
            value, gradient, curvature, objective, rows = yield from at(theta)
            continue
        length = 1.0
        while (new := (yield from at(theta + length * move)))[0] > value - 1e-4 * length * decrement + 1e-12 * abs(value):
            length /= 3
            if length < 1e-9:
                raise RuntimeError("the hinge fit cannot improve before its optimum")
        theta = theta + length * move
        value, gradient, curvature, objective, rows = new
    raise RuntimeError(f"the hinge fit did not reach its optimum in {MAX_STEPS} steps")


def minimise(sums: Callable[[np.ndarray, float], np.ndarray], size: int, barrier: float,
             gap: float = GAP) -> np.ndarray:
    """Coefficients and, last, the free intercept; ``sums`` gives ``row_sums`` over all rows."""
    steps = descend(size, barrier, gap)
    wanted = next(steps)
    while True:
        try:
            wanted = steps.send(sums(*wanted))
        except StopIteration as end:
            return end.value


def fit_hinge(df: DataFrame, C: float, gap: float = GAP) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimise 0.5 |beta|^2 + C sum w max(0, 1 - y (beta.x + b)).

    ``df`` has ``features``, ``label`` (0 or 1) and a positive ``weight``, and should be cached.  The objective is
    within ``gap`` (relative) of the optimum; raises if that cannot be reached.
    """
    found = df.agg(F.max(F.size("features")).alias("n"), F.avg("weight").alias("weight")).first()
    if found["n"] is None:
        raise ValueError("the fit set is empty")
    theta = minimise(lambda point, barrier: _sums(df, C, point, barrier), found["n"] + 1, C * found["weight"], gap)
    return theta[:-1], float(theta[-1])
