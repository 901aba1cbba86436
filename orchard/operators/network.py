"""Softmax networks fitted by L-BFGS over all rows.

Rows are packed into blocks that stay cached.  For each step every task multiplies
its blocks with NumPy and adds up one gradient; only model-sized arrays reach the driver.
Weights lie in one vector as in MLlib's multilayer perceptron: each layer's matrix,
then its biases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows multiplied at once.
BLOCK_ROWS = 256
#: Earlier steps from which a direction is made.
MEMORY = 10


def layers_of(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix and biases, as views of the weights."""
    found, at = [], 0
    for n, m in zip(sizes, sizes[1:]):
        found.append((weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]))
        at += n * m + m
    return found


def outputs(weights: np.ndarray, sizes: list[int], x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The values that enter each layer, and the logarithms of the classes' probabilities."""
    *inner, (matrix, bias) = layers_of(weights, sizes)
    values = [x]
    for m, b in inner:
        values.append((np.tanh((values[-1] @ m + b) / 2) + 1) / 2)
    out = (values[-1] @ matrix + bias).astype(float)
    out -= out.max(axis=1, keepdims=True)
    return values, out - np.log(np.exp(out).sum(axis=1, keepdims=True))


def probabilities(features: Column, weights: np.ndarray, sizes: list[int]) -> Column:
    """Probability of each class, in double precision; a block of rows is multiplied at once."""

    @F.pandas_udf("array<double>")
    def scores(rows: pd.Series) -> pd.Series:
        found = []
        for i in range(0, len(rows), BLOCK_ROWS):
            found += list(np.exp(outputs(weights, sizes, np.stack(rows.iloc[i:i + BLOCK_ROWS]))[1]))
        return pd.Series(found, dtype=object)

    return scores(features)


def add_gradient(total: np.ndarray, weights: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray) -> float:
    """Adds the gradient of the rows' cross-entropy to ``total``; returns their loss."""
    layers, sums = layers_of(weights, sizes), layers_of(total, sizes)
    values, logs = outputs(weights, sizes, x)
    rows = np.arange(len(y))
    error = np.exp(logs)
    error[rows, y] -= 1
    error = error.astype(x.dtype)
    for i in reversed(range(len(layers))):
        sums[i][0][...] += values[i].T @ error
        sums[i][1][...] += error.sum(axis=0)
        if i:
            error = (error @ layers[i][0].T) * values[i] * (1 - values[i])
    return -float(logs[rows, y].sum())


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int,
             tolerance: float = 1e-6) -> np.ndarray:
    """L-BFGS: ``loss`` gives a value and its gradient.  Steps meet the Wolfe
    conditions.  Ends early if ten steps gain less than ``tolerance`` of the first loss."""
    at, (value, slope) = start, loss(start)
    values, steps = [value], []
    for _ in range(max_iter):
        way, parts = -slope, []
        for s, g, sg in reversed(steps):
            parts.append(s @ way / sg)
            way -= parts[-1] * g
        if steps:
            way *= steps[-1][2] / (steps[-1][1] @ steps[-1][1])
        for (s, g, sg), part in zip(steps, reversed(parts)):
            way += (part - g @ way / sg) * s
        fall, low, high = slope @ way, 0.0, np.inf
        if not fall < 0:
            break
        length = 1.0 if steps else 1 / np.sqrt(-fall)
        for _ in range(20):
            new, new_slope = loss(at + length * way)
            if not new <= value + 1e-4 * length * fall:
                high = length
            elif new_slope @ way < 0.9 * fall:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * length
        else:
            break
        step, change = length * way, new_slope - slope
        steps = [*steps[1 - MEMORY:], (step, change, step @ change)]
        at, value, slope = at + step, new, new_slope
        values.append(value)
        if len(values) > 10 and values[-11] - value <= tolerance * values[0]:
            break
    return at


def _packed(rows: DataFrame, label: str, features: str, classes: int) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[i:i + BLOCK_ROWS]
                y = part["y"].to_numpy()
                if not np.isin(y, range(classes)).all():
                    raise ValueError(f"labels must be whole numbers from 0 to {classes - 1}")
                yield pd.DataFrame({"y": [y.astype("i8").tobytes()], "x": [np.stack(part["x"]).astype("f4").tobytes()]})

    return rows.selectExpr(f"{label} AS y", f"{features} AS x").mapInPandas(pack, "y binary, x binary")


def fit(rows: DataFrame, label: str, features: str, sizes: list[int], start: np.ndarray, max_iter: int) -> np.ndarray:
    """Weights of the network with layers of ``sizes`` that is fitted to all rows.
    Products are taken in single precision, and their sums over blocks and steps in double."""
    context = rows.sparkSession.sparkContext
    blocks = (_packed(rows, label, features, sizes[-1]).repartition(context.defaultParallelism)
              .persist(StorageLevel.MEMORY_AND_DISK))
    packed = blocks.rdd

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = context.broadcast(weights.astype("f4"))

        def gradient(part) -> Iterator[np.ndarray]:
            # the gradient, then the loss and the number of rows
            total = np.zeros(len(shared.value) + 2)
            for block in part:
                y = np.frombuffer(block["y"], "i8")
                x = np.frombuffer(block["x"], "f4").reshape(len(y), -1)
                total[-2] += add_gradient(total[:-2], shared.value, sizes, x, y)
                total[-1] += len(y)
            yield total

        total = packed.mapPartitions(gradient).treeReduce(np.add)
        shared.destroy()
        return total[-2] / total[-1], total[:-2] / total[-1]

    try:
        return minimize(loss, start, max_iter)
    finally:
        blocks.unpersist()
