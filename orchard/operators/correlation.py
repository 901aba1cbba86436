"""Correlations of many columns over the rows that hold both.

Cells arrive in long form, so a row may lack any column.  Columns are dealt
into blocks and rows into slices.  One task takes two blocks of one slice as
matrices of values and of presence; their products are the sums that a
correlation needs, over exactly the rows that have both columns.  Sums of
slices add up.  No cell is joined with another, and a task's size depends on
neither the number of rows nor that of columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint

BLOCK_COLUMNS, SLICE_ROWS = 256, 2048
_SUMS = ("n", "sum_a", "sum_b", "square_a", "square_b", "product")
_SCHEMA = ("column_a int, column_b int, " + ", ".join(f"{s} double" for s in _SUMS)
           + ", low_a double, high_a double, low_b double, high_b double")


def _range(value: np.ndarray, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of each column over the rows that also hold a
    column of the other block."""
    low, high = np.full((2, value.shape[1], there.shape[1]), np.inf)
    high = -high
    for i in range(value.shape[1]):
        rows = here[:, i]
        both, own = there[rows], value[rows, i, None]
        low[i] = np.where(both, own, np.inf).min(0, initial=np.inf)
        high[i] = np.where(both, own, -np.inf).max(0, initial=-np.inf)
    return low, high


def _sums(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    _, first, second = key
    row, names = pd.factorize(cells["row"])

    def matrix(block: int):
        inside = (cells["block"] == block).to_numpy()
        columns, at = np.unique(cells["column"].to_numpy()[inside], return_inverse=True)
        value, present = np.zeros((len(names), len(columns))), np.zeros((len(names), len(columns)), bool)
        value[row[inside], at], present[row[inside], at] = cells["value"].to_numpy()[inside], True
        return columns, value, present

    (left, x, in_x), (right, y, in_y) = matrix(first), matrix(second)
    is_x, is_y = in_x.astype(float), in_y.astype(float)
    (low_x, high_x), (low_y, high_y) = _range(x, in_x, in_y), _range(y, in_y, in_x)
    of_a = [x.T @ is_y, (x * x).T @ is_y, low_x, high_x]
    of_b = [is_x.T @ y, is_x.T @ (y * y), low_y.T, high_y.T]
    n, product = is_x.T @ is_y, x.T @ y
    order = left[:, None] < right[None, :]
    wanted = (n > 0) & (order if first == second else left[:, None] != right[None, :])
    i, j = np.nonzero(wanted)
    ordered = order[i, j]
    a = [np.where(ordered, p[i, j], q[i, j]) for p, q in zip(of_a, of_b)]
    b = [np.where(ordered, q[i, j], p[i, j]) for p, q in zip(of_a, of_b)]
    return pd.DataFrame({"column_a": np.minimum(left[i], right[j]), "column_b": np.maximum(left[i], right[j]), "n": n[i, j],
                         "sum_a": a[0], "sum_b": b[0], "square_a": a[1], "square_b": b[1], "product": product[i, j],
                         "low_a": a[2], "high_a": a[3], "low_b": b[2], "high_b": b[3]})


def pairwise_correlations(cells: DataFrame, row: str, column: str, value: str, block_columns: int = BLOCK_COLUMNS,
                          slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Pearson correlation of every two columns that at least two rows hold both.

    ``cells`` has one value for each row and (integer) column.  Returns
    ``column_a`` < ``column_b``, the number ``n`` of rows with both, and the
    ``correlation`` over them, null where either column is constant there."""
    cells = checkpoint(cells.select(F.col(row).alias("row"), F.col(column).alias("column"), F.col(value).alias("value")))
    means = cells.groupBy("column").agg(F.avg("value").alias("mean"))
    slices = cells.agg(F.approx_count_distinct("row")).first()[0] // slice_rows + 1
    blocks = means.count() // block_columns + 1

    def dealt(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    own = F.col("block")
    # values are centred, or else large means would drown small differences
    placed = (cells.join(means, "column")
              .select("row", "column", (F.col("value") - F.col("mean")).alias("value"),
                      dealt("row", slices).alias("slice"), dealt("column", blocks).alias("block"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    sums = (placed.groupBy("slice", F.least(own, "other").alias("first"), F.greatest(own, "other").alias("second"))
            .applyInPandas(_sums, _SCHEMA)
            .groupBy("column_a", "column_b").agg(
                *[F.sum(s).alias(s) for s in _SUMS], *[F.min(f"low_{c}").alias(f"low_{c}") for c in "ab"],
                *[F.max(f"high_{c}").alias(f"high_{c}") for c in "ab"]))
    n = F.col("n")

    def spread(c: str) -> Column:
        return n * F.col(f"square_{c}") - F.col(f"sum_{c}") * F.col(f"sum_{c}")

    together = n * F.col("product") - F.col("sum_a") * F.col("sum_b")
    ratio = F.try_divide(together, F.sqrt(spread("a")) * F.sqrt(spread("b")))
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    return sums.filter(n >= 2).select(
        "column_a", "column_b", n.cast("long").alias("n"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"))
