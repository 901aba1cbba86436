"""Top-k and top-n-per-group.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its k best rows
and one task merges at most k rows per input partition.

``top_n_per_group`` filters ``row_number() <= n``; Spark plans that as a
``WindowGroupLimit`` below the exchange, so each map task forwards at most n
rows per group and a hot group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank column.

    The rank is computed over the at most k rows that survive the limit.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``keys`` by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
