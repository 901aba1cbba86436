"""Rank correlation within groups, for groups of any size.

Ranks are running totals over the distinct values of a group.  The values are cut
into ranges, so that a group with most of the rows is spread over tasks, and each
range is told how many rows its first group has in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint


def mean_ranks(rows: DataFrame, groups: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """The rank, from 1, of each distinct ``value`` of a group; equal values share
    the mean of their ranks.  Groups and values are without nulls."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tied = rows.groupBy(*groups, value).agg(F.count("*").alias("tied"))
    # written, for the cuts must be the same ones whenever the rows are read
    cut = checkpoint(tied.repartitionByRange(n, *groups, value).withColumn("range", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    held = cut.groupBy(*groups, "range").agg(F.sum("tied").alias("held"))
    carried = held.select(*groups, "range", F.sum("held").over(earlier.partitionBy(*groups).orderBy("range")).alias("carried"))
    lower = F.sum("tied").over(earlier.partitionBy(*groups, "range").orderBy(value))
    # at most one row for each range: only its first group can have begun before it
    found = cut.withColumn("lower", lower).join(F.broadcast(carried.filter("carried IS NOT NULL")), [*groups, "range"], "left")
    rank = F.coalesce("carried", F.lit(0)) + F.coalesce("lower", F.lit(0)) + (F.col("tied") + 1) / 2
    return found.select(*groups, value, rank.alias("rank"))


def rank_correlation(rows: DataFrame, groups: Sequence[str], a: str, b: str, partitions: int | None = None) -> DataFrame:
    """Rows (``n``) and Spearman's ``rho`` between two columns of each group; null
    where either has one value only."""
    ranks = [mean_ranks(rows, groups, c, partitions).withColumnRenamed("rank", f"rank_{c}") for c in (a, b)]
    ranked = rows.select(*groups, a, b).join(ranks[0], [*groups, a]).join(ranks[1], [*groups, b])
    x, y = f"rank_{a}", f"rank_{b}"
    rho = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (ranked.groupBy(*groups).agg(F.count("*").alias("n"), rho.alias("rho"))
            .withColumn("rho", F.when(F.col("rho").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "rho")))))
