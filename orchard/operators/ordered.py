"""Scans over an ordered table without sorting a whole key in one task.

``prefix_max`` gives every row, within its key, the greatest value of some
expressions over the rows strictly before it in a total order.  Taking the
max of ``struct(order, value)`` over non-null values yields "the latest
value so far", which is how change logs are replayed as of any point.

A window partitioned by the key alone would sort all rows of a key in one
task.  Instead, the order is cut into buckets of ``width`` consecutive order
values: the window runs within (key, bucket) - at most ``width`` rows when
the order values are unique integers within the key - and a carry-in per
(key, bucket), the running max over earlier buckets of the same key, is
computed on a table with one row per (key, bucket) and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def prefix_max(df: DataFrame, keys: Sequence[str], phase: str | None, order: str,
               values: dict[str, Column], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add one column per entry of ``values``: the max of that expression over
    rows with the same ``keys`` that come strictly earlier in the order
    (``phase``, ``order``).  ``phase`` is an optional leading order column
    with few values (for example 0 for a base table, 1 for a change log);
    ``order`` is an integral column."""
    keys = list(keys)
    ph = [phase] if phase else []
    names = list(values)
    base = df.withColumn("__bucket", F.floor(F.col(order) / F.lit(width)))
    for n, expr in values.items():
        base = base.withColumn(f"__v_{n}", expr)
    bucket_keys = [*keys, *ph, "__bucket"]
    # carry-in: max over all earlier (phase, bucket) of the same key
    summary = base.groupBy(*bucket_keys).agg(*[F.max(f"__v_{n}").alias(f"__s_{n}") for n in names])
    wb = (Window.partitionBy(*keys).orderBy(*[F.col(c) for c in ph], F.col("__bucket"))
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*bucket_keys, *[F.max(f"__s_{n}").over(wb).alias(f"__c_{n}") for n in names])
    # within the bucket: max over strictly earlier rows
    wr = (Window.partitionBy(*bucket_keys).orderBy(F.col(order))
          .rowsBetween(Window.unboundedPreceding, -1))
    within = base.select("*", *[F.max(f"__v_{n}").over(wr).alias(f"__w_{n}") for n in names])
    # keys are assumed non-null; the carry table has one row per (key, bucket)
    out = within.join(carry, bucket_keys, "left")
    for n in names:
        out = out.withColumn(n, F.greatest(F.col(f"__w_{n}"), F.col(f"__c_{n}")))
    drop = ["__bucket"] + [f"__{p}_{n}" for n in names for p in ("v", "w", "c")]
    return out.drop(*drop)


def row_number_within(df: DataFrame, group: str, order: Sequence[str], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``group`` by ``order``
    (ascending, nulls first), without sorting any group in one task.

    Rows are range-partitioned on (group, order) - sampled bounds split even
    a very large group across tasks - and numbered within each partition.
    A table with one row per (group, partition) gives each partition's
    offset within the group.  The partitioned, numbered rows are written by
    a reliable checkpoint so that the numbering is fixed."""
    from orchard.session import checkpoint

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys]) \
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in keys])
    tagged = checkpoint(ranged.withColumn("__pid", F.spark_partition_id())
                        .withColumn("__mid", F.monotonically_increasing_id()))
    per = tagged.groupBy(group, "__pid").agg(F.count(F.lit(1)).alias("__n"),
                                             F.min("__mid").alias("__first"))
    # one row per (group, partition): at most the partition count per group
    w = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(group, "__pid", "__first",
                         F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    joined = tagged.join(offsets, [group, "__pid"])
    pos = F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1
    return joined.withColumn(out, pos.cast("int")).drop("__pid", "__mid", "__first", "__offset")


def with_previous(df: DataFrame, group: str, order: Sequence[str], values: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``previous_<value>`` columns from the row just before each, within its
    ``group`` and by ``order`` (ascending, without nulls); null for a group's first row.

    Rows are cut into ranges of (group, order), so that even a group with most
    of the rows is spread over tasks, and a range's first row is given the last
    row of the range before it."""
    from orchard.session import checkpoint

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    # written, for the cuts must be the same ones whenever the rows are read
    cut = checkpoint(df.repartitionByRange(n, *keys).withColumn("__range", F.spark_partition_id()))
    row = F.struct(*keys, *values)
    last = cut.groupBy("__range").agg(F.max(row).alias("__last"))
    # one row for each range
    carried = last.select("__range", F.lag("__last").over(Window.orderBy("__range")).alias("__carried"))
    within = F.lag(row).over(Window.partitionBy("__range").orderBy(*keys))
    found = cut.withColumn("__before", within).join(F.broadcast(carried), "__range")
    before = F.coalesce("__before", "__carried")
    same = before[group].eqNullSafe(F.col(group))
    return found.select(*df.columns, *[F.when(same, before[v]).alias(f"previous_{v}") for v in values])
