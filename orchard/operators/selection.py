"""Exact "keep the q smallest rows of each group" without sorting a group in
one task.

A window ranked per group sorts the whole group in a single task, so a group
holding a large share of the table would be handled by one core.  Instead,
groups larger than ``max_exact`` are narrowed by repeated histograms of the
first order column: each pass counts rows per (group, bucket) - a small
aggregate - and keeps only the bucket that holds the cut.  Rows below it are
kept outright, rows above it dropped, and only the remaining band (at most
``max_exact`` rows) is ranked with a window.  If more rows than that share one
value, they are narrowed by the next order column in the same way; only rows
equal in all numeric order columns are ranked together whatever their number.
Groups of at most ``max_exact`` rows are ranked directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _lit_map(values: dict) -> Column:
    items = []
    for k, v in values.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items) if items else F.create_map()


def keep_smallest(df: DataFrame, group: str, order: Sequence[str], quotas: dict,
                  max_exact: int = 2_000_000, buckets: int = 1024,
                  sizes: dict | None = None) -> DataFrame:
    """Rows of ``df`` ranked 1..quotas[g] within group g by ``order`` (all
    ascending).  ``quotas`` maps group value to the number of rows to keep;
    groups missing from it keep none.  ``sizes`` (group -> row count) lets
    the caller skip a counting pass."""
    if sizes is None:
        sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    key = order[0]
    small = {g for g, n in sizes.items() if n <= max_exact}
    # band[g] = (lo, hi, kept_below) for groups narrowed by histogram
    band: dict = {}
    in_band: dict = {}
    large = [g for g in sizes if g not in small and quotas.get(g, 0) > 0]
    if large:
        rng = (df.filter(F.col(group).isin(large)).groupBy(group)
               .agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect())
        band = {r[0]: (r[1], r[2], 0) for r in rng}
        pending = {g for g in band if sizes[g] > max_exact}
        in_band = {g: sizes[g] for g in band}
        while pending:
            lo_m = _lit_map({g: band[g][0] for g in pending})
            hi_m = _lit_map({g: band[g][1] for g in pending})
            lo_c, hi_c = F.element_at(lo_m, F.col(group)), F.element_at(hi_m, F.col(group))
            width = F.when(hi_c > lo_c, hi_c - lo_c).otherwise(F.lit(1.0))
            b = F.least(F.floor((F.col(key) - lo_c) / width * buckets), F.lit(buckets - 1))
            hist = (df.filter(F.col(group).isin(list(pending))
                              & (F.col(key) >= lo_c) & (F.col(key) <= hi_c))
                    .groupBy(group, b.alias("b"))
                    .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"),
                         F.max(key).alias("hi"))
                    .collect())
            per_group: dict = {}
            for r in hist:
                per_group.setdefault(r[0], []).append((r[1], r[2], r[3], r[4]))
            for g in list(pending):
                lo, hi, below = band[g]
                need = quotas[g] - below
                acc = 0
                for _, n, blo, bhi in sorted(per_group.get(g, [])):
                    if acc + n >= need:
                        band[g] = (blo, bhi, below + acc)
                        in_band[g] = n
                        break
                    acc += n
                lo2, hi2, _ = band[g]
                if in_band[g] <= max_exact or lo2 == hi2 or (lo2, hi2) == (lo, hi):
                    pending.discard(g)
    need_all = {g: quotas.get(g, 0) for g in small}
    for g, (_, _, below) in band.items():
        need_all[g] = quotas[g] - below
    # groups whose cut falls among too many rows of one value
    tied = {}
    if len(order) > 1 and isinstance(df.schema[order[1]].dataType, NumericType):
        tied = {g: lo for g, (lo, hi, _) in band.items() if lo == hi and in_band[g] > max_exact}
    lo_all = _lit_map({g: v[0] for g, v in band.items()})
    hi_all = _lit_map({g: v[1] for g, v in band.items()})
    g_col = F.col(group)
    banded = g_col.isin(list(band)) if band else F.lit(False)
    lo_c, hi_c = F.element_at(lo_all, g_col), F.element_at(hi_all, g_col)
    sure = df.filter(banded & (F.col(key) < lo_c))
    cand = df.filter((g_col.isin(list(small)) if small else F.lit(False))
                     | (banded & ~g_col.isin(list(tied)) & (F.col(key) >= lo_c) & (F.col(key) <= hi_c)))
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc() for c in order])
    need_c = F.element_at(_lit_map(need_all), g_col)
    ranked = (cand.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") <= need_c).drop("__rn"))
    if tied:
        ties = df.filter(g_col.isin(list(tied)) & (F.col(key) == F.element_at(_lit_map(tied), g_col)))
        ranked = ranked.unionByName(keep_smallest(
            ties, group, order[1:], {g: need_all[g] for g in tied}, max_exact, buckets,
            {g: in_band[g] for g in tied}))
    return sure.unionByName(ranked)
