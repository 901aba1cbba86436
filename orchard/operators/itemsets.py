"""Frequent itemsets (level-wise) and association rules.

Baskets arrive in long form, one row per distinct (basket, item), optionally
within groups (for example one mining run per disease).  Level k extends the
frequent (k-1)-sets found in each basket with a larger frequent item of the
same basket - an equi-join on (group, basket) - and one aggregation counts
supports; partial aggregation ships one row per candidate and task.  Only
frequent sets are carried to the next level, and no itemset is collected to
the driver.  Rules pair each frequent set with its frequent proper subsets
through an equi-join on the subset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint

SUPPORT_FRACTION = 0.3
MIN_CONFIDENCE = 0.6


def support_threshold(n: Column, fraction: float = SUPPORT_FRACTION) -> Column:
    """floor(n * fraction) as a long."""
    return F.floor(n * F.lit(fraction)).cast("long")


def frequent_itemsets(baskets: DataFrame, basket: str, item: str, thresholds: DataFrame,
                      groups: Sequence[str] = (), max_size: int | None = 3,
                      singleton_support: DataFrame | None = None) -> DataFrame:
    """All itemsets contained in at least one basket with support >= t.

    ``baskets``: distinct (groups..., basket, item) rows.  ``thresholds``:
    one row per group with column ``t`` (a single row when ``groups`` is
    empty).  ``singleton_support`` optionally replaces the support of
    one-item sets: (groups..., item, support).  Returns
    (groups..., items array sorted ascending, size int, support long).
    """
    g = list(groups)
    t = thresholds.select(*g, "t")
    if not g:  # one number: fetched once, not at every level
        row = t.first()
        t = F.lit(row["t"] if row is not None else None).cast("long")
    ones = (singleton_support if singleton_support is not None else
            baskets.groupBy(*g, item).agg(F.count(F.lit(1)).alias("support")))
    f1 = _with_threshold(ones, t, g).filter(F.col("support") >= F.col("t")).drop("t")
    levels = [f1.select(*g, F.array(F.col(item)).alias("items"), "support")]
    # Items that are frequent on their own; every member of a frequent set is.
    items = baskets.join(f1.select(*g, item), [*g, item], "left_semi") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    current = items.select(*g, basket, F.array(F.col(item)).alias("items"))
    size = 1
    cached = [items]
    while max_size is None or size < max_size:
        size += 1
        ext = (current.join(items.withColumnRenamed(item, "__next"), [*g, basket])
               .filter(F.col("__next") > F.element_at("items", -1))
               .select(*g, basket, F.concat("items", F.array("__next")).alias("items")))
        if size != max_size:
            # both the counts and the next level read these rows: written once,
            # the join isn't run again, plans stay short, and a lost executor
            # costs no earlier level
            ext = checkpoint(ext)
        counts = ext.groupBy(*g, "items").agg(F.count(F.lit(1)).alias("support"))
        fk = (_with_threshold(counts, t, g).filter(F.col("support") >= F.col("t")).drop("t")
              .persist(StorageLevel.MEMORY_AND_DISK))
        cached.append(fk)
        if fk.isEmpty():
            break
        levels.append(fk)
        if size == max_size:
            break
        current = ext.join(fk.select(*g, "items"), [*g, "items"], "left_semi")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    result = out.select(*g, "items", F.size("items").alias("size"), F.col("support").cast("long"))
    return result, cached


def _with_threshold(df: DataFrame, t: DataFrame | Column, g: list[str]) -> DataFrame:
    return df.join(t, g) if g else df.withColumn("t", t)


def release(cached) -> None:
    for df in cached:
        df.unpersist()


def proper_subsets(items: Column) -> Column:
    """All non-empty proper subsets of a sorted array, each kept sorted."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(items)).cast("int") - 2)
    return F.transform(masks, lambda m: F.filter(
        items, lambda x, i: m.bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0))


def association_rules(itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE,
                      match: str = "subset") -> DataFrame:
    """Rules R => S - R for frequent R, S.

    ``match="subset"``: R a proper subset of S; confidence <= 1.
    ``match="overlap"``: any R smaller than S that shares an item with it,
    which also yields rules whose confidence can exceed 1.
    Returns (antecedent, itemset, consequent, confidence).
    """
    sets = itemsets.select("items", "support")
    confidence = F.col("s_sup").cast("double") / F.col("r_sup").cast("double")
    if match == "subset":
        pairs = (sets.filter(F.size("items") > 1)
                 .select(F.col("items").alias("itemset"), F.col("support").alias("s_sup"),
                         F.explode(proper_subsets(F.col("items"))).alias("antecedent"))
                 .join(sets.select(F.col("items").alias("antecedent"),
                                   F.col("support").alias("r_sup")), "antecedent"))
    elif match == "overlap":
        sets = sets.distinct()
        r = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("r_sup"),
                        F.explode("items").alias("gene"))
        s = sets.select(F.col("items").alias("itemset"), F.col("support").alias("s_sup"),
                        F.explode("items").alias("gene"))
        # a pair meets at each gene it shares, and counts at the smallest
        pairs = (r.join(s, "gene").filter(F.size("antecedent") < F.size("itemset"))
                 .filter(confidence >= min_confidence)
                 .filter(F.col("gene") == F.array_min(F.array_intersect("antecedent", "itemset"))))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return (pairs.withColumn("confidence", confidence)
            .filter(F.col("confidence") >= min_confidence)
            .select("antecedent", "itemset",
                    F.array_except("itemset", "antecedent").alias("consequent"), "confidence"))
