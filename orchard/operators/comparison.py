"""Comparison of each group with everyone outside it.

Moments (count, sum, sum of squares) are taken of everyone and of each group.
Those of the others follow by subtraction, so that a value is read once for
each group its owner belongs to, never for the groups it doesn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is left of the others' squared deviations below this share of
#: everyone's is rounding: they are all alike.
ROUNDING = 1e-12


def groups_against_rest(values: DataFrame, members: DataFrame, everyone: DataFrame) -> DataFrame:
    """Welch's t statistic of every group and item.

    ``values`` holds (unit, item, value), one value for each unit and item;
    ``members`` the units of each group (unit, group), of which a unit may have
    several; ``everyone`` the units that count at all.  Returns a row for each
    group and item of which a member and another unit have a value: n_in,
    n_out, mean_in, mean_out, difference and t, which is null if a side has one
    unit only or neither side varies."""
    belongs = (everyone.select("unit", F.lit(None).cast("string").alias("group"))
               .union(members.select("unit", "group")).distinct())
    centres = values.groupBy("item").agg(F.avg("value").alias("centre"))
    x = F.col("value") - F.col("centre")  # centred, so that squares of large means can't hide the variance
    moments = (values.join(belongs, "unit").join(centres, "item").groupBy("item", "centre", "group")
               .agg(F.count("*").alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("q"),
                    (F.min("value") == F.max("value")).alias("alike")))
    total = moments.filter("group IS NULL").select("item", F.col("n").alias("all_n"), F.col("s").alias("all_s"),
                                                   F.col("q").alias("all_q"))
    both = (moments.filter("group IS NOT NULL").join(total, "item").filter("n < all_n")
            .withColumn("n_out", F.col("all_n") - F.col("n")).withColumn("s_out", F.col("all_s") - F.col("s")))
    mean_in, mean_out = F.col("s") / F.col("n"), F.col("s_out") / F.col("n_out")
    squares_in = F.when(F.col("alike"), 0.0).otherwise(F.greatest(F.lit(0.0), F.col("q") - F.col("s") * mean_in))
    squares_out = F.col("all_q") - F.col("q") - F.col("s_out") * mean_out
    squares_out = F.when(squares_out > ROUNDING * F.col("all_q"), squares_out).otherwise(0.0)
    error = F.sqrt(F.try_divide(squares_in, F.col("n") * (F.col("n") - 1))
                   + F.try_divide(squares_out, F.col("n_out") * (F.col("n_out") - 1)))
    return both.select("group", "item", F.col("n").alias("n_in"), "n_out", (F.col("centre") + mean_in).alias("mean_in"),
                       (F.col("centre") + mean_out).alias("mean_out"), (mean_in - mean_out).alias("difference"),
                       F.try_divide(mean_in - mean_out, error).alias("t"))
