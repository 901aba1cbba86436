"""Pairs of names within two edits, among records that share another value.

Names within two edits become equal once at most two letters are left out of
each.  Every name is therefore listed under all strings that it leaves so, and
names that meet under one are compared in full.  Only a name's first letters are
used for that, which bounds the strings of long names and loses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint

EDITS, LETTERS = 2, 16


def _shorter(text: Column) -> Column:
    """All strings that leaving one letter out of a text gives."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _remains(text: Column) -> Column:
    once = F.array_distinct(_shorter(text))
    twice = F.flatten(F.transform(once, _shorter))
    return F.array_distinct(F.concat(F.array(text), once, twice))


def alike_within(records: DataFrame) -> DataFrame:
    """Links (a, b) between records that share a ``block`` and have names within
    two edits.

    ``records`` holds (id, block, name); a record may be in several blocks.
    Equal names of a block are linked through the smallest id, and different ones
    between such ids, so that links connect all records that belong together,
    without a row for each pair.  A block with most of the records is spread by
    the strings that its names leave."""
    firsts = checkpoint(records.groupBy("block", "name").agg(F.min("id").alias("first")))
    same = records.join(firsts, ["block", "name"]).filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    several = firsts.groupBy("block").count().filter("count > 1").select("block")
    listed = firsts.join(several, "block", "left_semi").select(
        "block", "name", "first", F.explode(_remains(F.substring("name", 1, LETTERS))).alias("remains"))
    a, b = listed.alias("a"), listed.alias("b")
    near = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.remains") == F.col("b.remains")) & (F.col("a.name") < F.col("b.name"))
                  & (F.levenshtein("a.name", "b.name", EDITS) >= 0))
    return same.union(near.select(F.col("a.first").alias("a"), F.col("b.first").alias("b"))).filter("a <> b").distinct()
