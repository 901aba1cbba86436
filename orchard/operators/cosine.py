"""The most similar items by the cosine of their term weights, over all pairs.

Items are dealt into blocks, and each pair of blocks is one task that multiplies
their weights term by term.  A term that most items share thus adds to a matrix of
fixed size and never becomes a row for each pair.  As every block is sent to all
others, blocks are large, and a task takes a slice of one at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.ranking import top_n_per_group
from orchard.session import checkpoint

#: Most items of a block, and the weights after which a new one begins.
BLOCK_ITEMS, BLOCK_WEIGHTS = 8192, 1_000_000
#: Blocks into which fewer items are dealt, and the items that a block has before.
FEW_BLOCKS, LEAST_ITEMS = 8, 1024
#: Items that are multiplied with a block at once.
SLICE_ITEMS = 512
DECIMALS = 9


def _by_term(rows: pd.DataFrame) -> tuple[np.ndarray, dict[int, slice], np.ndarray, np.ndarray]:
    """Items in order, and where each term's rows lie, with their items' places and weights."""
    rows = rows.sort_values("term")
    items, places = np.unique(rows["item"].to_numpy(), return_inverse=True)
    terms, starts = np.unique(rows["term"].to_numpy(), return_index=True)
    ends = np.append(starts[1:], len(rows))
    return items, {t: slice(s, e) for t, s, e in zip(terms.tolist(), starts, ends)}, places, rows["weight"].to_numpy()


def _first(found: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The `keep` greatest similarities of each item, ties to the smaller other."""
    order = np.lexsort((found["other"], -found["similarity"], found["item"]))
    found = found.iloc[order]
    item = found["item"].to_numpy()
    return found[np.arange(len(item)) - np.searchsorted(item, item) < keep]


def _best(products: np.ndarray, items: np.ndarray, others: np.ndarray, keep: int) -> pd.DataFrame:
    """The `keep` greatest products above 0 of each row, ties to the first column."""
    least = np.partition(products, -keep, axis=1)[:, -keep, None] if products.shape[1] > keep else 0
    row, column = np.nonzero((products >= least) & (products > 0))
    return _first(pd.DataFrame({"item": items[row], "other": others[column], "similarity": products[row, column]}), keep)


def most_similar(weights: DataFrame, keep: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item, rank, other, similarity): the ``keep`` others most similar to each item,
    ties to the smaller one.  Similarity is rounded to nine decimals and above 0.

    ``weights`` holds (item, term, weight), each pair once and each weight above 0.
    Terms are compared by their 64-bit hash.  Items are numbered in one task, from one
    row for each."""
    lengths = weights.groupBy("item").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), F.count("*").alias("n"))
    order = Window.orderBy("item")
    numbered = lengths.select("item", "length", (F.row_number().over(order) - 1).alias("number"), F.sum("n").over(order).alias("n"))
    size = F.least(F.lit(block_items), F.greatest(F.lit(LEAST_ITEMS), F.ceil(F.count("*").over(Window.partitionBy()) / FEW_BLOCKS)))
    part = F.struct(F.floor(F.col("number") / F.col("size")), F.floor(F.col("n") / BLOCK_WEIGHTS))
    items = checkpoint(numbered.withColumn("size", size).select("item", "length", "number", (F.dense_rank().over(Window.orderBy(part)) - 1).alias("block")))
    blocks = (items.agg(F.max("block")).first()[0] or 0) + 1
    shared = weights.groupBy("term").count().filter("count > 1").select("term")
    rows = weights.join(shared, "term", "left_semi").join(items, "item").select(
        "block", F.col("number").alias("item"), F.xxhash64("term").alias("term"), (F.col("weight") / F.col("length")).alias("weight"))
    dealt = (rows.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner")).drop("partner"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        low, high = pair["low"].iat[0], pair["high"].iat[0]
        block = pair[pair["block"] == low]
        items_b, terms_b, places_b, weights_b = _by_term(pair[pair["block"] == high])
        numbers, found, back = np.unique(block["item"]), [], []
        for start in range(0, len(numbers), SLICE_ITEMS):
            some = numbers[start:start + SLICE_ITEMS]
            items_a, terms_a, places_a, weights_a = _by_term(block[block["item"].between(some[0], some[-1])])
            products = np.zeros((len(items_a), len(items_b)))
            for term in terms_a.keys() & terms_b.keys():
                a, b = terms_a[term], terms_b[term]
                products[np.ix_(places_a[a], places_b[b])] += np.outer(weights_a[a], weights_b[b])
            products = np.minimum(products.round(DECIMALS), 1)
            if low == high:
                products[items_a[:, None] == items_b] = 0
            else:
                back.append(_best(np.ascontiguousarray(products.T), items_b, items_a, keep))
            found.append(_best(products, items_a, items_b, keep))
        return pd.concat([*found, _first(pd.concat(back), keep)] if back else found)

    found = dealt.groupBy("low", "high").applyInPandas(compare, "item int, other int, similarity double")
    best = top_n_per_group(found, ["item"], [F.col("similarity").desc(), F.col("other")], keep, "rank")
    names = items.select("number", F.col("item").alias("name"))
    own, other = names.toDF("item", "item_name"), names.toDF("other", "other_name")
    return (best.join(own, "item").join(other, "other")
            .select(F.col("item_name").alias("item"), "rank", F.col("other_name").alias("other"), "similarity"))
