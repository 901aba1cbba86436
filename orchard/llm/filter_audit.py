"""What each quality filter adds to the others, in every order of applying them.

Documents that fail the same filters are one cell, so a corpus shrinks to at
most 32 cells a part. A walk through all subsets of the filters in Gray-code
order switches one filter at a time and keeps, for each cell, how many active
filters it fails; cells enter and leave the survivors as that count leaves and
reaches zero. The survivors of all subsets answer every order by subtraction.
"""
from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint

#: A: few words. B: few different words. C: many capitals. D: signs of code and
#: tables. E: a copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
CAPITALS = bytes(range(65, 91))
SIGNS = b"#$%&*|"
STEP = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")


def failures(text: str | None) -> tuple[int, bytes]:
    """The filters A to D that a text fails, one bit each, and its digest."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
              100 * capitals > MOST_CAPITALS * len(text), any(sign in data for sign in SIGNS))
    return sum(f << i for i, f in enumerate(failed)), xxhash.xxh3_128_digest(data)


def _judged(text: Column) -> Column:
    @F.pandas_udf("failed int, digest binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([failures(t) for t in texts], columns=["failed", "digest"])

    return judge(text)


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left after each subset of the filters. `cells` holds, by the
    subset of filters failed, counts of any further shape."""
    active = [0] * len(cells)
    states, left, subset = np.empty_like(cells), cells.sum(0), 0
    states[0] = left
    for turn in range(1, len(cells)):
        switched = turn & -turn
        subset ^= switched
        for failed in range(len(cells)):
            if failed & switched:
                if subset & switched:
                    left = left - cells[failed] if not active[failed] else left
                    active[failed] += 1
                else:
                    active[failed] -= 1
                    left = left + cells[failed] if not active[failed] else left
        states[subset] = left
    return states


def _steps(parts: list[str], cells: np.ndarray) -> pd.DataFrame:
    """All steps of all orders. `cells`: failed filters x (all, good, toxic) x parts."""
    states, n = survivors(cells), len(FILTERS)
    fails = [cells[[m for m in range(1 << n) if m >> i & 1], 0].sum(0) for i in range(n)]
    rows, shares = [], np.zeros((n, len(parts)), np.int64)
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            lost = states[before] - states[before | 1 << i]
            before |= 1 << i
            shares[i] += lost[0]
            rows.append(("".join(FILTERS[k] for k in order), step, i, states[before][0], lost))
    return pd.concat([pd.DataFrame({
        "part": parts, "filter_order": order, "step": step, "kept": kept, "removed": lost[0], "redundant": fails[i] - lost[0],
        "unique_fails": cells[1 << i, 0], "good_lost": lost[1], "toxic_lost": lost[2], "shapley": shares[i]})
        for order, step, i, kept, lost in rows])


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            some = batch.iloc[start:start + 200]
            cells = np.zeros((1 << len(FILTERS), 3, len(some)), np.int64)
            for column, (failed, *counts) in enumerate(zip(some["failed"], some["n"], some["good"], some["toxic"])):
                cells[failed, :, column] = np.array(counts).T
            yield _steps(some["part"].tolist(), cells)


def audit(docs: DataFrame, labels: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts what every filter removes at every step of every order.

    `part` divides the documents (null: the empty string), each part is audited
    on its own; copies are sought in all of `docs`. `labels` says which
    documents are good (quality = 1) and toxic (toxic = 1); documents without a
    label are neither.

    Returns for each part, order of the filters and step: the documents kept
    after it, removed by it, `redundant` (failing its filter, but gone before),
    `unique_fails` (failing its filter alone), the good and toxic ones among the
    removed, and `shapley`, what the filter removes summed over all orders.

    A null text is empty. Of equal texts the one with the smallest id is no
    copy; of repeated rows one is none, and a null id comes last. Other columns
    are neither read nor returned. An empty table gives an empty result.
    """
    known = (labels.filter(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
             .agg(F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
                  F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic")))
    judged = docs.select(F.col(id_column).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
                         _judged(F.col(text_column)).alias("judged"))
    rows = checkpoint(judged.select("id", "part", "judged.*").join(known, "id", "left").na.fill(0, ["good", "toxic"]))
    kind = ["part", "failed", "good", "toxic"]
    # equal texts fail the same filters A to D, so copies are all documents less the first of each text
    first = F.min(F.struct(F.col("id").isNull(), "id", *kind)).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*").groupBy(*kind).agg(F.count("*").alias("n"))
    copies = F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E"))).alias("failed")
    every = rows.groupBy(*kind).agg(F.count("*").alias("n")).select("part", copies, "good", "toxic", "n")
    signed = (every.union(firsts.select("part", copies, "good", "toxic", -F.col("n"))).union(firsts.select(*kind, "n")))
    cells = signed.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                                 F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    columns = ["failed", "n", "good", "toxic"]
    parts = (cells.groupBy("part").agg(F.collect_list(F.struct(*columns)).alias("cells"))  # at most 32
             .select("part", *[F.col(f"cells.{c}").alias(c) for c in columns]))
    return parts.mapInPandas(_walk, STEP)
