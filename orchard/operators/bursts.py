"""Periods in which something happens far more often than usual.

A day belongs to a burst or to none (Kleinberg, 2002).  In a burst, events are
expected at twice their usual share; a day's gain says how much better that fits
it, and each burst costs a fixed amount.  Days are few, however many events
there are, so that one kind's days fit a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "kind string, first_day date, last_day date, n long, weight double"


def best_runs(days: list[tuple[int, int, int]], share: float, cost: float) -> list[tuple[int, int, float]]:
    """The runs of days with the greatest sum of gains less ``cost`` for each;
    among equals those with the fewest days.

    ``days`` lists, in order, the days with events: position among all days, all
    cases before the day, cases on it with and without the event.  A run begins
    and ends on such days, for others only lose.  Returns the first and last
    index in ``days`` and the sum of gains of each run."""
    hit, miss = math.log(2), math.log((1 - 2 * share) / (1 - share))
    out, inside = (0.0, 0), (-math.inf, 0)  # best sums so far, with the number of days, negative
    choices, before = [], None
    for at, earlier, events, others in days:
        gain = events * hit + others * miss
        fresh = (out[0] - cost + gain, out[1] - 1)
        if before is None:
            longer = (-math.inf, 0)
        else:
            longer = (inside[0] + (earlier - before[1]) * miss + gain, inside[1] - (at - before[0]))
        inside = max(fresh, longer)
        ends = inside > out
        choices.append((fresh >= longer, ends))
        out = max(out, inside)
        before = at, earlier + events + others
    runs, i = [], len(days) - 1
    while i >= 0:
        if not choices[i][1]:
            i -= 1
            continue
        last = i
        while not choices[i][0]:
            i -= 1
        at, earlier, events, others = zip(*days[i:last + 1])
        cases = earlier[-1] + events[-1] + others[-1] - earlier[0]
        runs.append((i, last, sum(events) * hit + (cases - sum(events)) * miss))
        i -= 1
    return runs[::-1]


def bursts(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Bursts of every kind of event: kind, first_day, last_day, the events ``n``
    within and their ``weight``, the sum of gains.

    ``cases`` holds a row for each day with the number ``cases`` observed then;
    ``events`` (kind, day, n) how many of them had the event.  Days without
    cases are passed over.  Kinds that half of all cases have can't burst."""
    days = sorted((r.day, r.cases) for r in cases.collect())  # a calendar, whatever the number of cases
    total, before = sum(n for _, n in days), {}
    seen = 0
    for at, (day, n) in enumerate(days):
        before[day] = at, seen, n
        seen += n
    cost = math.log(len(days)) if days else 0.0

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for kind, dates, counts, n in batch.itertuples(index=False):
                order = sorted(zip(dates, counts))
                listed = [(*before[day][:2], r, before[day][2] - r) for day, r in order]
                for a, b, weight in best_runs(listed, n / total, cost):
                    rows.append((kind, order[a][0], order[b][0], sum(r for _, r in order[a:b + 1]), weight))
            if rows:
                yield pd.DataFrame(rows, columns=["kind", "first_day", "last_day", "n", "weight"])

    grouped = (events.groupBy("kind").agg(F.collect_list(F.struct("day", "n")).alias("held"), F.sum("n").alias("all"))
               # even if all of a kind fell into one burst, it would have to outweigh the cost
               .filter((F.col("all") * math.log(2) > cost) & (2 * F.col("all") < total)))
    return grouped.select("kind", "held.day", "held.n", "all").mapInPandas(found, SCHEMA)
