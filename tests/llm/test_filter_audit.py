from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from orchard.llm.filter_audit import audit, survivors


def fails(docs, i):
    """Filters that a document fails, by definition."""
    _, id_, text = docs[i]
    text = text or ""
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    found = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
    found += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)) + "D" * any(c in "#$%&*|" for c in text)
    order = [(d[1] is None, d[1] or 0, k) for k, d in enumerate(docs)]
    return found + "E" * any((d[2] or "") == text and order[k] < order[i] for k, d in enumerate(docs))


def brute(docs, good, toxic):
    failed = [fails(docs, i) for i in range(len(docs))]
    rows, shares = [], {}
    for part in {d[0] or "" for d in docs}:
        own = [i for i, d in enumerate(docs) if (d[0] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(f in failed[i] for i in own) - len(gone),
                             sum(failed[i] == f for i in own), sum(docs[i][1] in good for i in gone), sum(docs[i][1] in toxic for i in gone)))
    return sorted((*r, shares[r[0], r[1][r[2] - 1]]) for r in rows)


def test_steps_equal_brute_force_on_odd_rows(spark):
    varied = " ".join(f"w{i}" for i in range(210))
    texts = [None, "", "", "Ab", varied, varied, varied + " |", varied.upper(), "same " * 300, "same " * 300, varied + "\x85\u00a0É", "x $", "é" * 40 + " A",
             varied + " Q" * 14, "word " * 60_000]
    docs = [(("one", "two", None)[i % 3], i * 7 % 11 if i != 9 else None, t) for i, t in enumerate(texts)]
    docs.append(docs[4])  # a repeated row
    docs = [(p, i if k < 11 or i is None else i + 100, t) for k, (p, i, t) in enumerate(docs)]
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], "source string, doc_id long, text string, id string, part string")
    labels = spark.createDataFrame([(7, 1, 0), (7, 1, None), (3, 0, 1), (10, None, 1), (6, 1, 1), (None, 1, 1), (999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, audit(df, labels, F.col("source")).collect()))
    assert got == brute(docs, {7, 6}, {3, 10, 6})
    assert audit(df.limit(0), labels, F.col("source")).count() == 0


def test_walk_equals_counting_anew():
    cells = np.random.default_rng(2).integers(0, 9, (32, 3, 4))
    for subset, left in enumerate(survivors(cells)):
        assert (left == cells[[m for m in range(32) if not m & subset]].sum(0)).all()
