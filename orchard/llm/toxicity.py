"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts carry a label; every other text is unlabelled, for
most toxic texts of a crawl have never been looked at. A linear classifier
over the words of a text is fitted with the risk estimator that corrects the
unlabelled part for the share of toxic texts in it, and that never lets the
estimated risk on clean texts fall below zero (Kiryo et al., 2017).
"""
from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.texts import releasing

#: Texts that the classifier is fitted on, about this many of each kind.
TOXIC_SAMPLE, CORPUS_SAMPLE = 4_000, 8_000
#: A feature must be so much more common in toxic than in unlabelled texts, by
#: the log-likelihood ratio of its counts; chance alone passes this for about
#: one word in a hundred thousand.
LEAST_EVIDENCE = 20.0
#: Letters of a word's beginning that serve as a feature beside the word, so
#: that inflected forms of a toxic word are known too.
STEM = 5
LETTERS = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """Lower-case words of a text and the stems of longer ones."""
    found = set(LETTERS.findall((text or "").lower()))
    return found | {w[:STEM] + "~" for w in found if len(w) > STEM}


def _sketch(found: set[str]) -> tuple[int, int]:
    """Equal for nearly all copies of a text, be they exact or near: lowest and
    highest hash of its features. Copies are no further evidence."""
    hashes = [zlib.crc32(f.encode()) for f in found] or [0]
    return min(hashes), max(hashes)


def _evidence(inside: int, outside: int, part: float) -> float:
    """Log-likelihood ratio of a feature that is more common in toxic texts, of
    which there are `part` of all; 0 for others."""
    total = inside + outside
    if inside <= part * total:
        return 0.0
    return 2 * (inside * np.log(inside / (part * total)) + (outside and outside * np.log(outside / ((1 - part) * total))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(confirmed: list[str], corpus: list[str], prior: float, steps: int = 400, rate: float = 0.1,
        sparsity: float = 2e-3) -> dict[str, float]:
    """Weights of the features, and the intercept under the empty string.

    `confirmed` texts are toxic; `corpus` is a sample of all texts, in which a
    share `prior` is toxic. A weight is never negative: no word makes a text
    with toxic words clean, so a long text isn't acquitted by its other words."""
    known, rest = ({_sketch(row): row for row in map(features, texts)}.values() for texts in (confirmed, corpus))
    toxic = np.arange(len(known) + len(rest)) < len(known)
    inside, outside = (Counter(f for row in rows for f in row) for rows in (known, rest))
    index = {f: i for i, f in enumerate(sorted(
        f for f, n in inside.items() if _evidence(n, outside[f], toxic.mean()) > LEAST_EVIDENCE))}
    cells = [np.fromiter((index[f] for f in row if f in index), np.int64) for row in [*known, *rest]]
    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    column = np.concatenate([*cells, np.empty(0, np.int64)])
    weights, bias = np.zeros(len(index)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row, weights[column], len(cells))
        p = _sigmoid(margin)
        as_clean = np.logaddexp(0, margin) * share
        clean_risk = as_clean[~toxic].sum() - prior * as_clean[toxic].sum()
        of_clean = np.where(toxic, -prior, 1) * share * p  # slope of the estimated risk on clean texts
        if clean_risk >= 0:
            slope = of_clean - np.where(toxic, prior, 0) * share * (1 - p)
        else:  # the estimate has gone below what a risk can be: undo that first
            slope = -of_clean
        gradient = np.append(np.bincount(column, slope[row], len(index)), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.maximum(weights - sparsity, 0)
    margins = np.bincount(row, weights[column], len(cells))[~toxic]
    low, high = -20.0, 20.0
    for _ in range(50):  # the mean score of the corpus is the share of toxic texts
        bias = (low + high) / 2
        low, high = (low, bias) if _sigmoid(margins + bias).mean() > prior else (bias, high)
    return {"": float(bias)} | {f: float(weights[i]) for f, i in index.items() if weights[i] > 0}


def _fit_rows(prior: float):
    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            rows = pd.concat(held).sort_values("text", kind="stable")
            weights = fit(*(rows["text"][rows[kind]].tolist() for kind in ("confirmed", "corpus")), prior)
            yield pd.DataFrame({"feature": list(weights), "weight": list(weights.values())})
    return fitted


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", toxic_sample: int = TOXIC_SAMPLE,
          corpus_sample: int = CORPUS_SAMPLE) -> dict[str, float]:
    """Fits the classifier on `docs`, of which `labels` confirms some as toxic.

    The share of toxic texts is taken from all rows of `labels`. The texts are
    a bounded sample, drawn by a hash of their id: about `toxic_sample`
    confirmed ones, and about `corpus_sample` of all texts, whose labels
    aren't looked at. Null ids, texts and labels are passed over. Without any toxic
    label the model holds an intercept alone."""
    known = labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    marked, toxic = known.agg(F.count("*"), F.count_if(F.col(label_column) == 1)).first()
    if not toxic:
        return {"": -10.0}
    prior = min(max(toxic / marked, 1e-4), 0.5)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    total = texts.count()

    def drawn(column: str, most: int, of: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("toxicity"), column), F.lit(1_000_000)) < int(1e6 * most / max(of, 1)) + 1

    chosen = (known.filter(F.col(label_column) == 1).select(F.col(id_column).alias("id")).distinct()
              .filter(drawn("id", toxic_sample, toxic)).withColumn("confirmed", F.lit(True)))
    sample = (texts.join(F.broadcast(chosen), "id", "left")  # a bounded number of ids
              .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
                      drawn("id", corpus_sample, total).alias("corpus"))
              .filter("confirmed OR corpus"))
    rows = sample.repartition(1).mapInPandas(releasing(_fit_rows(prior)), "feature string, weight double")
    return {r.feature: r.weight for r in rows.collect()} or {"": -10.0}


def toxicity_score(text: Column, model: dict[str, float]) -> Column:
    """Probability that a text is toxic, from 0 to 1. Null and empty texts get
    the score of a text without any known word."""
    stems = {f for f in model if f.endswith("~")}

    def value(found: str | None) -> float:
        seen = set(LETTERS.findall((found or "").lower()))
        total = sum(model[w] for w in seen & model.keys())
        return total + sum(model[s] for s in {w[:STEM] + "~" for w in seen if len(w) > STEM} & stems)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(_sigmoid(model[""] + np.fromiter(map(value, batch), float, len(batch))))

    return score(text)
