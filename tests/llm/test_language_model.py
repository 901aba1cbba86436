import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orchard.llm import context_tree, language_model
from orchard.llm.language_model import score_texts


def kt(zeros, ones):
    p, seen = 1.0, [0, 0]
    for bit in [0] * zeros + [1] * ones:
        p *= (seen[bit] + 0.5) / (sum(seen) + 1)
        seen[bit] += 1
    return p


def brute_probability(texts, context, byte):
    """Probability of a byte by the recursion over all contexts, one bit after the other."""
    lead = b"\n" * context_tree.DEPTH
    seen = Counter()
    for text in texts:
        padded = lead + text
        for i in range(len(lead), len(padded)):
            for depth in range(context_tree.DEPTH + 1):
                for bit in range(8):
                    seen[padded[i - depth:i], (1 << bit) | padded[i] >> (8 - bit), padded[i] >> (7 - bit) & 1] += 1

    def counts(suffix, node):
        return seen[suffix, node, 0], seen[suffix, node, 1]

    def weighted(suffix, node):
        own = kt(*counts(suffix, node))
        if len(suffix) == context_tree.DEPTH or not sum(counts(suffix, node)):
            return own
        return own / 2 + math.prod(weighted(bytes([b]) + suffix, node) for b in letters) / 2

    def one(depth, node, above):
        suffix = context[len(context) - depth:]
        zeros, ones = counts(suffix, node)
        if not zeros + ones:
            return above
        own = (ones + 0.5) / (zeros + ones + 1)
        if depth == context_tree.DEPTH:
            return own
        share = kt(zeros, ones) / 2 / weighted(suffix, node)
        return share * own + (1 - share) * one(depth + 1, node, own)

    letters, p = sorted({*b"\n".join(texts), 10}), 1.0
    for bit in range(8):
        chance = one(0, (1 << bit) | byte >> (8 - bit), 0.5)
        p *= chance if byte >> (7 - bit) & 1 else 1 - chance
    return p


def test_tree_equals_recursion(monkeypatch):
    monkeypatch.setattr(context_tree, "DEPTH", 3)
    texts = [b"abba aba\n", b"bab\n", b"\n"]
    asked = [b"abc\n", *texts]
    codes, counts = np.unique(context_tree.codes(texts), return_counts=True)
    known = dict(zip(codes.tolist(), counts.tolist()))
    codes = np.unique(context_tree.codes(asked))
    counts = np.array([known.get(c, 0) for c in codes.tolist()])
    crown = context_tree.crown_mixture(*context_tree.crown_counts(codes, counts))
    got = dict(zip(codes.tolist(), context_tree.log10_probabilities(codes, counts, crown)))
    for text in asked:
        padded = b"\n" * 3 + text
        for i, code in enumerate(context_tree.codes([text]).tolist()):
            assert got[code] == pytest.approx(math.log10(brute_probability(texts, padded[i:i + 3], padded[i + 3])), abs=1e-6)


def test_counts_and_odd_rows(docs_of):
    rows = [(1, "The cat  sat"), (2, "the CAT\tran"), (3, None), (4, ""), (5, "the dog"), (5, "the dog"), (None, "cat")]
    df = score_texts(docs_of(rows), learn=F.col("doc_id") < 5, block_bytes=10)
    got = {r.id: r for r in df.collect()}
    assert df.count() == 7
    seen = Counter("the cat sat the cat ran".split() + ["\n"] * 4)
    n, v = seen.total(), len(seen)
    assert got[1].train_tokens == n and (got[5].n_tokens, got[5].n_known) == (3, 2) and got[None].learnt is False
    assert got[5].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in ("the", "dog", "\n")))
    assert got[3].score == got[4].score < 0 and got[3].n_tokens == 1
    assert score_texts(docs_of([]), learn=F.lit(True)).count() == 0
    assert score_texts(docs_of(rows[:1]), learn=F.lit(False)).first().score == pytest.approx(-12 * math.log10(256))


def test_blocks_are_counted_and_sent_on_in_pieces(monkeypatch):
    monkeypatch.setattr(language_model, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(language_model, "KEYED_AT_ONCE", 20)
    texts = [f"word{i % 9} the cat{i % 4}" for i in range(40)]
    batches = [pd.DataFrame({"block": 3, "learn": [i % 3 > 0 for i in range(at, at + 10)], "text": texts[at:at + 10]}) for at in range(0, 40, 10)]
    pieces = list(language_model._count_block(iter(batches)))
    want = Counter()
    for i, text in enumerate(texts):
        named, _, codes, _ = language_model._keys([text])
        for key in [*named.tolist(), *codes.tolist()]:
            want[key] += i % 3 > 0
    got = pd.concat(pieces)
    assert len(pieces) > 5 and got["key"].is_unique and set(got["block"]) == {3}
    assert dict(zip(got["key"], got["n"])) == want


def test_predicts_unseen_texts_better_than_word_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    total = score_texts(docs, F.col("doc_id") % 7 != 2).filter("NOT learnt").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
