from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm.perplexity_filter import ORDER, SYMBOLS, codes, fit, kneser_ney, measures, verdict


def test_chances_add_up_and_seen_text_is_likelier():
    text = "the cat sat on the mat and the dog sat on the log " * 20
    bits = kneser_ney(*np.unique(codes(text), return_counts=True))
    assert np.allclose((2.0**-bits[np.arange(SYMBOLS**ORDER)].reshape(-1, SYMBOLS)).sum(1), 1, atol=1e-4)
    assert bits[codes("the dog sat")].mean() < 1.5 < bits[codes("xq zvw kjp")].mean()


def test_only_ngrams_met_are_stored_by_sorted_hashes():
    found, counts = np.unique(codes("a model of few letters " * 9), return_counts=True)
    seen, contexts = kneser_ney(found, counts).tables[0]
    assert len(seen.hashes) == len(found) + 1 and (np.diff(seen.hashes.astype(float)) > 0).all()
    assert len(seen.find(found)[1]) == 0 and len(seen.find(np.arange(SYMBOLS**ORDER))[1]) == SYMBOLS**ORDER - len(found)
    assert len(contexts.hashes) == len(np.unique(found // SYMBOLS)) + 1


def brute_measures(text):
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
    inside = {i + k for i in range(len(words) - 2) for j in range(len(words) - 2) if i != j and words[i:i + 3] == words[j:j + 3]
              for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(inside)


def test_measures_equal_brute_force():
    for text in (None, "", " \n\t", "a b c a b c", "a b c d\na b c\na b c\n\n", "é\xa0ß $$ <a>\v|", "x x x x x", "one two three"):
        assert measures(text) == brute_measures(text)


def test_verdicts(spark):
    random = np.random.default_rng(1)
    vocabulary = ["".join(random.choice(list("etaoinshr"), 5)) for _ in range(300)]
    clean = [" ".join(random.choice(vocabulary, 200)) for _ in range(60)]
    salad = "".join(map(chr, random.integers(33, 126, 900)))  # made up: no text at all
    salad = " ".join(salad[i:i + 9] for i in range(0, 900, 9))
    rows = [(i, t, "en") for i, t in enumerate(clean)] + [(100, salad, "en"), (101, "too short", "en"), (102, None, None),
                                                        (103, "", "xx"), (104, clean[0], "unknown"), (105, "again and " * 90, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs.filter("doc_id NOT IN (100, 104)"))
    got = {r.doc_id: r.v for r in docs.select("doc_id", verdict(F.col("text"), F.col("lang"), model, spark).alias("v")).collect()}
    assert all(got[i].kept for i in range(60)) and got[104].kept
    assert not got[100].kept and not got[100].base_failed
    assert all(got[i].base_failed and not got[i].kept for i in (101, 102, 103, 105))
    none = docs.limit(0)
    assert none.select(verdict(F.col("text"), F.col("lang"), fit(none), spark)).count() == 0


def test_junk_leaves_the_band_and_mixed_languages_stay(spark):
    random = np.random.default_rng(4)

    def language(letters):
        """Made-up sentences, for the test only."""
        words = ["".join(random.choice(list(letters), random.integers(2, 8))) for _ in range(300)]
        return lambda n: " ".join(w + random.choice(["", ".", ",", "!"], p=[.85, .05, .05, .05]) for w in random.choice(words, n))

    one, two = language("etaoinshr"), language("uklmbdgvy")
    rows = [(i, one(200), "one") for i in range(80)] + [(i, two(200), "two") for i in range(100, 180)]
    rows += [(200, one(100) + " " + two(100), "one"), (201, two(200), "one"), (202, " ".join(w.upper() + "!!" for w in one(200).split()), "one"),
             (203, one(200).replace(" ", " | "), "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs)
    judged = docs.select("doc_id", verdict(F.col("text"), F.col("lang"), model, spark)["kept"].alias("kept")).collect()
    assert [r.doc_id for r in judged if not r.kept] == [202, 203]


def test_kneser_ney_equals_its_definition():
    text = "ab ba! abba 1 ab\n" * 3 + "ba ab bb #a"
    padded = [31] * (ORDER - 1) + [int(c) % SYMBOLS for c in codes(text)]
    grams = [Counter(tuple(padded[i:i + ORDER]) for i in range(len(text)))]
    for _ in range(ORDER - 1):  # shorter ones count in how many longer ones they end
        grams.append(Counter(g[1:] for g in grams[-1]))
    discounts = []
    for table in grams:
        n1, n2, n3, n4 = (max(sum(v == k for v in table.values()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts.append((0, min(max(1 - 2 * y * n2 / n1, .1), .9), min(max(2 - 3 * y * n3 / n2, .1), 1.9), min(max(3 - 4 * y * n4 / n3, .1), 2.9)))
    after = [defaultdict(dict) for _ in grams]
    for level, table in enumerate(grams):
        for gram, n in table.items():
            after[level][gram[:-1]][gram[-1]] = n

    def chance(context, letter, level):
        if level == ORDER:
            return 1 / SYMBOLS
        seen = after[level].get(context)
        below = chance(context[1:], letter, level + 1)
        if not seen:
            return below
        taken = sum(discounts[level][min(n, 3)] for n in seen.values())
        own = seen.get(letter, 0)
        return (own - discounts[level][min(own, 3)] + taken * below) / sum(seen.values())

    model = kneser_ney(*np.unique(codes(text), return_counts=True))
    bits = model[np.arange(SYMBOLS**ORDER)].reshape((SYMBOLS,) * ORDER)
    for gram in product((0, 1, 2, 26, 29, 31), repeat=ORDER):
        assert bits[gram] == pytest.approx(-np.log2(chance(gram[:-1], gram[-1], 0)), abs=1e-4)


def test_junk_of_every_language_goes_and_clean_texts_stay(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs)
    judged = docs.join(labels, "doc_id").select("lang", "quality", "toxic", verdict(F.col("text"), F.col("lang"), model, spark).alias("v"))
    rows = judged.filter("NOT v.base_failed").groupBy("lang", "quality", F.col("toxic") == 1).agg(F.count("*"), F.count_if(~F.col("v.kept"))).collect()
    clean, junk = defaultdict(lambda: np.zeros(2)), defaultdict(lambda: np.zeros(2))
    for lang, quality, toxic, *counts in rows:
        if quality == 1:
            clean[lang] += counts
        elif quality == 0 and not toxic:
            junk[lang] += counts
    assert len(junk) == 4 and all(lost >= .8 * n for n, lost in junk.values())
    assert all(lost <= .01 * n for n, lost in clean.values())
