"""Influence, likely duplicates and bursts against plain versions."""
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orchard.operators.bursts import best_runs
from orchard.operators.likeness import alike_within
from orchard.plans import contacts, cytometry, photos


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_influence_solves_its_equation(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    teams = defaultdict(set)
    for r in cytometry.sample_researchers(spark, root).collect():
        teams[r.sample].add(r.researcher)
    names = sorted(set().union(*teams.values()))
    w = np.zeros((len(names), len(names)))
    for a, b in itertools.chain.from_iterable(itertools.permutations(t, 2) for t in teams.values()):
        w[names.index(a), names.index(b)] += 1
    alone = w.sum(0) == 0
    passed = np.where(alone, 1 / len(names), w / np.maximum(w.sum(0), 1))
    want = np.linalg.solve(np.eye(len(names)) - .85 * passed, np.full(len(names), .15 / len(names)))
    got = {r.researcher: r for r in cytometry.researcher_influence(spark, root).collect()}
    assert sorted(got) == names and sum(r.score for r in got.values()) == pytest.approx(1)
    assert [got[n].score for n in names] == pytest.approx(want.tolist(), rel=1e-9)
    assert [got[n].n_samples for n in names] == [sum(n in t for t in teams.values()) for n in names]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def groups(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b):
            x, y = sorted((root[a], root[b]))
            root = {n: x if r == y else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_likely_duplicates_equal_brute_force(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    book = {r.position: r for r in contacts.validate_contacts(spark, root).collect() if r.name is not None}

    def linked(a, b):
        a, b = book[a], book[b]
        shared = (a.birthday and a.birthday == b.birthday, a.phone and a.phone == b.phone, a.email and b.email and a.email.lower() == b.email.lower())
        return any(shared) and edits(a.name.lower(), b.name.lower()) <= 2

    found = groups(book, linked)
    size = Counter(found.values())
    got = sorted(map(tuple, contacts.likely_duplicate_contacts(spark, root).collect()))
    assert got == [(n, r, size[r], book[n].accepted, book[n].name) for n, r in sorted(found.items()) if size[r] > 1] and got


def test_no_alike_pair_is_missed_in_one_large_block(spark):
    r = random.Random(2)
    names = {i: "".join(r.choice("ab é") for _ in range(r.choice([0, 1, 2, 5, 16, 17, 18, 40]))) for i in range(160)}
    for i in range(160, 300):  # made-up misspellings
        word = list(names[r.randrange(i)])
        for _ in range(r.choice([1, 2, 3])):
            at = r.randint(0, len(word))
            word[at:at + r.choice([0, 1])] = r.choice(["", "x", "y"])
        names[i] = "".join(word)
    df = spark.createDataFrame([(i, "all", n) for i, n in names.items()], "id long, block string, name string")
    pairs = [(r.a, r.b) for r in alike_within(df).collect()]
    assert all(edits(names[a], names[b]) <= 2 for a, b in pairs)
    links = set(pairs) | {(b, a) for a, b in pairs}
    assert groups(names, lambda a, b: (a, b) in links) == groups(names, lambda a, b: edits(names[a], names[b]) <= 2)


def plain_bursts(counts, cases, p):
    """Best choice of days by going through all of them, in or out."""
    n, best = len(cases), {False: (0.0, 0, ()), True: (-math.inf, 0, ())}
    for i, (r, d) in enumerate(zip(counts, cases)):
        gain = r * math.log(2) + (d - r) * math.log((1 - 2 * p) / (1 - p))
        out, into = best[False], best[True]
        inside = max((into[0] + gain, into[1] - 1, into[2] + (i,)), (out[0] + gain - math.log(n), out[1] - 1, out[2] + (i,)),
                     key=lambda s: (round(s[0], 9), s[1]))
        best = {False: max(out, into, key=lambda s: (round(s[0], 9), s[1])), True: inside}
    days = max(best.values(), key=lambda s: (round(s[0], 9), s[1]))[2]
    return [i for i in days]


def test_best_runs_equal_a_walk_through_all_days():
    for seed in range(400):
        r = random.Random(seed)
        cases = [r.randint(1, 12) for _ in range(r.randint(1, 40))]
        counts = [r.choice([0, 0, 0, r.randint(0, d), d if r.random() < .3 else 0]) for d in cases]
        p = sum(counts) / sum(cases)
        if not 0 < p < .5:
            continue
        listed, seen = [], 0
        for i, (n, d) in enumerate(zip(counts, cases)):
            if n:
                listed.append((i, seen, n, d - n))
            seen += d
        runs = best_runs(listed, p, math.log(len(cases)))
        got = [i for a, b, _ in runs for i in range(listed[a][0], listed[b][0] + 1)]
        assert got == plain_bursts(counts, cases, p), seed


def test_bursts_of_the_photos(spark, data_root):
    rows = photos.tag_bursts(spark, f"{data_root}/sf0.01").collect()
    assert len({(r.tag, r.first_day) for r in rows}) == len(rows)
    assert all(r.first_day <= r.last_day and r.weight > 0 and r.n_photos > 0 for r in rows)
