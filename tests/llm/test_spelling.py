import random
import re
from collections import Counter

import pytest

from orchard.llm.spelling import near_pairs, near_words, variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def test_pairs_of_sorted_words_equal_brute_force():
    for seed in range(500):
        r = random.Random(seed)
        words = sorted({"".join(r.choice("abc"[:r.randint(1, 3)]) for _ in range(r.randint(1, 7))) for _ in range(r.randint(0, 25))})
        want = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]
        assert sorted(near_pairs(words)) == want


@pytest.mark.parametrize("group_words", [3, 1000])
def test_no_pair_is_missed_in_divided_groups(spark, group_words):
    r = random.Random(1)
    words = sorted({"".join(r.choice("abé") for _ in range(r.randint(4, 6))) for _ in range(160)} | {"a", "b", "aa", "é"})
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted(map(tuple, near_words(df, group_words).collect()))
    assert got == sorted((a, b, words.index(b)) for a in words for b in words if one_edit(a, b))


def brute(texts):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-words[v], v) for v in words if one_edit(v, w)) for w in words}
    form = {w: v[0][1] if v and -v[0][0] >= 10 * words[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted(((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()), key=repr)


def test_forms_equal_brute_force_on_odd_texts(docs_of):
    # made-up misspellings
    texts = ["language " * 2000 + "langage " * 150 + "langagee " * 12 + "lngage langagee", "Language LANGUAGE langauge langauge lngage", None, "",
             "Élan÷vitale élan÷vitale élan÷vitalE " * 30 + "elan÷vitale " * 2, "lengage " * 150, "short words " * 9, "a" * 100_000, "a" * 100_000 + "\n" + "a" * 99_999]
    rows = list(enumerate(texts)) + [(None, texts[1]), (1, texts[1])]
    df = variants(docs_of(rows))
    got = sorted(map(tuple, df.collect()), key=repr)
    assert got == brute([t for _, t in rows]) and df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert ("langagee", "langage", "language", 13, 1, 150) in got
    assert variants(docs_of([])).count() == 0
