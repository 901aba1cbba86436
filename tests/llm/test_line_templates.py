import random
import re
from collections import Counter, defaultdict

from orchard.llm.line_templates import drop_recurring_lines


def texts(df):
    return {r.doc_id: (r.text, r.dropped_lines) for r in df.collect()}


def test_lines_of_an_earlier_document_go(docs_of):
    got = texts(drop_recurring_lines(docs_of([
        (1, "own words here\nshared footer of the site"), (2, "shared footer of the site\nother words"),
        (3, "nothing in common"), (4, "  shared   footer of the site  ")])))
    assert got == {1: ("own words here\nshared footer of the site", 0), 2: ("other words", 1),
                   3: ("nothing in common", 0), 4: ("", 1)}


def test_fields_with_digits_and_other_variable_words(docs_of):
    line = "access was granted to {} from host {} at the main gate today".format
    rows = [(1, line("anna", "h1")), (2, line("bert", "h22")), (3, line("carl", "h7")),
            (4, "access was granted but nobody on the other side ever found out")]
    got = texts(drop_recurring_lines(docs_of(rows)))
    assert [got[i][1] for i in (1, 2, 3, 4)] == [0, 1, 1, 0]


def test_words_that_vary_at_separate_places(docs_of):
    # made up for the test
    line = "the server has let {} read the whole of the shared file {} this morning".format
    rows = [(1, line("anna", "plan")), (2, line("bert", "budget")), (3, line("carl", "letter")),
            (4, "the server has never been as slow as on that day when nobody came")]
    got = texts(drop_recurring_lines(docs_of(rows)))
    assert [got[i][1] for i in (1, 2, 3, 4)] == [0, 1, 1, 0]


def test_lines_of_mere_numbers_are_compared_as_they_stand(docs_of):
    got = texts(drop_recurring_lines(docs_of([(1, "10 20 30"), (2, "11 21 31"), (3, "10 20 30")])))
    assert [got[i][1] for i in (1, 2, 3)] == [0, 0, 1]


def test_odd_rows(docs_of, spark):
    rows = [(1, None), (2, ""), (3, "\n \n"), (5, "one line of text"), (5, "one line of text"),
            (None, "one line of text"), (7, "a b c\na b c"), (8, "word " * 50_000)]
    df = drop_recurring_lines(docs_of(rows))
    got = sorted(((r.doc_id, r.text, r.dropped_lines) for r in df.collect()), key=repr)
    assert got == sorted([(1, None, 0), (2, "", 0), (3, "\n \n", 0), (5, "one line of text", 0),
                          (5, "one line of text", 0), (None, "", 1), (7, "a b c\na b c", 0), (8, "word " * 50_000, 0)],
                         key=repr)
    assert df.columns == ["doc_id", "text", "lang", "id", "score", "dropped_lines"]
    assert drop_recurring_lines(docs_of([])).count() == 0


def test_runs_without_python(docs_of):
    plan = drop_recurring_lines(docs_of([(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def brute(docs):
    """Numbers of the lines that go, from every line of every document as the rules have it."""
    lines = []
    for doc, text in docs:
        for at, raw in enumerate(text.split("\n")):
            words = raw.split()
            fields = ["<*>" if re.search(r"\d", w) else w for w in words]
            if words:
                lines.append((doc, at, tuple(fields if 2 * fields.count("<*>") <= len(words) else words)))
    firsts, branches = defaultdict(lambda: float("inf")), defaultdict(dict)
    for doc, _, words in lines:
        for leaf in leaves(words):
            firsts[leaf] = min(firsts[leaf], doc)
        if len(words) >= 8:
            known = branches[len(words), words[:3]]
            known[words] = min(doc, known.get(words, doc))
    for (size, _), known in branches.items():
        if len(known) < 2:
            continue
        top = [max((n, w) for w, n in Counter(line[i] for line in known).items()) for i in range(3, size)]
        voted = [w if 2 * n > len(known) else None for n, w in top]
        alike = {line: sum(a == b for a, b in zip(line[3:], voted)) for line in known}
        followers = [line for line, n in alike.items() if n >= .7 * len(voted) and n >= 5]
        for line in followers:
            firsts[line] = min(firsts[line], *(known[f] for f in followers), float("inf"))
    gone = defaultdict(set)
    for doc, at, words in lines:
        if doc > min(firsts[leaf] for leaf in leaves(words)):
            gone[doc].add(at)
    return gone


def leaves(words):
    found, part = [words], -(-(len(words) - 3) // 4)
    if len(words) >= 8:
        found += [(len(words), i, words[:3 + i * part], words[3 + (i + 1) * part:]) for i in range(4)]
    return found


def test_dropped_lines_equal_brute_force(docs_of):
    r = random.Random(8)
    frames = ["the {} door of {} was opened by {} and then shut again by {} at noon".split()]
    frames += [[r.choice("abcdefgh") for _ in range(r.randint(1, 14))] for _ in range(14)]

    def line():
        words = [w if w != "{}" else r.choice(["x1", "red", "blue", "old", "new", "cat"]) for w in r.choice(frames)]
        for _ in range(r.choice([0, 0, 0, 1, 2, 3])):
            words[r.randrange(len(words))] = r.choice(["7", "k", "m", "n", "p9"])
        return r.choice([" ", "  ", "\t"]).join(words)

    docs = [(i, "\n".join(line() if r.random() < .9 else " " for _ in range(r.randint(1, 6)))) for i in r.sample(range(500), 150)]
    gone = brute(docs)
    want = {i: ("\n".join(x for at, x in enumerate(t.split("\n")) if at not in gone[i]), len(gone[i])) for i, t in docs}
    assert texts(drop_recurring_lines(docs_of(docs))) == want and sum(map(len, gone.values())) > 100


def test_short_lines_may_stay(docs_of):
    got = texts(drop_recurring_lines(docs_of([(1, "yes\none two three"), (2, "yes\none two three")]), least_words=2))
    assert got == {1: ("yes\none two three", 0), 2: ("yes", 1)}
