from random import Random

from pyspark.sql import functions as F

from orchard.llm.licence_scan import Scanner, bigrams, dice, licences
from orchard.llm.licence_texts import TEMPLATES


def test_finds_each_template_whatever_its_layout():
    scanner = Scanner()
    for name, text in TEMPLATES:
        found = scanner.scan("some line before\n\n" + text.upper() + "\n\nsome line after")
        assert name in [hit[0] for hit in found], text
        assert max(hit[1] for hit in found) == 1


def test_bounds_and_hints_prune_nothing_that_is_alike():
    scanner = Scanner()
    words = TEMPLATES[2][1].split()
    for cut in range(0, len(words), 7):
        passage = " ".join(words[:cut] + ["changed"] * 5 + words[cut + 9:])
        best = max(dice(bigrams(passage), bigrams(text)) for _, text in TEMPLATES)
        assert bool(scanner.scan(passage)) == (best >= scanner.least)


def test_licences_of_several_paragraphs_and_notices_inside_lines():
    texts = {}
    for name, text in TEMPLATES:
        texts[name] = max(texts.get(name, ""), text, key=len)
    mit = texts["MIT"].replace("The above", "\n\nThe above").replace("THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    # made up for the test
    notice = "Copyright (c) 2020 Example Inc. All rights reserved. See the site.\n\n"
    found = Scanner().scan(notice + mit + "\n\n" + texts["GPL-3.0"] + "\n" + texts["BSD-3-Clause"] + texts["BSD-2-Clause"])
    assert [hit[0] for hit in found] == ["all-rights-reserved", "MIT", "GPL-3.0", "BSD-3-Clause", "BSD-2-Clause"]
    assert all(hit[1] == 1 for hit in found)
    assert found[0][2:] == (0, 0) and found[1][2:] == (2, 2 + mit.count("\n"))
    assert {"LGPL-2.1", "LGPL-3.0", "GPL-2.0", "MPL-2.0", "Apache-2.0"} <= texts.keys()


def test_a_passage_is_found_wherever_one_is_alike():
    # made up for the test: short texts in which words repeat
    random, template = Random(3), "a b c a b d a"
    scanner, wanted = Scanner([("x", template)], 0.6), bigrams(template)
    for _ in range(300):
        words = random.choices("abcde", k=random.randint(2, 14))
        best = max(dice(bigrams(" ".join(words[i:j])), wanted) for i in range(len(words)) for j in range(i + 2, len(words) + 1))
        found = scanner.scan("\n".join(words))
        assert bool(found) == (best >= 0.6), words
        assert all(likeness == dice(bigrams(" ".join(words[i:j + 1])), wanted) for _, likeness, i, j in found)


def test_table(docs_of):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, None), (3, ""), (4, "a licence to kill"), (1, "x " * 90_000)]
    df = docs_of(rows).select("doc_id", licences(F.col("text")).alias("found"))
    got = [(r.doc_id, [tuple(h) for h in r.found]) for r in df.collect()]
    assert got == [(1, [("MIT", 1.0, 1, 1)]), (2, []), (3, []), (4, []), (1, [])]
    assert docs_of([]).select(licences(F.col("text"))).count() == 0
