"""Groups spelling variants: words of a corpus that are one edit apart.

Words within one edit share their first half or their second, whichever the
edit isn't in. Words that share a half meet in a group, read from that half on
and sorted. A word is then compared with those behind it in the list by an edit
matrix of which only the three cells a row that one edit can reach are kept.
Rows belong to letters, so the next word goes on from the row at which it parts
from the one before, and once a row has passed one edit all words that begin
alike are skipped.
"""
from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint

LEAST_LETTERS, LEAST_COUNT, RATIO = 7, 2, 10
#: Larger groups are divided: their words share more than half of their letters.
GROUP_WORDS = 2_000
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _shared(a: str, b: str) -> int:
    """Letters that two words begin with alike."""
    most = min(len(a), len(b))
    return next((i for i in range(most) if a[i] != b[i]), most)


def near_pairs(words: list[str]) -> list[tuple[int, int]]:
    """Positions of all pairs that are exactly one edit apart, in a sorted list
    without repetitions."""
    n = len(words)
    shared = [0, *map(_shared, words, words[1:])]
    after = [n] * n  # the next word that shares less with the word before it
    for i in range(n - 2, -1, -1):
        j = i + 1
        while j < n and shared[j] >= shared[i]:
            j = after[j]
        after[i] = j
    found = []
    for i, word in enumerate(words):
        size, at = len(word), i + 1
        if at == n:
            break
        # edits between the first d letters of a word and d - 1, d and d + 1 of this one
        rows = [(2, 0, 1)] + [(1, 0, 1)] * shared[at]
        while at < n:
            other = words[at]
            del rows[shared[at] + 1:]
            dead = 0
            for d in range(len(rows) - 1, len(other)):
                letter, (less, same, more) = other[d], rows[-1]
                low = min(less + (not 0 < d <= size or word[d - 1] != letter), same + 1)
                middle = min(same + (d >= size or word[d] != letter), more + 1, low + 1)
                high = min(more + (d + 1 >= size or word[d + 1] != letter), middle + 1)
                rows.append((low, middle, high))
                if low > 1 and middle > 1 and high > 1:
                    dead = d + 1
                    break
            if dead:
                at += 1
                while at < n and shared[at] >= dead:
                    at = after[at]
            else:
                if abs(size - len(other)) <= 1 and rows[-1][size - len(other) + 1] == 1:
                    found.append((i, at))
                at += 1
    return found


def count_words(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with their number `n`: runs of Latin letters
    (A-Z, a-z and U+00C0 to U+00FF), with A-Z in lower case."""
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(held), "n": list(held.values())})

        for batch in batches:
            for text in batch["text"]:
                held.update(run.findall((text or "").translate(LOWER)))
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    found = docs.select(F.col(text_column).alias("text")).mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _placed(words: DataFrame) -> DataFrame:
    """Adds the `key` of the group that a word is in for one `part` of its
    letters. The shorter word of a pair has `size` letters, and both are alike
    before its letter `low` and from its letter `high` on."""
    size, low, high = (F.col(f"part.{c}") for c in ("size", "low", "high"))
    begins = F.substring(F.col("word"), F.lit(1), low)
    ends = F.when(high < size, F.substring(F.col("word"), high - size, size - high)).otherwise("")
    return words.withColumn("key", F.xxhash64("part", begins, ends))


def _parts(size: Column, low: Column, high: Column) -> Column:
    """The two halves of a part; one edit is in either of them."""
    middle = F.floor((low + high) / 2).cast("int")
    return F.array(*(F.struct(size.alias("size"), a.alias("low"), b.alias("high")) for a, b in ((low, middle), (middle, high))))


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All ordered pairs of `words` (word, n) that are exactly one edit apart:
    word, near, near_n."""
    letters = F.length("word")
    sized = words.withColumn("size", F.explode(F.array(letters, letters - 1)))  # a partner may be longer, or shorter
    halves = _placed(sized.select("word", "n", F.explode(_parts(F.col("size"), F.lit(0), F.col("size"))).alias("part")))
    while True:
        wide = F.first("part")["high"] - F.first("part")["low"] > 1
        large = halves.groupBy("key").agg(F.count("*").alias("words"), wide.alias("wide")).filter((F.col("words") > group_words) & F.col("wide"))
        large = checkpoint(large.select("key"))
        if large.isEmpty():
            break
        again = halves.join(large, "key", "left_semi").select("word", "n", F.explode(
            _parts(F.col("part.size"), F.col("part.low"), F.col("part.high"))).alias("part"))
        halves = checkpoint(halves.join(large, "key", "left_anti").select("word", "n", "part", "key").union(_placed(again)))

    @F.pandas_udf("array<struct<a: int, b: int>>")
    def pairs(groups: pd.Series, backward: pd.Series) -> pd.Series:
        found = []
        for group, back in zip(groups, backward):
            read = [w[::-1] for w in group] if back else list(group)
            order = sorted(range(len(read)), key=read.__getitem__)
            found.append([(order[i], order[j]) for i, j in near_pairs([read[k] for k in order])])
        return pd.Series(found)

    groups = (halves.groupBy("key").agg(F.collect_set(F.struct("word", "n")).alias("held"), F.first("part").alias("part"))
              .filter(F.size("held") > 1))
    found = groups.select("held", F.explode(pairs(F.col("held.word"), F.col("part.low") == 0)).alias("p"))
    a, b = (F.get("held", F.col(f"p.{side}")) for side in "ab")
    both = F.explode(F.array(F.struct(a["word"].alias("word"), b["word"].alias("near"), b["n"].alias("near_n")),
                             F.struct(b["word"].alias("word"), a["word"].alias("near"), a["n"].alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*").distinct()  # a doubled letter has two places


def variants(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
             ratio: int = RATIO, group_words: int = GROUP_WORDS) -> DataFrame:
    """Finds the usual form of every word of a corpus.

    Words have `least_letters` letters or more and occur `least_count` times or
    more in all texts together. The form of a word is the most frequent word one
    edit away (ties: the first in code-point order), if it is `ratio` times as
    frequent; a letter inserted, deleted or replaced is an edit.

    Returns the columns word, its form or null, the `root` that following forms
    leads to, the occurrences `n`, the number `n_near` of words one edit away
    and the occurrences `form_n` of the form. Null and empty texts hold no
    words, repeated rows count each time, an empty table gives an empty result.
    Only the text column is read.
    """
    words = checkpoint(count_words(docs, text_column, least_letters, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, group_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = checkpoint(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    # a form is ratio times as frequent, so chains are short; each turn doubles the steps taken
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
