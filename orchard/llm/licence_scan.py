"""Licences and licence notices in texts.

Passages are compared with the wording of known licences by the Dice coefficient
of their word bigrams. A passage is any run of words, across lines and blank
lines. Wordings of which a text holds too few bigrams for any passage to reach
the bound are passed over without a comparison.
"""
from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.llm.licence_texts import TEMPLATES

LIKENESS = 0.85
FOUND = "array<struct<licence: string, likeness: double, first_line: int, last_line: int>>"
WORDS = re.compile(r"[^\W_]+")


def bigrams(text: str) -> Counter:
    """Pairs of neighbouring words of a text in lower case without punctuation."""
    words = WORDS.findall(text.lower())
    return Counter(zip(words, words[1:]))


def dice(a: Counter, b: Counter) -> float:
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


class _Matches:
    """Places of a text whose bigram a template of `size` bigrams has too."""

    def __init__(self, pairs: np.ndarray, times: np.ndarray, size: int, least: float):
        self.size, self.least = size, least
        self.at = np.flatnonzero(times[pairs] > 0)
        kinds = pairs[self.at]
        order = np.argsort(kinds, kind="stable")
        back = np.arange(len(order)) - times[kinds[order]]
        same = (back >= 0) & (kinds[order[back]] == kinds[order])
        #: A match counts in passages that start behind this one; in longer ones
        #: the template's bigrams of its kind are used up.
        self.used_up = np.empty(len(order), np.int64)
        self.used_up[order] = np.where(same, order[back], -1)

    def starts(self) -> np.ndarray:
        """Matches at which a passage within the bound may start."""
        n = np.arange(len(self.at))
        ends = np.maximum.accumulate((2 * (n + 1) - self.least * (self.at + 1))[::-1])[::-1]
        return np.flatnonzero(ends - (2 * n - self.least * self.at) >= self.least * self.size - 1e-6)

    def best(self, start: int, end: int) -> tuple[float, int, int] | None:
        """Likeness, last place and merit of the passage from a match on that is
        most like the template and ends before the place `end`. The merit is the
        number of bigrams with a counterpart less those without."""
        first = self.at[start]
        end = min(end, first + int(self.size * (2 - self.least) / self.least) + 1)
        places = self.at[start:np.searchsorted(self.at, end)]
        if not len(places):
            return None
        shared = np.cumsum(self.used_up[start:start + len(places)] < start)
        total = places - first + 1 + self.size
        likeness = 2 * shared / total
        i = int(likeness.argmax())
        return (float(likeness[i]), int(places[i]), int(4 * shared[i] - total[i])) if likeness[i] >= self.least else None


class Scanner:
    """Finds passages that are at least `least` like a template of two words or more."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, least: float = LIKENESS):
        self.least = least
        self.names = [name for name, _ in templates]
        grams = [bigrams(text) for _, text in templates]
        self.sizes = np.array([b.total() for b in grams])
        self.words = {w: i for i, w in enumerate(sorted({w for b in grams for pair in b for w in pair}), 1)}
        self.codes = np.array(sorted({self._code(*pair) for b in grams for pair in b}))
        #: How often each template has each bigram; the last row is for unknown ones.
        self.times = np.zeros((len(self.codes) + 1, len(grams)), np.int32)
        for i, b in enumerate(grams):
            self.times[np.searchsorted(self.codes, [self._code(*pair) for pair in b]), i] = list(b.values())

    def _code(self, first: str, second: str) -> int:
        return self.words[first] * (len(self.words) + 1) + self.words[second]

    def _pairs(self, words: list[str]) -> np.ndarray:
        """The row in `times` of each bigram of a text."""
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        codes = ids[:-1] * (len(self.words) + 1) + ids[1:]
        pairs = np.full(len(codes), len(self.codes))
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        rows = np.minimum(np.searchsorted(self.codes, codes[known]), len(self.codes) - 1)
        pairs[known] = np.where(self.codes[rows] == codes[known], rows, len(self.codes))
        return pairs

    def _passages(self, pairs: np.ndarray) -> list[tuple[int, int, str, float]]:
        """First and last word, licence and likeness of passages that don't
        overlap, chosen by merit."""
        present, counts = np.unique(pairs, return_counts=True)
        shared = np.minimum(self.times[present], counts[:, None]).sum(0)
        near = np.flatnonzero((shared > 0) & (shared >= self.least / (2 - self.least) * self.sizes - 1e-6))
        matches = {int(i): _Matches(pairs, self.times[:, i], int(self.sizes[i]), self.least) for i in near}
        queue = [(-hit[2], i, int(start), hit) for i, m in matches.items() for start in m.starts()
                 if (hit := m.best(start, len(pairs)))]
        heapq.heapify(queue)
        taken, found = np.zeros(len(pairs) + 1, bool), []
        while queue:
            _, i, start, (likeness, last, _) = heapq.heappop(queue)
            first = int(matches[i].at[start])
            if taken[first]:
                continue
            inside = taken[first:last + 2]
            if inside.any():  # end it before the next passage
                if hit := matches[i].best(start, first + int(inside.argmax()) - 1):
                    heapq.heappush(queue, (-hit[2], i, start, hit))
                continue
            inside[:] = True
            found.append((first, last + 1, self.names[i], likeness))
        return sorted(found)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licences of a text's passages, in order, each with its likeness and
        the passage's first and last line."""
        low = text.lower()
        words = WORDS.findall(low)
        found = self._passages(self._pairs(words)) if len(words) > 1 else []
        if not found:
            return []
        starts = np.fromiter((m.start() for m in WORDS.finditer(low)), np.int64, len(words))
        breaks = np.fromiter((m.start() for m in re.finditer("\n", low)), np.int64)
        lines = np.searchsorted(breaks, starts)
        return [(name, likeness, int(lines[first]), int(lines[last])) for first, last, name, likeness in found]


def licences(text: Column, least: float = LIKENESS) -> Column:
    """Licences found in a text, as an array of the licence, its likeness and the
    first and last line (from 0) of the passage. Null and empty texts have none."""

    @F.pandas_udf(FOUND)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(least=least)
        names = ("licence", "likeness", "first_line", "last_line")
        for batch in texts:
            yield pd.Series([[dict(zip(names, hit)) for hit in scanner.scan(t or "")] for t in batch], dtype=object)

    return scan(text)
